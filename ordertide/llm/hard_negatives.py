"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Anchors are scored against all rows tile by tile. Each pair of tiles is one
matrix product in 64-bit whole numbers, computed by Strassen's recursion. What
an anchor keeps of a tile is a short heap; heaps of different tiles and tasks
merge, so no step holds all scores of an anchor. A first pass finds the
positives, a second one the negatives in the window below each positive's score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.common import on_workers, stored

ANCHOR_ROWS, TILE_ROWS = 1 << 9, 1 << 13
LANE_TILES = 64  # tiles that share one copy of the anchors
LEAF = 32
NONE = np.iinfo(np.int64).min  # the score of an empty place in a heap


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers, exact where the result fits 64 bits: sums on the way wrap around without loss."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return np.einsum("ik,kj->ij", a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1, m2, m3, m4 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22), product(a22, b21 - b11)
    m5, m6, m7 = product(a11 + a12, b22), product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j], out[:i, j:] = m1 + m4 - m5 + m7, m3 + m5
    out[i:, :j], out[i:, j:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each row's ``k`` highest scores; of equal ones the first. ``ids`` belong to the columns."""
    left, rows = scores.copy(), np.arange(len(scores))
    found = np.full((len(scores), k), NONE), np.zeros((len(scores), k), np.int64)
    for i in range(min(k, scores.shape[1])):
        at = left.argmax(1)
        found[0][:, i], found[1][:, i] = left[rows, at], ids[at]
        left[rows, at] = NONE
    return found


def merged(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two heaps per row as one of the same size."""
    scores, ids = np.concatenate([one[0], other[0]], 1), np.concatenate([one[1], other[1]], 1)
    order = np.lexsort((ids, ~scores), axis=1)[:, :one[0].shape[1]]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the whole numbers floor(scale * x) of rows without a gap.

    A row takes no part with a null id, label or vector, or a null or
    non-finite component. Rows that share an id count once.
    """
    known = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & known)
    each = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("v")).alias("row"))
    return each.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.v")


def tiles(rows: DataFrame, tile_rows: int, count: int) -> DataFrame:
    """``rows`` in tiles of about ``tile_rows``: per tile the ids in order, their labels, matrix and ``goals``, all as bytes."""
    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        values = group["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        narrow = np.result_type(np.min_scalar_type(values.min(initial=0)), np.min_scalar_type(-1 - values.max(initial=0)))
        goals = group["goals"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        return pa.table({"size": group["size"][:1], "tile": group["tile"][:1], "ids": pa.array([group["vec_id"].to_numpy().tobytes()]),
                         "labels": pa.array([group["label"].to_numpy().tobytes()]), "matrix": pa.array([values.astype(narrow).tobytes()]),
                         "goals": pa.array([goals.tobytes()])})

    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, math.ceil(count / tile_rows)))).cast("int")
    return rows.withColumn("size", F.size("v")).withColumn("tile", dealt).groupBy("size", "tile").applyInArrow(
        pack, "size int, tile int, ids binary, labels binary, matrix binary, goals binary")


def _matrix(data: bytes, rows: int, size: int) -> np.ndarray:
    return np.frombuffer(data, f"i{len(data) // (rows * size)}" if size else "i8").reshape(rows, size).astype(np.int64)


def scored(anchors: DataFrame, rows: DataFrame, lanes: int, keep: int, choose) -> DataFrame:
    """Heaps of ``keep`` rows for every anchor and goal, one for each task that saw the anchor.

    Both sides are tiles. ``choose(scores, goals, same, other)`` yields per goal
    the scores with ``NONE`` where a row does not qualify; ``same`` tells equal
    labels and ``other`` different ids.
    """
    def entries(ids: np.ndarray, heaps: list) -> pa.RecordBatch:
        found = [(np.zeros(0, np.int64),) * 4]
        for goal, (scores, own) in enumerate(heaps):
            row, at = np.nonzero(scores != NONE)
            found.append((ids[row], np.full(len(row), goal), own[row, at], scores[row, at]))
        return pa.RecordBatch.from_pydict(dict(zip(("anchor_id", "goal", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    def search(batches):
        last, heaps, ids = None, [], np.zeros(0, np.int64)
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if row["anchor_ids"] != last:
                    if heaps:
                        yield entries(ids, heaps)
                    last, heaps = row["anchor_ids"], []
                    ids, labels = (np.frombuffer(row[c], np.int64) for c in ("anchor_ids", "anchor_labels"))
                    matrix, goals = _matrix(row["anchor_matrix"], len(ids), row["size"]), np.frombuffer(row["goals"], np.int64).reshape(len(ids), -1)
                own, own_labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
                values = _matrix(row["matrix"], len(own), row["size"])
                if row["size"] * max(map(abs, map(int, (matrix.min(initial=0), matrix.max(initial=0))))) * max(map(abs, map(int, (values.min(initial=0), values.max(initial=0))))) >= 1 << 63:
                    raise OverflowError("scores of these vectors may not fit 64 bits")
                chosen = choose(product(matrix, values.T), goals, labels[:, None] == own_labels, ids[:, None] != own)
                new = [best(scores, own, keep) for scores in chosen]
                heaps = [merged(a, b) for a, b in zip(heaps, new)] if heaps else new
        if heaps:
            yield entries(ids, heaps)

    asked = anchors.select("size", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.col("ids").alias("anchor_ids"),
                           F.col("labels").alias("anchor_labels"), F.col("matrix").alias("anchor_matrix"), "goals")
    pairs = asked.join(rows.drop("goals").withColumn("lane", F.pmod("tile", F.lit(lanes))).drop("tile"), ["size", "lane"])
    return pairs.mapInArrow(search, "anchor_id long, goal long, vec_id long, score long")


def _ranked(heaps: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For every anchor its best rows of the same label, and for each of these the best of other labels in its window.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``;
    ``is_anchor`` chooses the anchors among them. Scores are inner products of
    the components times ``scale``, rounded down. A negative scores between
    ``window`` percent of the positive. Equal scores go to the smaller id, and
    where fewer rows qualify all are returned. Vectors of another length than
    the anchor's take no part in its lists. An error is raised where components
    are so large that scores may not fit 64 bits.
    """
    on_workers(vectors.sparkSession)
    session = vectors.sparkSession
    rows = stored(quantised(vectors, scale), "whole-vectors")
    anchors = rows.where(is_anchor)
    n_rows, n_anchors = rows.count(), anchors.count()
    no_goals = F.array().cast("array<long>").alias("goals")
    index = stored(tiles(rows.select("*", no_goals), TILE_ROWS, n_rows), "vector-tiles")
    n_tiles = math.ceil(n_rows / TILE_ROWS)
    lanes = max(1, math.ceil(n_tiles / LANE_TILES), min(n_tiles, session.sparkContext.defaultParallelism))
    low, high = window

    def same_label(scores, goals, same, other):
        yield np.where(same & other, scores, NONE)

    def in_windows(scores, goals, same, other):
        for goal in goals.T[:, :, None]:
            # Percentages of whole numbers without leaving 64 bits; the lower bound is rounded up.
            least = -(-goal // 100 * low + -goal % 100 * low // 100)
            most = goal // 100 * high + goal % 100 * high // 100
            yield np.where(~same & (scores >= least) & (scores <= most) & (goal != NONE), scores, NONE)

    best_same = _ranked(scored(tiles(anchors.select("*", no_goals), ANCHOR_ROWS, n_anchors), index, lanes, positives, same_label), positives)
    best_same = stored(best_same.select("anchor_id", F.col("rank") - 1, F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
                       .toDF("anchor_id", "goal", "positive_id", "positive_score"), "positives")
    own = best_same.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("goal", "positive_score"))).alias("known"))
    goals = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.try_element_at("known", i), F.lit(int(NONE))))
    wanted = anchors.join(own, "vec_id").select("vec_id", "label", "v", goals.alias("goals"))
    found = _ranked(scored(tiles(wanted, ANCHOR_ROWS, n_anchors), index, lanes, negatives, in_windows), negatives)
    return found.join(best_same, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
