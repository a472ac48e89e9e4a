"""Exact top-k inner products over a bit-sliced index.

Blocks of vectors store their quantised components as bitmaps, one per bit. A
query's scores come from adding those bitmaps with bitwise operations; the best
rows are then picked from the most significant slice of the sums downward, and
equal scores at the boundary are settled by the smaller id. The few vectors with
components too large for that are scored pair by pair in whole numbers of any size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.common import on_workers, stored, table

SCALE = 1024
BLOCK_ROWS = 1 << 14
QUERY_ROWS = 1 << 12
LARGEST_SCORE = float(1 << 61)  # of vectors in the index, so that scores and the sums on the way to them fit 64 bits


def _fits(scale: int) -> Column:
    """Whether all components are so small that no score of two such vectors of this length exceeds ``LARGEST_SCORE``."""
    largest = F.sqrt(F.lit(LARGEST_SCORE) / F.greatest(F.size("embedding"), F.lit(1)))
    return F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < largest, F.lit(False)))


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the integers floor(scale * x) of vectors whose components are small enough for the index.

    Rows with a null id, vector or component take no part.
    """
    def whole(x: Column) -> Column:
        return F.floor(x.cast("double") * scale)

    return vectors.where(F.col("vec_id").isNotNull() & _fits(scale)).select(F.col("vec_id").cast("long"), F.transform("embedding", whole).alias("v"))


def finite(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors whose components are all finite."""
    known = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & known).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def wide_scores(queries: DataFrame, vectors: DataFrame, scale: int) -> DataFrame:
    """The score of every pair of a query and another vector of its length; null where it is below 64 bits."""
    def whole(vector: list[float]) -> list[int]:
        return [math.floor(x * scale) if math.isfinite(x * scale) else int(x) * scale for x in vector]

    def score(batches):
        for batch in batches:
            scores, last, query = [], None, []
            for asked, own in zip(batch.column("query").to_pylist(), batch.column("embedding").to_pylist()):
                if asked != last:
                    last, query = asked, whole(asked)
                scores.append(sum(a * b for a, b in zip(query, whole(own))))
            if max(scores, default=0) >= 1 << 63:  # larger than all that fit, so it belongs to the result
                raise OverflowError("the score of two vectors does not fit 64 bits")
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("vec_id"), pa.array([s if s >= -1 << 63 else None for s in scores], pa.int64())],
                                             ["query_id", "vec_id", "score"])

    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    pairs = asked.crossJoin(vectors).where((F.col("query_id") != F.col("vec_id")) & (F.size("query") == F.size("embedding")))
    return pairs.mapInArrow(score, "query_id long, vec_id long, score long")


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(np.int64)


def bit_slices(vectors: DataFrame, blocks: int) -> DataFrame:
    """The index: per dimension and block the ids, each component's minimum, and the bitmaps of the rest."""
    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        values = _matrix(rows)
        least = values.min(0)
        rest = (values - least).astype(np.uint64)
        bits = int(rest.max(initial=0)).bit_length()
        padded = np.zeros((-(-len(rest) // 64) * 64, rest.shape[1]), np.uint64)
        padded[:len(rest)] = rest
        slices = [np.packbits(((padded >> np.uint64(i)) & np.uint64(1)).astype(np.uint8).T, axis=1, bitorder="little") for i in range(bits)]
        data = np.stack(slices, 1).tobytes() if slices else b""
        return pa.table({"size": rows["size"][:1], "block": rows["block"][:1], "bits": pa.array([bits], pa.int32()),
                         "ids": pa.array([rows["vec_id"].to_numpy().tobytes()]), "least": pa.array([least.tobytes()]), "slices": pa.array([data])})

    keyed = vectors.withColumn("size", F.size("v")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return keyed.groupBy("size", "block").applyInArrow(pack, "size int, block int, bits int, ids binary, least binary, slices binary")


def score_slices(slices: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Bitmaps, lowest first, of the sum over components of |q| times the value, or times its complement where q < 0."""
    size, bits, words = slices.shape
    signed = np.where((query < 0)[:, None, None], ~slices, slices).reshape(size * bits, words)
    amount = np.abs(query)
    planes: list[list[np.ndarray]] = [[] for _ in range(bits + int(amount.max(initial=0)).bit_length() + size.bit_length() + 1)]
    for j in range(int(amount.max(initial=0)).bit_length()):
        own = np.flatnonzero((amount >> j) & 1) * bits
        for i in range(bits):
            planes[i + j].append(signed[own + i])
    total = []
    for weight, parts in enumerate(planes):
        left = np.concatenate(parts) if parts else np.zeros((0, words), np.uint64)
        while len(left) > 1:  # three bitmaps become one here and one of the next weight
            third = len(left) // 3 if len(left) > 2 else 0
            if third:
                a, b, c = left[:third], left[third:2 * third], left[2 * third:3 * third]
                either = a ^ b
                carry, left = (a & b) | (c & either), np.concatenate([either ^ c, left[3 * third:]])
            else:
                carry, left = left[:1] & left[1:], left[:1] ^ left[1:]
            if weight + 1 < len(planes):
                planes[weight + 1].append(carry)
        total.append(left[0] if len(left) else np.zeros(words, np.uint64))
    return total


def best_rows(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Bit positions of the ``k`` allowed rows with the largest sums; of equal ones at the boundary the first."""
    sure, open_ = np.zeros_like(allowed), allowed
    missing = k
    for plane in reversed(total):
        more = open_ & plane
        n = int(np.bitwise_count(more).sum())
        if n > missing:
            open_ = more
        else:
            sure, open_, missing = sure | more, open_ & ~plane, missing - n
    at = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, open_)]
    return np.concatenate([at[0], at[1][:missing]])


def nearest(vectors: DataFrame, queries: DataFrame, k: int, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both have ``vec_id`` and ``embedding``. A query's own id is left out, equal
    scores go to the smaller id, and a query with fewer candidates gets all.
    Vectors of another length than the query's are no candidates. Rows that
    repeat a query's id give its results once. A score in the result that does
    not fit 64 bits raises an error.
    """
    on_workers(vectors.sparkSession)
    own, asked = quantised(vectors, scale), quantised(queries, scale).dropDuplicates(["vec_id"])
    blocks, packs = max(1, math.ceil(own.count() / BLOCK_ROWS)), max(1, math.ceil(asked.count() / QUERY_ROWS))
    index = stored(bit_slices(own, blocks), "bit-slices").withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
    asked = (asked.withColumn("size", F.size("v")).withColumn("pack", F.pmod(F.xxhash64("vec_id"), F.lit(packs)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(left) and len(right):
            row = left.to_pylist()[0]
            ids, least = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["least"], np.int64)
            slices = np.frombuffer(row["slices"], np.uint64).reshape(row["size"], row["bits"], -1) if row["slices"] else np.zeros((row["size"], 0, -(-len(ids) // 64)), np.uint64)
            real = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
            for query_id, query in zip(right["vec_id"].to_pylist(), _matrix(right)):
                allowed = real.copy()
                for at in range(*np.searchsorted(ids, [query_id, query_id + 1])):
                    allowed[at // 64] &= ~np.uint64(1 << (at % 64))
                total = score_slices(slices, query)
                at = best_rows(total, allowed, k)
                offset = int(query @ least) + int(query[query < 0].sum()) * ((1 << row["bits"]) - 1)
                score = sum(((plane[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << w for w, plane in enumerate(total)) + offset
                found.append((np.full(len(at), query_id), ids[at], np.broadcast_to(score, len(at))))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    keys = ("size", "block", "pack")
    each = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    large = finite(vectors).where(~_fits(scale))
    if not large.isEmpty():
        each = each.unionAll(wide_scores(finite(queries).where(_fits(scale)).dropDuplicates(["vec_id"]), large, scale))
    large_asked = finite(queries).where(~_fits(scale)).dropDuplicates(["vec_id"])
    if not large_asked.isEmpty():
        each = each.unionAll(wide_scores(large_asked.join(quantised(queries, scale), "vec_id", "left_anti"), finite(vectors), scale))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    score = F.coalesce("score", F.raise_error(F.lit("the score of two vectors does not fit 64 bits")).cast("long"))
    return best.select("query_id", "rank", "vec_id", score.alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all vectors for each one whose id is divisible by 100."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)
