"""Near-duplicate documents by a chosen-path set similarity join.

Equal shingle sets count once. The rest are branched by minwise tokens: in each
of several independent trees a set follows the token that its node selects, and
only nodes that are still large branch again. All nodes are compared
exhaustively by signature, those that stay large block against block; whatever
looks similar there is confirmed on the full shingle sets, and the confirmed
links make the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import on_workers, small_batches, stored, table
from ordertide.llm.components import components
from ordertide.llm.word_hash import mixed, runs, word_hashes

TOKENS = 128
TREES = 16  # a link of similarity 0.85 is missed by all trees with a chance below 1e-6 at three tokens a path
DEPTH = 5
NODE = 200  # larger nodes branch, up to the last depth
BLOCK, BLOCK_BYTES = 2000, 16 << 20  # sets, and bytes of their shingles, that a task compares with as many others
MARGIN = 0.1  # about three standard deviations of a similarity estimated from 128 tokens


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; a shorter text is one run."""
    return [np.unique(runs(w, min(words, len(w)))) if len(w) else np.zeros(0, np.uint64) for w in word_hashes(texts, lower=True)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """``TOKENS`` minwise tokens for each of the non-empty sets."""
    out = np.zeros((len(sets), TOKENS), np.uint32)
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
    seeds = mixed(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    for i in range(TOKENS):
        out[:, i] = np.minimum.reduceat(low * seeds[2 * i] + (high ^ seeds[2 * i + 1]), starts)
    return out


def described(documents: DataFrame, words: int) -> DataFrame:
    """Per document the size and digest of its shingle set, its tokens' low halves and its root node in each tree."""
    def describe(batches):
        for whole in batches:
            for batch in small_batches([whole], most=4 << 20):
                sets = shingle_sets(batch.column("text").to_pylist(), words)
                some = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
                tokens, roots = [None] * len(sets), [None] * len(sets)
                if len(some):
                    every = signatures([sets[i] for i in some])
                    first = every[:, :: TOKENS // TREES].astype(np.uint64) | (np.arange(TREES, dtype=np.uint64) << np.uint64(32))
                    for i, own, root in zip(some, every.astype("<u2"), mixed(first).view(np.int64)):
                        tokens[i], roots[i] = own.tobytes(), root
                digests = [[int(np.bitwise_xor.reduce(mixed(s + np.uint64(k))).view(np.int64)) if len(s) else None for s in sets] for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[0], pa.int64()), pa.array(digests[1], pa.int64()),
                     pa.array(tokens, pa.binary()), pa.array(roots, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_a", "set_b", "tokens", "roots"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_a long, set_b long, tokens binary, roots array<long>")


def _stars(n: int, linked) -> np.ndarray:
    """For elements 0 to n - 1 the first element of the group that each reaches; ``linked(i, rest)`` tells which of ``rest`` i links to."""
    group, left = np.arange(n), np.arange(n)
    while len(left):
        root, todo, left = left[0], [left[0]], left[1:]
        while todo and len(left):  # elements already reached need no further comparison with one another
            hit = linked(todo.pop(), left)
            group[left[hit]] = root
            todo.extend(left[hit])
            left = left[~hit]
    return group


def block_pairs(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """``rows`` with a ``pair`` of blocks, repeated so that any two sets of a ``key``, dealt to so many ``blocks``, share a pair."""
    return (rows.withColumn("blocks", blocks.cast("long")).withColumn("own", F.pmod(F.xxhash64("set_id", key), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("own <> other or blocks = 1")
            .withColumn("pair", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).drop("blocks", "own", "other"))


def likely_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a`` to ``b`` that connect all sets which look similar in a node, with the ``node`` and whether it stayed large."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("set_id")
        tokens = np.frombuffer(b"".join(rows["tokens"].to_pylist()), "<u2").reshape(-1, TOKENS)
        group = _stars(len(rows), lambda i, rest: (tokens[rest] == tokens[i]).mean(1) >= similarity - MARGIN)
        shared = np.bincount(group, minlength=len(group))[group] > 1
        ids = rows["set_id"].to_numpy()
        return pa.table({"a": ids[shared], "b": ids[group][shared], "node": rows["node"].to_numpy()[shared] ^ ids[group][shared],
                         "large": rows["large"].filter(pa.array(shared))})

    compared = []
    nodes = sets.select("set_id", F.explode("roots").alias("node"))
    for depth in range(1, DEPTH + 1):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        sized = nodes.join(sizes, "node")
        if depth == DEPTH:
            paired = block_pairs(sized, "node", F.ceil(F.col("n") / BLOCK))
            compared.append(paired.select("set_id", F.xxhash64("node", "pair").alias("node"), (F.col("n") > NODE).alias("large")))
            break
        sized = stored(sized, "tree-nodes")
        compared.append(sized.where(F.col("n") <= NODE).select("set_id", "node", F.lit(False).alias("large")))
        large = sized.where(F.col("n") > NODE)
        if large.isEmpty():
            break
        at = F.pmod(F.xxhash64("node"), F.lit(TOKENS)).cast("int")
        nodes = large.join(sets.select("set_id", "tokens"), "set_id").select(
            "set_id", F.xxhash64("node", F.substring(F.col("tokens"), at * 2 + 1, F.lit(2))).alias("node"))
    every = compared[0]
    for more in compared[1:]:
        every = every.unionAll(more)
    return every.join(sets.select("set_id", "tokens"), "set_id").groupBy("node").applyInArrow(compare, "a long, b long, node long, large boolean")


def changed_shingles(texts: DataFrame, words: int) -> DataFrame:
    """Per row of ``texts`` the size of its shingle set and the shingles that only it or only its ``origin`` text has."""
    def compare(batches):
        last, shingles = None, np.zeros(0, np.uint64)
        for whole in batches:
            for batch in small_batches([whole], most=4 << 20):
                sizes, changes = [], []
                for own, origin in zip(shingle_sets(batch.column("text").to_pylist(), words), batch.column("origin").to_pylist()):
                    if origin != last:
                        last, shingles = origin, shingle_sets([origin], words)[0]
                    sizes.append(len(own))
                    changes.append(np.setxor1d(own, shingles, assume_unique=True).tobytes())
                yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("set_id"), pa.array(sizes, pa.int64()), pa.array(changes, pa.binary())],
                                                 ["part", "set_id", "size", "changes"])

    return texts.select("part", "set_id", "text", "origin").mapInArrow(compare, "part long, set_id long, size long, changes binary")


def _similar(sizes: np.ndarray, changes: list[np.ndarray], percent: int):
    """``linked(i, rest)`` for sets given by their ``sizes`` and their differences from one common set.

    Two sets differ by what their differences do not share, whatever the common
    set is. So shingles that most sets list are turned into shingles that the
    others list, and a comparison reads only what is rare.
    """
    n = len(sizes)
    owner, number = np.repeat(np.arange(n), [len(c) for c in changes]), np.unique(np.concatenate(changes), return_inverse=True)[1]
    most = np.bincount(number) > n / 2
    often, frequent = np.flatnonzero(most), most[number]
    has = np.zeros((len(often), n), bool)
    has[np.searchsorted(often, number[frequent]), owner[frequent]] = True
    lacked, lacking = np.nonzero(~has)
    owner, number = np.concatenate([owner[~frequent], lacking]), np.concatenate([number[~frequent], often[lacked]])
    listed = np.bincount(owner, minlength=n)
    own = np.split(number[np.argsort(owner, kind="stable")], np.cumsum(listed)[:-1])
    owners, counts = owner[np.argsort(number, kind="stable")], np.bincount(number)
    starts = np.cumsum(counts) - counts

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        many = counts[own[i]]
        at = np.repeat(starts[own[i]] - np.cumsum(many) + many, many) + np.arange(many.sum())
        apart = listed[i] + listed[rest] - 2 * np.bincount(owners[at], minlength=n)[rest]
        both = sizes[i] + sizes[rest]
        return 100 * (both - apart) >= percent * (both + apart)

    return linked


def confirmed_links(documents: DataFrame, members: DataFrame, crowds: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links between sets of the same ``part`` whose full shingle sets reach ``similarity``.

    A part of ``members`` is compared in one task. A part of ``crowds`` can have
    any size: its sets are stored as differences from the set that names the
    part, and compared block against block.
    """
    def confirm(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("set_id")
        changes = [np.frombuffer(c, np.uint64) for c in rows["changes"].to_pylist()]
        group = _stars(len(changes), _similar(rows["size"].to_numpy(), changes, round(100 * similarity)))
        ids = rows["set_id"].to_numpy()
        return pa.table({"a": ids[group != np.arange(len(ids))], "b": ids[group][group != np.arange(len(ids))]})

    texts = documents.select(F.col("doc_id").cast("long").alias("set_id"), "text")
    links = changed_shingles(texts.join(members, "set_id").withColumn("origin", F.lit(None).cast("string")), words).groupBy("part").applyInArrow(confirm, "a long, b long")
    if crowds.isEmpty():
        return links
    origins = texts.join(crowds.select(F.col("part").alias("set_id")).distinct(), "set_id").groupBy(F.col("set_id").alias("part")).agg(F.min("text").alias("origin"))
    changed = stored(changed_shingles(texts.join(crowds, "set_id").join(origins, "part"), words), "changed-shingles")
    blocks = changed.groupBy("part").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.length("changes")) / BLOCK_BYTES, F.lit(1))).alias("blocks"))
    return links.unionAll(block_pairs(changed.join(blocks, "part"), "part", F.col("blocks")).groupBy("part", "pair").applyInArrow(confirm, "a long, b long"))


def near_duplicates(documents: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, the size of its shingle set and ``component_id``, the smallest id that links reach.

    Documents are linked where their sets of ``words``-word shingles have a
    Jaccard similarity of ``similarity`` or more. A text without words is
    linked with nothing. Rows that share a ``doc_id`` are taken as one text's
    copies; rows without one are left alone, with a null component.
    """
    on_workers(documents.sparkSession)
    each = stored(described(documents, words), "shingle-sets")
    full = each.where("n_shingles > 0 and doc_id is not null")
    sets = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("set_id"), F.first("tokens").alias("tokens"), F.first("roots").alias("roots"))
    likely = stored(likely_links(stored(sets, "distinct-sets"), similarity), "likely-links")
    clusters = components(likely)
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    placed = clusters.join(sizes, "component")
    large = placed.where(F.col("n") > NODE).select(F.col("node").alias("set_id"))
    # A cluster is confirmed as a whole, or where it is too large, crowd by crowd and node by node. Sets that look
    # similar in nodes that stayed large make a crowd; a node within one crowd has nothing to add to it.
    crowds = stored(components(likely.where("large")).select(F.col("node").alias("set_id"), F.col("component").alias("part")).join(large, "set_id", "left_semi"), "crowds")
    nodes = likely.where("not large").select(F.col("a").alias("set_id"), F.col("node").alias("part")).distinct().join(large, "set_id", "left_semi")
    crowd = F.coalesce("crowd", "set_id")
    mixed_nodes = nodes.join(crowds.withColumnRenamed("part", "crowd"), "set_id", "left").groupBy("part").agg(F.min(crowd).alias("low"), F.max(crowd).alias("high")).where("low < high")
    members = placed.where(F.col("n") <= NODE).select(F.col("node").alias("set_id"), F.col("component").alias("part")).unionAll(
        nodes.join(mixed_nodes.select("part"), "part", "left_semi").select("set_id", "part"))
    groups = components(confirmed_links(documents, members, crowds, words, similarity))
    named = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "set_id").alias("component_id"))
    return (each.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group by three-word shingles at a similarity of 0.85, keeping one of each."""
    found = near_duplicates(table(spark, data_dir, "documents"), 3, 0.85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
