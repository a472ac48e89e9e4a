"""Removing passages that an earlier document already has.

A thin, content-chosen sample of short phrases shows where documents may share
a passage. Only there are the windows of full length hashed and confirmed as
recurring across documents. The confirmed passages are compiled into
Aho-Corasick automata, one for each shard of documents, and every document is
streamed through its shard's automaton to locate all their occurrences.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.llm.common import extended, on_workers, packed, small_batches, stored, table, unpacked
from ordertide.llm.word_hash import runs, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHARD_DOCUMENTS = 250


def chosen_phrases(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all half-window phrases, and for each window the start of the smallest one inside it.

    Equal windows choose equal phrases, wherever they stand.
    """
    width = max(1, window // 2)
    phrases = runs(words, width)
    if len(words) < window:
        return phrases, np.zeros(0, np.int64)
    inside = np.lib.stride_tricks.sliding_window_view(phrases, window - width + 1)
    return phrases, inside.argmin(1) + np.arange(len(inside))


def shared_phrases(documents: DataFrame, window: int) -> DataFrame:
    """``phrase`` and ``doc_id`` of the chosen phrases that more than one document has."""
    def choose(batches):
        for batch in small_batches(batches):
            ids, found = batch.column("doc_id").to_pylist(), []
            for words in word_hashes(batch.column("text").to_pylist()):
                phrases, chosen = chosen_phrases(words, window)
                found.append(np.unique(phrases[np.unique(chosen)]))
            owner = np.repeat(np.array(ids, np.int64), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)), pa.array(owner)], ["phrase", "doc_id"])

    chosen = documents.select("doc_id", "text").mapInArrow(choose, "phrase long, doc_id long")
    several = chosen.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("phrase")
    return chosen.join(several, "phrase", "left_semi")


def recurring_windows(sharded: DataFrame, phrases: DataFrame, window: int) -> DataFrame:
    """``shard``, ``doc_id`` and ``start`` of the windows that also start in a document with a smaller id, and the smallest."""
    def windows(docs: pa.Table, shared: pa.Table) -> pa.Table:
        known: dict[int, np.ndarray] = {}
        if len(shared):
            shared = shared.sort_by("doc_id")
            ids, first = np.unique(shared["doc_id"].to_numpy(), return_index=True)
            known = dict(zip(ids.tolist(), np.split(shared["phrase"].to_numpy().view(np.uint64), first[1:])))
        rows = [r for r in zip(docs["shard"].to_pylist(), docs["doc_id"].to_pylist(), docs["text"].to_pylist()) if r[1] in known]
        out = [(np.zeros(0, np.int64),) * 4]
        for (shard, doc_id, _), words in zip(rows, word_hashes([r[2] for r in rows])):
            all_phrases, chosen = chosen_phrases(words, window)
            at = np.flatnonzero(np.isin(all_phrases[chosen], known[doc_id]))
            out.append((np.full(len(at), shard), np.full(len(at), doc_id), at, runs(words, window)[at].view(np.int64)))
        return pa.table(dict(zip(("shard", "doc_id", "start", "hash"), map(np.concatenate, zip(*out)))))

    each = stored(sharded.groupBy("shard").cogroup(phrases.groupBy("shard"))
                  .applyInArrow(windows, "shard long, doc_id long, start long, hash long"), "windows")
    first = each.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    return each.join(first, "hash").where("first < doc_id").select("shard", "doc_id", "start", "first")


def covering(starts: np.ndarray, window: int) -> list[int]:
    """As few of the sorted ``starts`` as cover the same words."""
    kept: list[int] = []
    for start, after in zip(starts, [*starts[1:], math.inf]):
        if not kept or after > kept[-1] + window:
            kept.append(int(start))
    return kept


def locate(words: list[list[str]], ids: list[int], passages: dict[int, list[tuple[int, int]]], window: int) -> list[np.ndarray]:
    """For each document the words inside a passage that a document with a smaller id has first.

    ``passages`` names passages by a document, with start and first owner.
    """
    numbers: dict[str, int] = {}
    coded = [tuple(numbers.setdefault(w, len(numbers) + 1) for w in own) for own in words]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for own, doc_id in zip(coded, ids):
        for start, first in passages.get(doc_id, ()):
            automaton.add_word(own[start:start + window], first)
    removed = [np.zeros(len(own) + 1, np.int64) for own in coded]
    if len(automaton):
        automaton.make_automaton()
        for own, doc_id, marks in zip(coded, ids, removed):
            for end, first in automaton.iter(own) if len(own) >= window else ():
                if first < doc_id:
                    marks[end - window + 1] += 1
                    marks[end + 1] -= 1
    return [np.cumsum(marks)[:-1] > 0 for marks in removed]


def finished_words(documents: DataFrame, window: int, finish: Callable[[pa.RecordBatch], pa.RecordBatch], result: Callable[[StructType], StructType]) -> DataFrame:
    """What ``finish`` makes of the rows of :func:`repeated_words`, a few at a time; ``result`` makes its schema from theirs.

    It runs in the Python worker that marks the words. A later Python step would
    start a second worker for every task, and both would hold the texts.
    """
    spark = documents.sparkSession
    on_workers(spark)
    own = documents.drop("removed", "shard").withColumn("doc_id", F.col("doc_id").cast("long"))
    with_id = own.where("doc_id is not null")
    shards = max(1, math.ceil(with_id.count() / SHARD_DOCUMENTS))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards))
    sharded, named = with_id.withColumn("shard", shard), with_id.select("doc_id", "text")
    found = recurring_windows(named.withColumn("shard", shard), shared_phrases(named, window).withColumn("shard", shard), window)
    schema = result(extended(own.schema, "removed array<boolean>"))

    def mark(docs: pa.Table, windows: pa.Table) -> pa.Table:
        ids = docs["doc_id"].to_pylist()
        passages: dict[int, list[tuple[int, int]]] = {}
        if len(windows):
            windows = windows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            owner, start, first = (windows[c].to_numpy() for c in ("doc_id", "start", "first"))
            names, at = np.unique(owner, return_index=True)
            for name, a, b in zip(names.tolist(), at, [*at[1:], len(owner)]):
                by_start = dict(zip(start[a:b].tolist(), first[a:b].tolist()))
                passages[name] = [(s, by_start[s]) for s in covering(np.unique(start[a:b]), window)]
        words = [WORD.findall(t or "") for t in docs["text"].to_pylist()]
        removed = locate(words, ids, passages, window)
        del words
        marked = docs.drop_columns(["shard"]).append_column("removed", pa.array([r.tolist() for r in removed], pa.list_(pa.bool_())))
        return pa.Table.from_batches([finish(batch) for batch in small_batches(marked.to_batches())])

    def keep(batches):
        for batch in small_batches(batches):
            removed = [[False] * len(WORD.findall(t or "")) for t in batch.column("text").to_pylist()]
            yield finish(pa.RecordBatch.from_arrays([*batch.columns, pa.array(removed, pa.list_(pa.bool_()))], [*batch.schema.names, "removed"]))

    marked = sharded.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(mark, schema)
    return marked.unionAll(own.where("doc_id is null").mapInArrow(keep, schema))


def repeated_words(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents`` with ``removed``: for each word of the text whether it lies in a repeated passage.

    A passage is a run of ``window`` words, compared as written, that also
    starts in a document with a smaller ``doc_id``; all are judged on the input.
    Null, empty and shorter texts lose nothing, nor do rows without ``doc_id``.
    Rows that share a ``doc_id`` count as one document and don't repeat each other.
    """
    return finished_words(documents, window, lambda marked: marked, lambda schema: schema)


def without_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; texts that lose nothing stay as they are.

    Kept words of a shortened text are joined by single spaces, ``n_chars`` is
    brought up to date where present, and texts left without words are dropped.
    Null and empty texts and rows without ``doc_id`` stay. Other columns,
    whatever their names, are returned as they came.
    """
    own = ["doc_id", "text"] + ["n_chars"] * ("n_chars" in documents.columns)

    def shorten(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, hit = [], []
        for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
            hit.append(any(removed))
            texts.append(" ".join(w for w, r in zip(WORD.findall(text), removed) if not r) if hit[-1] else text)
        columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(texts, pa.string()), "hit": pa.array(hit, pa.bool_())}
        del columns["removed"]
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    shorter = finished_words(packed(documents, *own), window, shorten, lambda schema: extended(StructType(schema.fields[:-1]), "hit boolean"))
    shorter = shorter.where(~F.col("hit") | (F.col("text") != ""))
    if "n_chars" in own:
        shorter = shorter.withColumn("n_chars", F.when(F.col("hit"), F.length("text")).otherwise(F.col("n_chars")))
    return unpacked(shorter, documents, *own)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words that lie in repeated passages of 50 words, and a digest of the rest."""
    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text, removed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "removed"))):
            kept = [w for w, r in zip(WORD.findall(text or ""), removed) if not r]
            rows.append({"doc_id": doc_id, "n_words": len(removed), "n_removed": len(removed) - len(kept), "kept_sha256": hashlib.sha256(" ".join(kept).encode()).hexdigest()})
        return pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))

    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return finished_words(documents, 50, digest, lambda _: StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_sha256 string"))
