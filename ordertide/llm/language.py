"""Language identification by multinomial naive Bayes over hashed character n-grams.

Tasks count each language's n-grams, Spark adds the counts up, and the matrix
of log-probabilities, whose size is fixed by the number of languages and hash
buckets, is broadcast to score whole texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import extended, on_workers, small_batches, table

BUCKETS = 1 << 14
GRAM = 3
MAX_LANGUAGES = 1000
PIECE = 1 << 20  # characters worked on at once, so that a text of any length fits
LETTER = regex.compile(r"\p{L}")


def gram_buckets(texts: list[str], buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash buckets of all character n-grams: first text's index, each gram's text (from it), each gram's bucket.

    Every text counts as lower-cased and between two spaces. Long texts come in
    overlapping pieces, short ones together.
    """
    def hashed(first: int, parts: list[str]):
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        mixed = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:] * np.uint64(0x165667B19E3779F9)
        whole = owner[:-2] == owner[2:]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return first, owner[:-2][whole], ((mixed >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)[whole]

    parts, size, first = [], 0, 0
    for i, text in enumerate(texts):
        text = f" {text.lower()} "
        if size + len(text) > PIECE and parts:
            yield hashed(first, parts)
            parts, size = [], 0
        if not parts:
            first = i
        while len(text) > PIECE:
            yield hashed(i, [text[:PIECE]]) if not parts else hashed(first, parts)
            if parts:
                parts, size, first = [], 0, i
            else:
                text = text[PIECE - GRAM + 1:]
        parts.append(text)
        size += len(text)
    if parts:
        yield hashed(first, parts)


def gram_counts(labelled: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Number of n-grams per language and bucket over all rows with a text and a ``lang``."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            names = sorted(set(langs))
            codes = np.array([names.index(x) for x in langs])
            for first, owner, bucket in gram_buckets(texts, buckets):
                found = np.bincount(codes[first + owner] * buckets + bucket, minlength=len(names) * buckets).reshape(-1, buckets)
                for name, row in zip(names, found):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(row[at])],
                                             ["lang", "bucket", "n"])

    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    return rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame, buckets: int = BUCKETS) -> tuple[list[str], np.ndarray]:
    """Language names and their log-probabilities per bucket, with add-one smoothing."""
    on_workers(labelled.sparkSession)
    counts = gram_counts(labelled, buckets).toPandas()
    names = sorted(counts["lang"].unique())
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"{len(names)} languages; the broadcast matrix is limited to {MAX_LANGUAGES}")
    matrix = np.ones((len(names), buckets))
    matrix[counts["lang"].map({x: i for i, x in enumerate(names)}).to_numpy(int), counts["bucket"].to_numpy(int)] += counts["n"].to_numpy(float)
    return names, np.log(matrix / matrix.sum(1, keepdims=True)) if names else matrix


def predict_language(documents: DataFrame, names: list[str], matrix: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's posterior probability, to every row.

    A null text, one without letters, and every text of a model without
    languages get ``und`` and 0. Ties go to the first name. Repeated rows are
    each scored; input columns named like a result column are replaced.
    """
    spark = documents.sparkSession
    on_workers(spark)
    model = spark.sparkContext.broadcast((names, np.ascontiguousarray(matrix.T.astype(np.float32))))
    kept = documents.drop("lang_pred", "score")

    def score(batches):
        names, by_bucket = model.value
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            total = np.zeros((len(texts), max(1, len(names))))
            if names:
                for first, owner, bucket in gram_buckets([x or "" for x in texts], len(by_bucket)):
                    if len(owner):
                        starts = np.flatnonzero(np.diff(owner, prepend=-1))
                        total[first + owner[starts]] += np.add.reduceat(by_bucket[bucket], starts, axis=0, dtype=np.float64)
            best = total.argmax(1)
            posterior = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            known = np.array([bool(names and x and LETTER.search(x)) for x in texts], bool)
            labels = [names[b] if k else "und" for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(labels, pa.string()), pa.array(np.where(known, posterior, 0.0))],
                                             [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(score, extended(kept.schema, "lang_pred string, score double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled documents."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = table(spark, data_dir, "documents").withColumn("held_out", fold)
    names, matrix = fit_languages(docs.where("not held_out and doc_id is not null"))
    return predict_language(docs.select("doc_id", "text", "held_out"), names, matrix).drop("text")
