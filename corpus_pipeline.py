"""A training corpus from raw documents: filtered, de-duplicated, decontaminated and tokenised.

Each stage takes the documents that the one before it kept, stored as Parquet,
and the folder of the other tables. All but the last return documents again,
with all their columns. Repeated rows are treated alike; what happens to null
and empty texts is said at each stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordertide.llm.bpe import encode_documents, read_ranks
from ordertide.llm.common import stored, table
from ordertide.llm.decontaminate import remove_contamination
from ordertide.llm.near_duplicates import near_duplicates
from ordertide.llm.quality import accepted_documents
from ordertide.llm.repeated_passages import without_repeats


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; those without words go."""
    return accepted_documents(docs, table(spark, sf_dir, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; texts without words, and rows without an id, all stay."""
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier one has; null and empty texts stay."""
    return without_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the words of benchmark items; null and empty texts stay."""
    return remove_contamination(docs, table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's byte-level BPE ids, none for null and empty texts."""
    return encode_documents(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", first_passages),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
