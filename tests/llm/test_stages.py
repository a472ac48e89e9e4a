"""The corpus pipeline's stages on made-up documents with unluckily named columns."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordertide.llm.decontaminate import remove_contamination
from ordertide.llm.repeated_passages import document_repeats, without_repeats

EXTRA = ["hit", "doc_key", "kept", "shard", "removed", "accepted", "quality_score", "good", "rest", "words", "component_id", "n_words"]
SAID = " ".join(f"said{i}" for i in range(80))
BENCHMARK = "what is the capital of the largest island in that sea"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stages"))
    good, bad = "A clear and useful text about rivers number ", "buy cheap pills now click here number "
    texts = [(good if i % 2 else bad) * (1 + i % 3) + str(i) for i in range(60)]
    texts += [SAID, SAID + " end", "first " + SAID[6:] + " then " + " ".join(f"own{i}" for i in range(300)), f"He asked: {BENCHMARK.title()}? Nobody knew.", BENCHMARK, None, ""]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in EXTRA]).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", BENCHMARK)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _after(spark, folder, stage):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert out.schema.simpleString() == docs.schema.simpleString()
    rows = {r.doc_id: r for r in out.collect()}
    assert all(r[c] == f"{c} {r.doc_id}" for r in rows.values() for c in EXTRA)
    assert all(r.n_chars == len(r.text or "") for r in rows.values())
    return rows, {r.doc_id: r.text for r in docs.collect()}


def test_quality_keeps_what_labels_call_good(spark, folder):
    kept, _ = _after(spark, folder, "quality classifier")
    assert {i for i in kept if i < 60} == set(range(1, 60, 2)) and not {65, 66} & set(kept)


def test_one_of_each_group_stays(spark, folder):
    kept, texts = _after(spark, folder, "near-duplicate removal")
    assert {i for i in set(texts) - set(kept) if i >= 60} == {61}


def test_later_passages_are_cut(spark, folder):
    kept, texts = _after(spark, folder, "repeated passage removal")
    assert kept[60].text == SAID and kept[61].text == "end" and kept[62].text == "first then " + " ".join(f"own{i}" for i in range(300))
    assert all(kept[i].text == texts[i] for i in texts if i not in (61, 62))


def test_passages_are_found_and_cut_by_one_python_worker_per_task(spark, folder):
    def python_steps(node, above=0):
        """The most Python steps that a task runs one behind the other."""
        steps = 0 if "Exchange" in node.nodeName() else above + ("InArrow" in node.nodeName())
        return max([steps, *(python_steps(node.children().apply(i), steps) for i in range(node.children().size()))])

    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for found in (without_repeats(documents), document_repeats(spark, folder)):
        assert python_steps(found._jdf.queryExecution().executedPlan().initialPlan()) == 1


def test_benchmark_words_are_cut(spark, folder):
    kept, texts = _after(spark, folder, "benchmark decontamination")
    assert 64 not in kept and kept[63].text == "He asked: Nobody knew."
    assert all(kept[i].text == texts[i] for i in texts if i not in (63, 64))


def test_all_stages_in_a_row_encode_what_is_left(spark, folder):
    rows = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    assert 1 in rows and not {*range(0, 60, 2), 61, 64, 65, 66} & set(rows) and all(rows.values())


def test_removing_a_quarter_of_a_million_words_takes_seconds(spark):
    docs = spark.createDataFrame([(1, f"clean {(BENCHMARK + ' ') * 22_000}end")], "doc_id long, text string")
    item = spark.createDataFrame([(1, BENCHMARK)], "item_id int, text string")
    start = time.monotonic()
    assert remove_contamination(docs, item).first().text == "clean end"
    assert time.monotonic() - start < 60
