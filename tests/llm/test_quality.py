"""Co-training on made-up documents: what unlabelled ones teach, and the counts behind it."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ordertide.llm import quality

COLUMNS = "doc_id long, text string, source string, lang string"


@pytest.fixture(scope="module")
def documents(spark):
    # Labelled ones are about rivers or pills; only unlabelled ones speak of quartz and of zorp.
    rows = [(i, f"clear water of river number{i}", "books", "en") if i % 2 else (i, f"cheap pills at shop number{i}", "ads", "en") for i in range(400)]
    rows += [(i, f"quartz stones number{i}", "books", "en") if i % 2 else (i, f"zorp machines number{i}", "ads", "en") for i in range(400, 1000)]
    return spark.createDataFrame([*rows, (1000, None, None, None), (None, "", "ads", None)], COLUMNS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(400)] + [(401, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")


def test_words_of_unlabelled_documents_are_learned(spark, documents, labels):
    model = quality.fit_quality(documents, labels)
    asked = spark.createDataFrame([(1, "quartz", None, None), (2, "zorp", None, None), (3, "", "books", "en")], COLUMNS)
    score = {r.doc_id: r.quality_score for r in quality.score_quality(asked, model).collect()}
    assert score[1] > score[2] and score[3] == 0


def test_sample_bound_leaves_other_labelled_documents_to_teach_unlabelled(documents, labels):
    model = quality.fit_quality(documents, labels, most=200)
    kept = {r.doc_id for r in quality.score_quality(documents, model).where("accepted").collect()}
    assert kept == set(range(1, 1000, 2))


def test_judged_features_match_a_plain_count(spark, documents):
    edges = np.zeros((10, 9))
    sizes = (quality.WORDS, 2 * quality.NAMES + 10 * quality.BINS)
    rows = [r for r in documents.collect() if r.text and not (r.doc_id is not None and r.doc_id < 10)]
    words = quality._distinct_words([r.text for r in rows])
    metadata = quality._metadata_rows([r.source for r in rows], [r.lang for r in rows], quality._layout([r.text for r in rows]), edges)
    metadata = metadata.features.reshape(len(rows), -1)
    weights = [np.zeros(size + 1) for size in sizes]
    weights[1][int(metadata[[r.source for r in rows].index("ads")][0])] = -5.0
    weights[1][-1] = 2.0
    first = spark.createDataFrame([(i,) for i in range(10)], "doc_id long")
    found = quality.judged_features(quality.unlabelled_features(documents, first, edges), weights, [(math.inf, math.inf), (1.0, 1.0)], sizes)
    good, bad = ({}, {})
    for row, own in zip(rows, words):
        for feature in own.tolist():
            side = bad if row.source == "ads" else good
            side[feature] = side.get(feature, 0) + 1
    n_bad = sum(r.source == "ads" for r in rows)
    n_good, share = len(rows) - n_bad, n_bad / len(rows)
    for feature in {*good, *bad}:
        a, b = good.get(feature, 0), bad.get(feature, 0)
        n = a + b
        depends = n >= 5 and (b - n * share) ** 2 >= quality.TELLING * max(n * share * (1 - share) * (1 - n / len(rows)), 1e-9)
        expected = math.log((a + 1) / (n_good + 2)) - math.log((b + 1) / (n_bad + 2)) if depends else 0
        assert found[0][feature] == pytest.approx(expected)
    assert np.count_nonzero(found[0]) > 4 and not found[1].any()
