"""Hard negatives against a complete search, and the tile product against exact arithmetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.llm import hard_negatives as mining


def plain(rows, anchors, scale=256):
    whole = {i: (label, [math.floor(x * scale) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in filter(anchors, whole):
        ranked = sorted((-sum(x * y for x, y in zip(whole[a][1], v)), i, label) for i, (label, v) in whole.items() if i != a and len(v) == len(whole[a][1]))
        same, others = [[r for r in ranked if (r[2] == whole[a][0]) is s] for s in (True, False)]
        for p, positive, _ in same[:5]:
            fitting = [(i, -s) for s, i, _ in others if 50 * -p <= 100 * -s <= 95 * -p]
            out += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fitting[:3], 1)]
    return sorted(out)


def test_negatives_match_a_complete_search(spark, monkeypatch):
    monkeypatch.setattr(mining, "TILE_ROWS", 40)  # several tiles, lanes and heaps to merge
    monkeypatch.setattr(mining, "ANCHOR_ROWS", 7)
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), [rng.choice([-.5, 0., .25, .5, 1.]) for _ in range(6)]) for i in range(300)]
    rows += [(300, None, [1.] * 6), (301, 1, None), (302, 1, [1., None, 1., 1., 1., 1.]), (303, 1, [float("nan")] * 6), (304, 2, [float("inf")] * 6),
             (310, 0, [1., 1.]), (311, 0, [1., .9]), (312, 1, [.8, .8]), (320, 1, []), (-10, 2, [-1.] * 6)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, embedding array<double>, goals string")
    got = mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)
    assert mining.hard_negatives(vectors.unionAll(vectors), F.col("vec_id") == 10).count() == got.where("anchor_id = 10").count()
    assert mining.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_scores_beyond_64_bits_are_an_error(spark):
    vectors = spark.createDataFrame([(i, 1, [1e15, 1e15]) for i in range(3)], "vec_id long, label int, embedding array<double>")
    with pytest.raises(Exception, match="may not fit 64 bits"):
        mining.hard_negatives(vectors, F.col("vec_id") == 0).collect()


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 47), (70, 131, 200)])
def test_tile_product_is_exact_for_any_shape(shape):
    rng = np.random.default_rng(0)
    a, b = rng.integers(-2 ** 27, 2 ** 27, shape[:2]), rng.integers(-2 ** 27, 2 ** 27, shape[1:])
    assert (mining.product(a, b) == (a.astype(object) @ b.astype(object))).all()
