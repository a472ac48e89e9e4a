"""Archives, URL rules and vector search on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import math

import pytest

from ordertide.llm import url_filter, vector_search, web_archive
from ordertide.llm.common import work_folder


def test_archived_pages_come_back_through_the_index(spark):
    rows = [(3, "http://a.com/x", "same"), (1, "http://b.a.com/", "same"), (2, None, None), (5, "http://a.com/x", ""), (4, "http://c.org/ü?\r\nq", "<p>ü\r\n\r\n</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = work_folder(spark, "test")
    captures = web_archive.write_archives(pages, folder)
    index = web_archive.write_index(captures, folder)
    found = {r.page_id: tuple(r)[1:] for r in web_archive.read_records(web_archive.look_up(captures.select("key"), index)).collect()}
    first = {1: None, 2: None, 3: 1, 4: None, 5: 2}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert found[page_id] == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if first[page_id] else "response", first[page_id])
    asked = spark.createDataFrame([("com,a)/x",), ("com,nowhere)/",), (None,)], "key string")
    assert sorted(r.page_id for r in web_archive.look_up(asked, index).collect()) == [3, 5]
    empty = web_archive.write_archives(pages.limit(0), folder)
    assert web_archive.read_records(web_archive.look_up(empty.select("key"), web_archive.write_index(empty, folder))).count() == 0


def test_longest_rule_wins(spark):
    urls = ["http://example.net/x", "http://www.Example.NET/en/1", "x://example.com/de/", "x://badexample.com/de/", "x://a.org/fr/?q", "x://a.org/fr", None, "no scheme", "x://", "x://net"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)] + [(0, urls[0], "old")], "page_id long, url string, rule string")
    rules = spark.createDataFrame([*url_filter.RULES, ("block", None, "/")], "verdict string, host string, path string")
    found = url_filter.judge_urls(pages, rules)
    assert found.count() == len(urls) + 1
    assert [r.rule for r in found.dropDuplicates(["page_id"]).orderBy("page_id").collect()] == [
        "net/", "example.net/en/", "example.com/de/", None, "org/fr/", None, None, None, None, None]
    assert found.where("rule is null and verdict <> 'allow'").count() == 0
    assert url_filter.judge_urls(pages, rules.limit(0)).where("rule is not null").count() == 0


def test_top_rows_match_brute_force(spark):
    vectors = {i: [math.sin(i * k + k) for k in range(1, 6)] for i in range(300)} | {i: [0.5] * 5 for i in range(300, 340)}
    odd = [(900, None), (901, [None] * 5), (902, [math.inf] * 5), (903, [math.nan] * 5), (904, [0.1]), (None, [0.1] * 5)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    whole = {r.vec_id: r.v for r in vector_search.quantised(table).collect() if len(r.v) == 5}
    assert whole.keys() == vectors.keys()
    expected = {(q, rank, i, score) for q in range(0, 340, 100)
                for rank, (score, i) in enumerate(((-s, i) for s, i in sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]), 1)}
    assert {tuple(r) for r in vector_search.nearest(table, table.where("vec_id % 100 = 0"), 10).collect()} == expected
    assert vector_search.nearest(table.limit(0), table, 3).count() == 0


def test_large_components_take_part_on_both_sides(spark):
    vectors = {0: [1.0, -2.0], 1: [300000.0, 1.0], 2: [-400000.5, 3.0], 3: [0.25, 0.5], 4: [-1e30, 0.0], 100: [262144.0, -5.0]}
    table = spark.createDataFrame([*vectors.items(), (5, [math.inf, 1.0]), (6, [1.0, None])], "vec_id long, embedding array<double>")
    whole = {i: [math.floor(x * 1024) for x in v] for i, v in vectors.items()}
    expected = {(q, rank, i, -score) for q in (0, 100)
                for rank, (score, i) in enumerate(sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:3], 1)}
    asked = table.where("vec_id % 100 = 0")
    assert {tuple(r) for r in vector_search.nearest(table, asked, 3).collect()} == expected
    with pytest.raises(Exception, match="does not fit 64 bits"):
        vector_search.nearest(table, asked, 5).collect()
    with pytest.raises(Exception, match="does not fit 64 bits"):
        vector_search.nearest(table, table.where("vec_id = 2"), 1).collect()


def test_long_vectors_of_large_components_never_overflow(spark):
    def vectors(*values):
        return spark.createDataFrame([(i, [v] * 512) for i, v in enumerate(values)], "vec_id long, embedding array<double>")

    near = vector_search.nearest(vectors(1e5, 1.2e5, 1.1e5), vectors(1e5), 2).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(near, key=lambda r: r.rank)] == [(1, 1, 512 * 102400000 * 122880000), (2, 2, 512 * 102400000 * 112640000)]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        vector_search.nearest(vectors(2.5e5, 2.5e5, 1.0), vectors(2.5e5), 2).collect()
