"""Text operators against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from ordertide.llm import bpe, decontaminate, language, near_duplicates, quality, repeated_passages, token_files
from ordertide.llm.common import work_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, score string"
LONG = " ".join(f"word{i}" for i in range(120))


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: copies, near copies, shared passages, nulls, emptiness and unusual characters.
    texts = [LONG, LONG, LONG.replace("word60 ", "other "), "before " + " ".join(LONG.split()[20:90]) + " after", None, "", "  \n\t ", "one", "One",
             "Ça va\u00a0très  bien ?\n\n  It's <|endoftext|> 12three\u3000x 안녕 하세요 !?", "x" * 3000, "the same again " * 400]
    return [(i, t, "en", "a", len(t or ""), "old", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(docs, rows, none):
    first, expected = {}, {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), doc_id) < doc_id:
                gone[i:i + 50] = [True] * 50
        expected[doc_id] = gone
    assert {r.doc_id: r.removed for r in repeated_passages.repeated_words(docs).collect()} == expected
    kept = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs).collect()}
    assert 1 not in kept and kept[3] == "before after" and kept[0] == LONG and kept[4] is None and kept[5] == ""
    assert repeated_passages.without_repeats(none).count() == 0


def test_rows_without_id_lose_nothing_and_stay_spread(spark):
    rows = [(None, LONG)] * 40 + [(1, LONG), (2, LONG)]
    found = repeated_passages.repeated_words(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    without = found.where("doc_id is null").select(F.spark_partition_id().alias("task"), "removed").collect()
    assert len(without) == 40 and all(r.removed == [False] * 120 for r in without) and len({r.task for r in without}) > 1
    assert {r.doc_id: set(r.removed) for r in found.where("doc_id is not null").collect()} == {1: {False}, 2: {True}}


def test_near_duplicates_match_brute_force(docs, rows, none):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    parent = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                parent = {k: min(parent[a], parent[b]) if v in (parent[a], parent[b]) else v for k, v in parent.items()}
    found = near_duplicates.near_duplicates(docs, 3, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), parent[i]) for i in sets}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_copies_that_only_their_original_links_are_one_group(spark):
    # Made-up texts: each copy has its own 10 of 200 words replaced, so that hardly any two copies reach 0.85, but each with the original does.
    chance, original = random.Random(5), [f"w{i}" for i in range(200)]
    texts = {i: list(original) for i in range(2500)}
    for i in texts.keys() - {1700}:
        for at in chance.sample(range(200), 10):
            texts[i][at] = f"own{i}x{at}"
    family = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string").repartition(8)
    assert {r.component_id for r in near_duplicates.near_duplicates(family, 1, 0.85).collect()} == {0}

    group, sets = {i: i for i in texts if i != 1700}, {i: set(t) for i, t in texts.items()}

    def first(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(group, 2):
        shared = len(sets[a] & sets[b])
        if 100 * shared >= 85 * (400 - shared):
            low, high = sorted((first(a), first(b)))
            group[high] = low
    found = near_duplicates.near_duplicates(family.where("doc_id <> 1700"), 1, 0.85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: first(i) for i in group}


def test_contamination_finds_and_removes_benchmark_words(spark, docs, none):
    items = spark.createDataFrame([(1, " ".join(LONG.upper().split()[30:42])), (2, "same again the"), (3, None), (4, "")], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, sorted(r["items"])) for r in decontaminate.contamination(docs, items).collect()}
    assert found[0] == (12, [1]) and found[3] == (12, [1]) and found[11] == (1197 + 0, [2]) and found[4] == found[10] == (0, [])
    clean = {r.doc_id: r for r in decontaminate.remove_contamination(docs, items).collect()}
    assert "word35" not in clean[0].text and "word29 word42" in clean[0].text and clean[0].n_chars == len(clean[0].text)
    assert clean[9].text == docs.where("doc_id = 9").first().text and clean[0].removed == "old"
    assert decontaminate.contamination(none, items).count() == 0
    assert decontaminate.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_bpe_equals_the_library_and_decodes_to_the_text(docs, rows, none):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect()}
    for doc_id, text, *_ in rows:
        assert found[doc_id].ids == own.encode_ordinary(text or "")
        assert bytes(found[doc_id].decoded) == (text or "").encode()
    assert bpe.encode_documents(none, ranks).count() == 0


def test_token_files_keep_order_and_ids(spark, docs, rows, none):
    import zlib

    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    start, expected = 0, []
    for doc_id, text, *_ in rows:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    files = token_files.write_token_files(docs, work_folder(spark, "test"), path)
    assert sorted(map(tuple, token_files.read_token_files(files).collect())) == expected
    assert token_files.read_token_files(token_files.write_token_files(none, work_folder(spark, "test"), path)).count() == 0


def test_packed_blocks_round_trip():
    import numpy as np

    for ids in ([], [5], [7] * 3000, [*range(2000), 2**32 - 1, 0]):
        data, *rest = token_files.pack(np.array(ids, np.uint32))
        assert token_files.unpack(data, *rest)[:len(ids)].tolist() == ids


def test_languages_are_learned_and_texts_without_letters_undetermined(spark, none):
    # Made-up languages with alphabets of their own.
    train = [(i, "abc cab bca " * 5 if i % 2 else "xyz zyx yxz " * 5, "aa" if i % 2 else "bb") for i in range(20)]
    names, matrix = language.fit_languages(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "cab abc", "x"), (2, "zyx", "x"), (3, None, "x"), (4, "12 !", "x"), (5, "abc " * 600_000, "x")], "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_language(asked, names, matrix).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["aa", "bb", "und", "und", "aa"] and found[3][1] == 0
    assert language.fit_languages(none)[0] == []
    assert {r.lang_pred for r in language.predict_language(asked, [], matrix[:0]).collect()} == {"und"}


def test_quality_separates_held_out_documents(spark, medium_dir, docs, none):
    found = quality.document_quality(spark, medium_dir).join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id")
    rates = {r["quality"]: r["kept"] for r in found.where("toxic = 0").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.9 and rates[0] < 0.2
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).where("accepted").count() == docs.count()
    assert quality.score_quality(none, quality.fit_quality(none, labels)).count() == 0


def test_digest_of_kept_words(spark, small_dir):
    row = repeated_passages.document_repeats(spark, small_dir).where("n_removed = 0 and n_words > 0").orderBy("doc_id").first()
    text = spark.read.parquet(f"{small_dir}/documents.parquet").where(F.col("doc_id") == row.doc_id).first().text
    assert row.kept_sha256 == hashlib.sha256(" ".join(re.findall(r"[^\x20\x09-\x0D]+", text)).encode()).hexdigest()
