"""Finding and removing benchmark passages in training documents.

Windows of ten normalised benchmark words form a hash set that is broadcast;
every window of every document is looked up in it, and hits are confirmed on
the words themselves. Only built-in functions run, also on the main path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import ascii_lower, packed, table, unpacked

# ASCII letters and digits and everything beyond ASCII belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WINDOW = 10
# Windows broadcast at once; a larger benchmark takes several passes.
BROADCAST_WINDOWS = 1_000_000


def words(text: Column) -> Column:
    """The text's words, as written; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS + "+"), "")


def _folded(text: Column) -> Column:
    """A quick lower-casing for hashing: equal words up to the case of A-Z stay equal.

    Read as Latin-1, every byte keeps its place and lower-casing depends on no
    neighbour; it may make different words equal, which the check of hits undoes.
    """
    return F.lower(F.decode(F.encode(text, "UTF-8"), "ISO-8859-1"))


def _windows(items: DataFrame, width: int) -> DataFrame:
    """One row per run of ``width`` words of ``text``, with its ``start`` and ``hash``, and all words as ``written``."""
    split = items.withColumns({"folded": words(_folded(F.col("text"))), "written": words(F.col("text"))})
    each = split.select("*", F.posexplode_outer("folded").alias("start", "first")).where(F.col("start") <= F.size("folded") - width)
    rest = [F.get("folded", F.col("start") + k) for k in range(1, width)]
    return each.select(*[c for c in items.columns if c != "text"], "start", "written", F.xxhash64("first", *rest).alias("hash"))


def _gram(width: int) -> Column:
    """The words of a window, with A-Z lower-cased."""
    return ascii_lower(F.concat_ws(" ", *[F.get("written", F.col("start") + k) for k in range(width)]))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows of all items by width and hash, each with its words and the items that hold it.

    An item shorter than ``window`` is one window; one without words has none.
    """
    items = benchmark.select("item_id", "text", F.least(F.size(words(F.col("text"))), F.lit(window)).alias("width"))
    every = [_windows(items.where(F.col("width") == n), n).select("item_id", "width", "hash", _gram(n).alias("gram"))
             for n in range(1, window + 1)]
    return reduce(DataFrame.unionAll, every).groupBy("width", "hash", "gram").agg(
        F.collect_set("item_id").alias("items")).groupBy("width", "hash").agg(
        F.map_from_entries(F.collect_list(F.struct("gram", "items"))).alias("windows"))


def contamination_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document key with hits: the word positions hit (from 0) and the items found.

    ``documents`` has ``doc_key`` and ``text``. Rows with equal keys are merged.
    """
    grams = benchmark_windows(benchmark, window).cache()
    sizes = {r["width"]: r["n"] for r in grams.groupBy("width").agg(F.count("*").alias("n")).collect()}
    found = []
    for width in sorted(sizes) or [window]:
        parts = -(-sizes.get(width, 1) // BROADCAST_WINDOWS)
        for part in range(parts):
            listed = grams.where((F.col("width") == width) & (F.pmod("hash", F.lit(parts)) == part)).select("hash", "windows")
            # Windows expand, meet the hash set and are confirmed within one compiled stage, so no row ever carries the text.
            hits = (_windows(documents.select("doc_key", "text"), width).join(F.broadcast(listed), "hash")
                    .withColumn("items", F.try_element_at("windows", _gram(width))).where("items is not null"))
            found.append(hits.select("doc_key", F.sequence("start", F.col("start") + (width - 1)).alias("at"), "items"))
    return reduce(DataFrame.unionAll, found).groupBy("doc_key").agg(
        F.array_distinct(F.flatten(F.collect_set("at"))).alias("hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.withColumn("doc_key", F.struct(F.xxhash64("doc_id", "text").alias("a"), F.hash("text", "doc_id").alias("b")))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items found.

    Null, empty and wordless texts have no words and are clean. Every row of
    ``documents`` gives a row, repeated ones too; other columns are ignored.
    """
    keyed = _keyed(documents.select("doc_id", "text"))
    hits = contamination_hits(keyed, benchmark, window)
    counted = keyed.select("doc_id", "doc_key", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hits, "doc_key", "left").select(
        "doc_id", "n_words", F.coalesce(F.size("hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"))


def _without(units: Column, hit: Column) -> Column:
    """The elements of ``units`` whose positions are not in ``hit``, in time proportional to both.

    The gaps between hits are written as one character per element, so no element is looked up in a list.
    """
    hits = F.array_sort(hit)
    gaps = F.arrays_zip(F.concat(F.array(F.lit(-1)), hits).alias("a"), F.concat(hits, F.array(F.size(units))).alias("b"))
    marks = F.array_join(F.transform(gaps, lambda g: F.concat(F.repeat(F.lit("k"), g["b"] - g["a"] - 1), F.lit("-"))), "")
    kept = F.filter(F.arrays_zip(units.alias("unit"), F.split(marks, "").alias("mark")), lambda u: u["mark"] == "k")
    return F.transform(kept, lambda u: u["unit"])


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without the words inside benchmark windows; clean texts stay as they are, also null and empty ones.

    A document left without any word is dropped, and ``n_chars``, where
    present, is brought up to date. A removed word takes the separators behind
    it along. Repeated rows are treated alike, and other columns, whatever
    their names, are returned as they came.
    """
    own = ["doc_id", "text"] + ["n_chars"] * ("n_chars" in documents.columns)
    keyed = _keyed(packed(documents, *own))
    hits = contamination_hits(keyed.select("doc_key", "text"), benchmark, window).select("doc_key", "hit")
    unit = SEPARATORS.replace("[", "[^") + "+" + SEPARATORS + "*"
    lead = F.regexp_extract("text", f"^{SEPARATORS}*", 0)
    kept = _without(F.regexp_extract_all("text", F.lit(unit), F.lit(0)), F.col("hit"))
    joined = keyed.join(hits, "doc_key", "left").withColumn("kept", F.when(F.col("hit").isNotNull(), kept))
    joined = joined.where(F.col("hit").isNull() | (F.size("kept") > 0)).withColumn(
        "text", F.when(F.col("hit").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join("kept", ""))))
    if "n_chars" in own:
        joined = joined.withColumn("n_chars", F.when(F.col("hit").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return unpacked(joined, documents, *own)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by every benchmark item, with a digest of the items found."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
