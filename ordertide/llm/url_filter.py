"""Judging URLs against a list of allowed and blocked sites.

A rule is a host and the start of a path; it fits the host itself and all its
subdomains. The rules' canonical keys (``host`` + ``path``) fill a blocked
Bloom filter of fixed size. Each distinct site of the input offers the keys
that could fit it; those which pass the filter are joined with the rules by
their exact text, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.common import ascii_lower, table

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

# Blocks of 64 bits. The filter's size never grows; a longer list only lets more keys through to the join.
FILTER_BLOCKS = 1 << 14
BITS_PER_KEY = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path up to ``?`` or ``#``; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """The key's bits within its block."""
    bits, mask = F.xxhash64(key, F.lit("bits")), F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def blocked_bloom_filter(keys: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """One row with the filter's blocks, as an array of 64-bit words, for the column ``key``."""
    words = keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("word"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    filled = every.join(words, "block", "left").select(F.struct("block", F.coalesce("word", F.lit(0)).alias("word")).alias("b"))
    return filled.agg(F.array_sort(F.collect_list("b"))["word"].alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``verdict``, ``host`` and ``path``. The longest fitting rule
    wins; of two equally long ones the one with the longer host, and of two
    verdicts for one key ``block``. A url that no rule fits, also a null or
    malformed one, gets ``default`` and a null ``rule``. Repeated rows are each
    judged; columns of ``pages`` named like a result column are replaced. Rules
    with a null part are ignored, and an empty rule table fits nothing.
    """
    rules = (rules.where("verdict is not null and host is not null and path is not null")
             .select(ascii_lower(F.col("host")).alias("rule_host"), "path", "verdict")
             .groupBy(F.concat("rule_host", "path").alias("key"), "rule_host", "path").agg(F.max("verdict").alias("verdict")))
    lengths = rules.agg(F.coalesce(F.array_sort(F.collect_set(F.length("path"))), F.array().cast("array<int>"))).scalar()
    host, path = host_and_path(F.col(url))
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    judged = judged.withColumn("_start", F.substr("path", F.lit(1), F.coalesce(F.array_max(lengths), F.lit(0))))

    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sites = judged.select("host", "_start").distinct()
    keys = (sites.withColumn("rule_host", F.explode(suffixes)).withColumn("length", F.explode(lengths))
            .where(F.length("_start") >= F.col("length"))
            .select("host", "_start", "rule_host", F.concat("rule_host", F.substr("_start", F.lit(1), F.col("length"))).alias("key")))
    words = blocked_bloom_filter(rules, blocks).scalar()
    possible = keys.where(F.get(words, _block(F.col("key"), blocks)).bitwiseAND(_mask(F.col("key"))) == _mask(F.col("key")))
    best = F.struct(F.length("key"), F.length("rule_host"), "verdict", "key")
    found = (possible.join(rules, ["key", "rule_host"]).groupBy("host", "_start").agg(F.max(best).alias("best"))
             .select("host", "_start", F.col("best.key").alias("rule"), F.col("best.verdict").alias("verdict")))
    return (judged.join(found, ["host", "_start"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
            .select(*[c for c in judged.columns if c != "_start"], "rule", "verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict under the site rules."""
    listed = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("verdict", "host", "path"), rule)]) for rule in RULES])
    rules = spark.range(1).select(F.inline(listed))
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")
