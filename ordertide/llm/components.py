"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.checkpoint import reliable_checkpoint


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for links ``a`` to ``b``.

    In each step every node ties its neighbours and itself to the smallest of
    them, until all components are stars around their smallest node. A node
    with many links is summed up in every task before the shuffle.
    """
    links, before = links.select("a", "b").distinct(), None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        links = reliable_checkpoint(both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                                    .unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
