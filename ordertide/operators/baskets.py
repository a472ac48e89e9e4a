"""SKUs that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.checkpoint import reliable_checkpoint
from ordertide.operators.common import conform


def skus_bought_together(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of SKUs that at least ``min_orders`` orders of a store hold together, with their lift.

    Every order's SKUs are stored once, since they are counted by SKU and by
    store and then paired. A pair is never more frequent than its rarer SKU, so
    SKUs in fewer orders drop out before the rest of an order is paired.
    """
    found = lines.filter(F.col("sku") != "").select("store", "order_name", "sku").distinct()
    baskets = reliable_checkpoint(found)
    frequent = baskets.groupBy("store", "sku").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
    kept = baskets.join(frequent.select("store", "sku"), ["store", "sku"], "left_semi")
    orders = kept.groupBy("store", "order_name").agg(F.array_sort(F.collect_list("sku")).alias("skus")).filter(F.size("skus") > 1)
    firsts = orders.select("store", "skus", F.posexplode("skus").alias("i", "sku_a"))
    pairs = (firsts.select("store", "sku_a", F.explode(F.slice("skus", F.col("i") + 2, F.size("skus"))).alias("sku_b"))
             .groupBy("store", "sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .filter(F.col("orders_together") >= min_orders))
    stores = baskets.select("store", "order_name").distinct().groupBy("store").agg(F.count(F.lit(1)).alias("store_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(frequent.select("store", F.col("sku").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}")), ["store", f"sku_{side}"])
    lift = F.col("orders_together").cast("double") * F.col("store_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return conform(pairs.join(stores, "store").withColumn("lift", lift), """store string, sku_a string, sku_b string,
        orders_together bigint, orders_a bigint, orders_b bigint, store_orders bigint, lift double""")
