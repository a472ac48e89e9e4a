"""The table of current order documents, kept up to date by merging landed syncs into it.

Every order has one row, keyed by store and name: its full document of the
latest sync. A merge reads the table and the newly landed documents, writes the
touched stores anew and switches them in one step each (see
:mod:`ordertide.sinks.reports`), so readers see a store before or after a merge
and a failed merge changes nothing. Documents with problems are copied to a
quarantine table; none is removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.checkpoint import checkpoint_dir
from ordertide.operators.quality import with_issues
from ordertide.operators.versions import current_documents
from ordertide.schema import DOCUMENT_COLUMNS
from ordertide.sinks import reports as sink
from ordertide.sources import tables
from ordertide.sources.landed import decoded_once, landed_from_table

ORDERS, QUARANTINE = "orders", "quarantined_orders"


def merge_orders(landed: DataFrame, configs: DataFrame, table_dir: str) -> DataFrame:
    """Merge ``landed`` documents into the tables under ``table_dir``; returns the current orders with their issues."""
    spark, run_id = landed.sparkSession, sink.new_run_id()
    orders, quarantine = os.path.join(table_dir, ORDERS), os.path.join(table_dir, QUARANTINE)
    stores, known = landed.select("store").distinct(), landed
    if sink.is_published(spark, table_dir, ORDERS):
        earlier = spark.read.schema(landed.schema).parquet(orders).join(stores, "store", "left_semi")
        known = landed.unionByName(earlier.select(*landed.columns))
    checked = with_issues(current_documents(known), configs)
    written = spark.read.schema(checked.schema).parquet(sink.stage(checked, orders, run_id, ("store",), ("store", "name")))
    sink.stage(written.where(F.size("issues") > 0), quarantine, run_id, ("store",), ("store", "name"))
    names = [sink.partition_path(spark, store=r.store) for r in stores.collect()]
    for folder in (orders, quarantine):
        sink.switch(spark, folder, run_id, names)
    rest = [c for c in DOCUMENT_COLUMNS if c != "name"]
    return spark.read.schema(checked.schema).parquet(orders).select("store", "name", "sync_id", *rest, "issues")


def current_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed syncs of a data folder merged into new tables in the checkpoint folder."""
    documents, _ = decoded_once(tables.order_pages(spark, data_dir))
    landed = landed_from_table(tables.shop_orders(spark, data_dir)).unionByName(documents)
    return merge_orders(landed, tables.store_configs(spark, data_dir), os.path.join(checkpoint_dir(spark), f"current-orders-{uuid.uuid4().hex}"))
