"""Reading the landed tables with their declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Schemas are declared, so a file whose types drift fails loudly instead of
being re-inferred, and only the columns a query uses are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordertide.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table; ``name`` is ``shop_orders``, ``order_pages``, ``store_configs`` or ``extract_slices``."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def store_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_configs")


def order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_pages")


def refund_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "refund_events")


def extract_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_slices")
