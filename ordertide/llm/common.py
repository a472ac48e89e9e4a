"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import ordertide
from ordertide.checkpoint import checkpoint_dir, shuffle_files_removed
from ordertide.pyfiles import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def on_workers(spark: SparkSession) -> None:
    """Make this package importable in the cluster's Python workers."""
    ship_package(spark, ordertide)


def work_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder in the shared checkpoint folder; every call gives another."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later stages and retries see one fixed copy."""
    path = work_folder(df.sparkSession, name)
    with shuffle_files_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def extended(schema: StructType, ddl: str) -> StructType:
    """``schema`` with the fields of ``ddl`` behind its own."""
    return StructType([*schema.fields, *StructType.fromDDL(ddl).fields])


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most`` bytes of ``text``, or one row."""
    for batch in batches:
        size = batch.column(text).nbytes
        rows = max(1, batch.num_rows * most // max(size, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def packed(documents: DataFrame, *own: str) -> DataFrame:
    """The columns ``own``, and all others inside one column ``rest``, where their names clash with nothing."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(documents.columns) if c not in own]
    return documents.select(*own, F.struct(*others, F.lit(True).alias("row")).alias("rest"))


def unpacked(rows: DataFrame, documents: DataFrame, *own: str) -> DataFrame:
    """``rows`` of :func:`packed` with the columns of ``documents`` again, in order and type."""
    return rows.select(*[(F.col(c) if c in own else F.col("rest")[f"c{i}"]).cast(f.dataType).alias(c)
                         for i, (c, f) in enumerate(zip(documents.columns, documents.schema))])
