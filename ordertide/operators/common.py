"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.schema import ddl_fields


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the published columns, in order, cast to their published types."""
    return df.select(*[F.col(name).cast(typ).alias(name) for name, typ in ddl_fields(ddl)])


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null as an ordinary value.

    Key columns come from the left side; in right and full joins, rows found
    only on the right take their key values from the right side.
    """
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        marker = "__l_present"
        j = left.withColumn(marker, F.lit(True)).join(r, cond, how)
        j = j.select(*[F.when(F.col(marker).isNull(), F.col(f"__r_{c}")).otherwise(F.col(c)).alias(c)
                       if c in keys else F.col(c) for c in left.columns],
                     *[c for c in r.columns if not c.startswith("__r_")])
        return j
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def count_true(c: Column | str) -> Column:
    return F.count_if(F.col(c) if isinstance(c, str) else c)
