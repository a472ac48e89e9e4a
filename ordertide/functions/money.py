"""Money and quantity text as typed columns.

The order API sends amounts and quantities as text. Reports read money as an
exact decimal so that sums do not depend on partition order, and quantities
as whole units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing white space removed (tabs and newlines too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def money_or_null(c: Column | str) -> Column:
    """Trimmed text as ``decimal(18,4)``, or null when it is not a finite decimal number.

    Spark's text-to-decimal cast ignores surrounding white space itself, so
    no separate trim runs on this hot path.
    """
    return _col(c).try_cast(MONEY)


def parse_money(c: Column | str) -> Column:
    """Trimmed text read as a finite decimal number (exponent allowed), else 0.

    Null, empty, ``abc``, ``1,50``, ``nan`` and out-of-range values become 0;
    `` 12.50 ``, ``1e3`` and ``-0.00`` parse. The result is ``decimal(18,4)``.
    """
    return F.coalesce(money_or_null(c), F.lit(0).cast(MONEY))


def money_state(c: Column | str) -> Column:
    """``missing`` (null or blank), ``unparsable`` or ``parsed`` for a money text.

    Any finite decimal number counts as parsed, also one too large for the
    report type, so the text's form decides.
    """
    return (F.when(_col(c).isNull() | (trimmed(c) == ""), F.lit("missing"))
            .when(~trimmed(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), F.lit("unparsable"))
            .otherwise(F.lit("parsed")))


def parse_quantity(c: Column | str) -> Column:
    """Units as a whole number: null or empty is 0 and fractions truncate (``2.0`` is 2).

    Text that is not a number also reads as 0, so one malformed line cannot
    stop a whole report.
    """
    as_dec = _col(c).try_cast("decimal(38,18)")
    return F.coalesce(as_dec.try_cast("bigint"), F.lit(0).cast("bigint"))
