"""Folds over an order's nested refunds and line items.

Refunds hold two independent arrays: money moved (``transactions``) and units
returned (``refund_line_items``). The folds below run inside one order row,
so they need no shuffle and stay right when order or line ids are null or
repeated. A missing inner array counts as empty and never hides the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide import schema
from ordertide.functions.money import MONEY, parse_money, parse_quantity


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty(element: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element))


def transactions(refunds: Column | str = "refunds") -> Column:
    """All transactions of all refunds of an order, in order."""
    r = F.coalesce(_col(refunds), _empty(schema.REFUND))
    return F.flatten(F.transform(r, lambda x: F.coalesce(x["transactions"], _empty(schema.TRANSACTION))))


def refund_lines(refunds: Column | str = "refunds") -> Column:
    """All refund lines of all refunds of an order, in order."""
    r = F.coalesce(_col(refunds), _empty(schema.REFUND))
    return F.flatten(F.transform(r, lambda x: F.coalesce(x["refund_line_items"], _empty(schema.REFUND_LINE))))


def is_successful_refund(tx: Column) -> Column:
    """Kind ``refund`` and status ``success``, ignoring case but not white space; null is false.

    A pattern ignores the case of these words at a fraction of the cost of putting every text in lower case.
    """
    return F.coalesce(tx["kind"].rlike(r"(?i)\Arefund\z") & tx["status"].rlike(r"(?i)\Asuccess\z"), F.lit(False))


def refund_amount(refunds: Column | str = "refunds") -> Column:
    """Sum of the amounts of successful refund transactions, 0 when there are none."""
    ok = F.filter(transactions(refunds), is_successful_refund)
    total = F.aggregate(ok, F.lit(0).cast(MONEY), lambda acc, t: (acc + parse_money(t["amount"])).cast(MONEY))
    # Most orders have no refunds, so nothing is folded for them.
    return F.when(F.size(_col(refunds)) > 0, total).otherwise(F.lit(0).cast(MONEY))


def units(array: Column) -> Column:
    """Sum of the ``quantity`` texts of an array of lines, read as whole units."""
    return F.aggregate(array, F.lit(0).cast("bigint"), lambda acc, x: acc + parse_quantity(x["quantity"]))


def gross_items(line_items: Column | str = "line_items") -> Column:
    """Units sold on all lines of the order.

    Folds over the quantity texts alone, so a scan reads only
    ``line_items.quantity`` and not titles or SKUs.
    """
    quantities = F.coalesce(_col(line_items)["quantity"], F.array().cast("array<string>"))
    return F.aggregate(quantities, F.lit(0).cast("bigint"), lambda acc, q: acc + parse_quantity(q))


def refunded_items(refunds: Column | str = "refunds") -> Column:
    """Units on all refund lines of the order, matched to a line or not, whatever the transactions say."""
    return units(refund_lines(refunds))


def refunded_units_for(line_id: Column, lines: Column) -> Column:
    """Units that refund lines return for one line id; a null id matches a null id."""
    return units(F.filter(lines, lambda rl: rl["line_item_id"].eqNullSafe(line_id)))
