"""Column expressions that turn API text into typed report values."""

from ordertide.functions.money import money_state, parse_money, parse_quantity, trimmed
from ordertide.functions.refunds import (gross_items, is_successful_refund, refund_amount,
                                         refund_lines, refunded_items, refunded_units_for,
                                         transactions)
from ordertide.functions.timefmt import (local_instant, local_wall_clock, parse_instant,
                                         utc_wall_clock, wall_clock_text, week_start)

__all__ = [
    "gross_items", "is_successful_refund", "local_instant", "local_wall_clock", "money_state",
    "parse_instant", "parse_money", "parse_quantity", "refund_amount", "refund_lines",
    "refunded_items", "refunded_units_for", "transactions", "trimmed", "utc_wall_clock",
    "wall_clock_text", "week_start",
]
