"""Instants, local reporting time and reporting weeks.

Every expression here is independent of the session time zone: instants are
parsed from text that always carries an offset, and local time is derived with
the three-argument ``convert_timezone`` on a zone-free UTC timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A zone designator after a clock time: Z, +01, +0100 or +01:00.
_OFFSET = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?\s*(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"
# The form that the order API sends: complete, with an offset and nothing around it.
_COMPLETE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text as an instant (``timestamp``); text without an offset means UTC.

    Returns null when the text is missing or unreadable. Complete text is read
    as it is, so only other forms pay for being brought into shape.
    """
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    text = F.regexp_replace(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$", "$1T00:00:00")
    text = F.regexp_replace(text, r"^([0-9-]{10}[T ][0-9]{2}:[0-9]{2})(?!:)", "$1:00")
    with_zone = F.when(text.rlike(_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return (F.when(_col(c).rlike(_COMPLETE), _col(c).try_cast("timestamp"))
            .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), with_zone.try_cast("timestamp")))


def utc_wall_clock(instant: Column) -> Column:
    """The instant's UTC wall-clock time as a zone-free timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def local_wall_clock(instant: Column, zone: Column | str) -> Column:
    """The instant's wall-clock time in ``zone`` (an IANA name) as a zone-free timestamp."""
    return F.convert_timezone(F.lit("UTC"), _col(zone), utc_wall_clock(instant))


def wall_clock_text(ntz: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` with fractions dropped."""
    return F.substring(ntz.cast("string"), 1, 19)


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")


def local_instant(local_text: Column | str, zone: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text read as a wall-clock time in ``zone``, as an instant."""
    ntz = F.to_timestamp_ntz(_col(local_text))
    return F.make_timestamp(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz),
                            F.minute(ntz), F.second(ntz), _col(zone))
