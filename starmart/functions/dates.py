"""Date expressions: staging date shape, lenient ISO parsing, epoch-second day
keys, padded day names and ages in completed calendar years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shape of a staged date: four digits, hyphen, two digits, hyphen,
# two digits. \z anchors at the very end, so a trailing newline fails.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# An ISO-8601 calendar date, optionally followed by T, a time with an optional
# fraction and an optional Z or signed offset.
ISO_TIMESTAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.,][0-9]+)?)?(Z|[+-][0-9]{1,2}(:?[0-9]{2})?)?)?\z"
)

# Default calendar of the warehouse and the range a date key fits in a 32-bit
# signed epoch-second integer.
CALENDAR_START = dt.date(2006, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)
KEY_MIN_DATE = dt.date(1901, 12, 14)
KEY_MAX_DATE = dt.date(2038, 1, 19)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_date_shape(c: str | Column) -> Column:
    """NULL-safe: false for NULL, otherwise whether the text is shaped yyyy-MM-dd."""
    return F.coalesce(_c(c).rlike(DATE_SHAPE), F.lit(False))


def parse_day(c: str | Column) -> Column:
    """The date written exactly as yyyy-MM-dd, or NULL (wrong shape or impossible day)."""
    col = _c(c)
    return F.when(has_date_shape(col), col.try_cast("date"))


def is_invalid_day(c: str | Column) -> Column:
    """A non-NULL value that is not a real date written exactly yyyy-MM-dd."""
    col = _c(c)
    return col.isNotNull() & parse_day(col).isNull()


def normalize_iso_day(c: str | Column) -> Column:
    """ISO day text of a raw API timestamp, keeping the day as written.

    The offset never shifts the day; a bare time, an impossible day or any
    other shape gives NULL.
    """
    col = _c(c)
    day = F.regexp_extract(col, ISO_TIMESTAMP, 1)
    parsed = F.when(col.rlike(ISO_TIMESTAMP), day.try_cast("date"))
    return F.date_format(parsed, "yyyy-MM-dd")


def day_key(d: str | Column) -> Column:
    """Epoch seconds of the day's UTC midnight, as INT."""
    return (F.unix_date(_c(d)).cast("bigint") * F.lit(86400)).cast("int")


def key_day(k: str | Column) -> Column:
    """The UTC day holding epoch second ``k`` (any second of the day maps to it)."""
    return F.date_from_unix_date(F.floor(_c(k).cast("bigint") / F.lit(86400)).cast("int"))


def day_name(d: str | Column) -> Column:
    """Full English day name, padded on the right with spaces to nine characters."""
    return F.rpad(F.date_format(_c(d), "EEEE"), 9, " ")


def iso_weekday(d: str | Column) -> Column:
    """ISO day of week: Monday 1 through Sunday 7."""
    return F.weekday(_c(d)) + F.lit(1)


def is_weekend(d: str | Column) -> Column:
    return iso_weekday(d).isin(6, 7)


def _forward_years(a: Column, b: Column) -> Column:
    md_a = F.month(a) * 100 + F.dayofmonth(a)
    md_b = F.month(b) * 100 + F.dayofmonth(b)
    return F.year(b) - F.year(a) - F.when(md_b < md_a, F.lit(1)).otherwise(F.lit(0))


def completed_years(start: str | Column, end: str | Column) -> Column:
    """Whole calendar years from ``start`` to ``end``, negative when reversed.

    A year is complete once the month and day are reached, so 29 February is
    reached on 1 March in other years.
    """
    a, b = _c(start), _c(end)
    return F.when(b >= a, _forward_years(a, b)).otherwise(-_forward_years(b, a)).cast("int")


def in_range(d: str | Column, start: dt.date, end: dt.date) -> Column:
    col = _c(d)
    return F.coalesce((col >= F.lit(start)) & (col <= F.lit(end)), F.lit(False))
