"""The date dimension: generated days with epoch-second keys and calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    KEY_MAX_DATE,
    KEY_MIN_DATE,
    day_key,
    day_name,
    is_weekend,
    key_day,
)
from starmart.schema import DIM_DATES, columns


class CalendarRangeError(ValueError):
    """A day whose epoch-second key does not fit a 32-bit integer."""


def check_range(start: dt.date, end: dt.date) -> None:
    if start < KEY_MIN_DATE or end > KEY_MAX_DATE:
        raise CalendarRangeError(
            f"calendar {start}..{end} leaves {KEY_MIN_DATE}..{KEY_MAX_DATE}, where day keys fit an INT"
        )


def attributes(days: DataFrame, col: str = "full_date") -> DataFrame:
    """Dimension rows for a frame of distinct days in column ``col``."""
    d = F.col(col)
    return days.select(
        day_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        day_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def days(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated in parallel."""
    check_range(start, end)
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The date dimension for a range of days."""
    return attributes(days(spark, start, end))


def referenced_days(fact: DataFrame, key_cols: tuple[str, ...] = ("dob_date_key", "reg_date_key")) -> DataFrame:
    """Distinct UTC days holding a non-NULL date key of the fact table, in any role."""
    stacked = fact.select(F.explode(F.array(*[F.col(k) for k in key_cols])).alias("k"))
    return stacked.where(F.col("k").isNotNull()).select(key_day("k").alias("full_date")).distinct()


def calendar_for_keys(fact: DataFrame) -> DataFrame:
    """The date dimension restricted to the days the fact table refers to."""
    return attributes(referenced_days(fact))


def add_missing_days(
    existing: DataFrame,
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Days of the range that ``existing`` lacks, as new dimension rows.

    The anti-join is on ``full_date``. The dimension holds one row per day,
    so both sides are bounded by the number of days in the key range
    (about 49,000) whatever the data volume, which makes broadcasting the
    existing side safe.
    """
    have = F.broadcast(existing.select("full_date").distinct())
    return attributes(days(spark, start, end).join(have, "full_date", "left_anti"))
