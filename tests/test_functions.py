"""Column functions on small rows built here (all values made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import dates, numbers, text
from starmart.operators import calendar


def _one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_completed_years_leap_day_and_reversed(spark):
    rows = [
        (dt.date(2008, 2, 29), dt.date(2009, 2, 28)),
        (dt.date(2008, 2, 29), dt.date(2009, 3, 1)),
        (dt.date(2009, 3, 1), dt.date(2008, 2, 29)),
        (dt.date(1990, 6, 15), dt.date(2026, 6, 14)),
        (dt.date(1990, 6, 15), dt.date(2026, 6, 15)),
        (dt.date(2010, 1, 1), dt.date(2008, 12, 31)),
    ]
    got = _one(spark, dates.completed_years("a", "b"), "a date, b date", rows)
    assert got == [0, 1, -1, 35, 36, -1]


def test_day_keys_and_back(spark):
    rows = [(dt.date(2008, 2, 29),), (dt.date(2020, 1, 1),), (dt.date(1901, 12, 14),)]
    assert _one(spark, dates.day_key("d"), "d date", rows) == [1204243200, 1577836800, -2147472000]
    keys = [(1204243200,), (1204243200 + 86399,), (None,)]
    assert _one(spark, dates.key_day("k"), "k int", keys) == [dt.date(2008, 2, 29), dt.date(2008, 2, 29), None]


def test_default_calendar(spark):
    cal = calendar.calendar(spark)
    agg = cal.agg(F.count("*"), F.count_if("is_weekend"), F.min("date_key"), F.max("date_key")).first()
    assert tuple(agg) == (7670, 2191, 1136073600, 1798675200)
    first = cal.where(F.col("date_key") == 1136073600).first()
    assert first.day_of_week == "Sunday   " and first.is_weekend and first.quarter == 1
    assert cal.where(F.col("day_of_week") == "Wednesday").count() > 0
    assert cal.select(F.length("day_of_week")).distinct().collect()[0][0] == 9


def test_calendar_refuses_days_outside_int_keys(spark):
    import pytest

    with pytest.raises(calendar.CalendarRangeError):
        calendar.calendar(spark, dt.date(1901, 12, 13), dt.date(1902, 1, 1))


def test_staged_date_shape_and_real_days(spark):
    rows = [("2020-13-45",), ("2020-01-01\n",), ("2020-02-30",), ("2020-02-29",), (None,), ("2020-1-01",)]
    assert _one(spark, dates.has_date_shape("s"), "s string", rows) == [True, False, True, True, False, False]
    assert _one(spark, dates.parse_day("s"), "s string", rows) == [None, None, None, dt.date(2020, 2, 29), None, None]


def test_blank_means_spaces_only(spark):
    rows = [("   ",), ("\t",), ("",), (None,), (" a ",), (" ",)]
    assert _one(spark, text.is_blank("s"), "s string", rows) == [True, False, True, True, False, False]


def test_length_counts_code_points_after_trailing_spaces(spark):
    rows = [("é" * 150 + "   ",), ("é" * 151,), (None,)]
    assert _one(spark, text.over_length("s", 150), "s string", rows) == [False, True, False]


def test_email_domain(spark):
    rows = [("a@B.example",), ("a@b@C.test",), ("no-at",), ("ends@",), (None,)]
    assert _one(spark, text.email_domain("s"), "s string", rows) == ["b.example", "c.test", None, None, None]


def test_coordinates_round_half_away_from_zero_and_fail_cleanly(spark):
    rows = [("39.7812345",), ("-39.7812345",), ("1000",), ("999.9999995",), (" -5.5 ",), (".5",), ("5.",),
            ("12A",), ("",), (None,), ("1e3",), ("--1",)]
    reasons = _one(spark, numbers.coordinate_failure("s"), "s string", rows)
    assert reasons == [None, None, "out_of_range", "out_of_range", None, None, None,
                       "not_a_number", "not_a_number", None, "not_a_number", "not_a_number"]
    values = _one(spark, numbers.to_coordinate("s"), "s string", rows[:2] + rows[4:7])
    assert [str(v) for v in values] == ["39.781235", "-39.781235", "-5.500000", "0.500000", "5.000000"]
