import datetime as dt

import pytest


def test_retention_cutoff_is_strict(spark):
    rows = [(dt.date(2026, 6, 1), dt.datetime(2026, 6, 28)), (dt.date(2026, 6, 2), dt.datetime(2026, 6, 27, 23, 59, 59))]
    files = spark.createDataFrame(rows, "batch_date date, modified_at timestamp")
    from starmart.sources import landing

    got = {r.batch_date: r.expired for r in landing.expiry_report(files, dt.datetime(2026, 7, 1), 3).collect()}
    assert got == {dt.date(2026, 6, 1): False, dt.date(2026, 6, 2): True}
