"""Retention, erasure, user versions, drift and catch-up loads over the landed history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import daily
from starmart.sources import landing, tables


def test_a_load_writes_changed_users_only(spark, sf0001, scratch):
    wh = daily.open_warehouse(spark, sf0001, scratch + "/wh")
    before = wh.read("dim_users").count()
    result = daily.run_daily_load(spark, wh, tables.landed_users(spark, sf0001), daily.DEFAULT_BATCH, daily.DEFAULT_AS_OF)
    written = spark.read.parquet(f"{scratch}/wh/dim_users/load_date={result.load_date}")
    batch = tables.landed_users(spark, sf0001).where(F.col("batch_date") == F.lit(daily.DEFAULT_BATCH))
    assert 0 < written.count() <= 2 * batch.count() < before < wh.read("dim_users").count()


def test_erasure_leaves_files_of_other_dates_alone(spark, sf0001):
    table = landing.create_table(spark)
    landing.fill_table(table, tables.landed_users(spark, sf0001))
    files = lambda: {tuple(r) for r in spark.table(table).select("batch_date", "_metadata.file_path", "_metadata.file_modification_time").distinct().collect()}
    before, day = files(), dt.date(2026, 3, 1)
    whole = spark.table(table).where(F.col("batch_date") == F.lit(dt.date(2026, 3, 2))).select("uuid")
    some = spark.table(table).where(F.col("batch_date") == F.lit(day)).select("uuid").limit(1)
    uuids = some.union(whole).select(F.lower("uuid").alias("requested")).where("requested IS NOT NULL").distinct().collect()
    requested = spark.createDataFrame(uuids, "requested string")
    report = {r.batch_date: r for r in landing.erase_users(spark, table, requested).collect()}
    touched = {d for d, r in report.items() if r.rows_removed}
    assert day in touched and len(touched) < len(report) and report[dt.date(2026, 3, 2)].rows_left == 0
    assert {f for f in before if f[0] not in touched} == {f for f in files() if f[0] not in touched}
    assert spark.table(table).join(requested, F.lower("uuid") == F.col("requested")).count() == 0
    assert {r[0]: r[1] for r in spark.table(table).groupBy("batch_date").count().collect()} == {d: r.rows_left for d, r in report.items() if r.rows_left}


def test_clusters_need_a_shared_folder(monkeypatch):
    from starmart import session

    class Conf(dict):
        def get(self, key, default=None):
            return dict.get(self, key, default)

    class Cluster:
        conf = Conf({"spark.master": "yarn"})

        class sparkContext:
            @staticmethod
            def getCheckpointDir():
                return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.state_root(Cluster())
