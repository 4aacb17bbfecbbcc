import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import daily
from starmart.sources import landing, tables

WEEK = (dt.date(2026, 3, 13), dt.date(2026, 3, 19))


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def week(spark, sf0001):
    return tables.landed_users(spark, sf0001).where(F.col("batch_date").between(*WEEK))


def test_backfill_equals_batch_by_batch_replay(spark, sf0001, week, scratch):
    wh, results = daily.replay(spark, sf0001, scratch + "/loop", landed=week)
    statuses = {r.batch_date: r.status for r in results}
    assert "refused" in statuses.values() and "loaded" in statuses.values()

    once = daily.load_history(daily.open_warehouse(spark, sf0001, scratch + "/set"), week)
    for name, ignore in (("dim_users", ()), ("dim_dates", ()), ("dim_locations", ("location_key",)), (daily.FACT, ("registration_id", "location_key"))):
        assert _rows(once.read(name), drop=ignore) == _rows(wh.read(name), drop=ignore)
    loaded = [d + dt.timedelta(days=1) for d, status in statuses.items() if status == "loaded"]
    assert set(once.loads(daily.FACT)) <= set(loaded) == set(wh.loads(daily.FACT))
    # Loading the same history again replaces its own rows.
    daily.load_history(once, week)
    assert _rows(once.read(daily.FACT), drop=("registration_id", "location_key")) == _rows(wh.read(daily.FACT), drop=("registration_id", "location_key"))
    assert once.read("dim_locations").count() == wh.read("dim_locations").count()


def test_refused_batch_writes_nothing(spark, sf0001, scratch):
    wh = daily.open_warehouse(spark, sf0001, scratch + "/wh")
    landed = tables.landed_users(spark, sf0001)
    res = daily.run_daily_load(spark, wh, landed, dt.date(2026, 3, 18), dt.datetime(2026, 3, 19))
    assert res.status == "refused" and res.failed_checks
    assert not any(wh.loads(name) for name in (*daily.DIMENSIONS, daily.FACT))


def test_missing_batch_is_refused_before_any_write(spark, sf0001, scratch):
    from starmart.sources.landing import EmptyBatchError

    wh = daily.open_warehouse(spark, sf0001, scratch + "/wh")
    with pytest.raises(EmptyBatchError):
        daily.run_daily_load(spark, wh, tables.landed_users(spark, sf0001), dt.date(2026, 4, 11), dt.datetime(2026, 4, 12))


def test_rerun_changes_only_update_times_and_null_key_addresses(spark, sf0001):
    rows = {r.table_name: r for r in daily.rerun_batch_idempotent(spark, sf0001).collect()}
    assert rows["dim_users"].rows_first == rows["dim_users"].rows_second
    assert rows["dim_users"].new_rows == 0
    assert rows["fact_user_registrations"].rows_first == rows["fact_user_registrations"].rows_second
    assert rows["fact_user_registrations"].new_rows == 0
    landed = tables.landed_users(spark, sf0001).where(F.col("batch_date") == F.lit(daily.DEFAULT_BATCH))
    null_keys = landed.where(F.col("street_number").isNull() | F.col("street_name").isNull() | F.col("postcode").isNull()).count()
    assert rows["dim_locations"].rows_second - rows["dim_locations"].rows_first == null_keys


def test_resume_after_stop_reaches_uninterrupted_facts(spark, sf0001):
    ignore = ("registration_id", "location_key")
    resumed = daily.resume_after_failed_fact_load(spark, sf0001)
    straight = daily.daily_star_load(spark, sf0001)
    assert _rows(resumed, drop=ignore) == _rows(straight, drop=ignore)


def test_replay_batch_report_adds_up_to_the_backfill(spark, sf001):
    report = daily.replay_batch_report(spark, sf001)
    totals = report.agg(F.sum("new_users"), F.sum("new_locations"), F.sum("new_facts")).first()
    users = daily.replay_landing_history(spark, sf001)
    stored = tables.warehouse_users(spark, sf001)
    new_users = users.select("user_uuid").distinct().subtract(stored.select("user_uuid").distinct()).count()
    facts = daily.replay_fact_registrations(spark, sf001).count() - tables.warehouse_registrations(spark, sf001).count()
    assert totals[0] == new_users and totals[2] == facts
    skipped = report.where("status = 'skipped'").collect()
    assert skipped and all(r.failed_checks or r.audit_failures for r in skipped)
    assert report.where("status = 'skipped' AND (new_users + new_locations + new_facts) > 0").count() == 0


def test_replay_resumes_after_a_stop_without_doubling(spark, sf0001, week, scratch):
    first_days = week.where(F.col("batch_date") <= F.lit(dt.date(2026, 3, 15)))
    root = scratch + "/resumed"
    daily.replay(spark, sf0001, root, landed=first_days)
    wh, results = daily.replay(spark, sf0001, root, landed=week)
    assert min(r.batch_date for r in results) > dt.date(2026, 3, 15)
    straight, _ = daily.replay(spark, sf0001, scratch + "/straight", landed=week)
    ignore = ("registration_id", "location_key")
    assert _rows(wh.read("fact_user_registrations"), drop=ignore) == _rows(straight.read("fact_user_registrations"), drop=ignore)
    assert _rows(wh.read("dim_users")) == _rows(straight.read("dim_users"))
    assert wh.read("dim_locations").count() == straight.read("dim_locations").count()


def test_expired_files_are_gone_after_a_failed_load_too(spark, sf0001, scratch):
    landed = tables.landed_users(spark, sf0001).where(F.col("batch_date") >= F.lit(dt.date(2026, 6, 20)))
    table = landing.create_table(spark)
    landing.fill_table(table, landed)
    wh = daily.open_warehouse(spark, sf0001, scratch + "/wh")
    files = landed.select("batch_date", F.col("batch_date").cast("timestamp").alias("modified_at")).distinct()
    with pytest.raises(landing.EmptyBatchError):
        daily.run_daily_load(spark, wh, landing.read_table(spark, table), dt.date(2026, 5, 30), dt.datetime(2026, 6, 28), files=files, landing_table=table)
    left = {f.file.split("batch_date=")[1][:10] for f in spark.table(table).select(F.input_file_name().alias("file")).distinct().collect()}
    assert left == {f"2026-06-{d}" for d in (25, 26, 27, 28, 29, 30)}
