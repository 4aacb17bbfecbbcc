"""Erased responses, recovered rows, repaired tables and retracted batches."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starmart.plans import audit_reports, corrections, daily
from starmart.sources import landing, tables
from tests.oracle import assert_same

CASES = [
    (corrections.erase_users_from_responses, corrections.ERASE_USERS_FROM_RESPONSES_SQL),
    (corrections.recover_rejected_batches, corrections.RECOVER_REJECTED_BATCHES_SQL),
    (corrections.repair_warehouse_tables, corrections.REPAIR_WAREHOUSE_TABLES_SQL),
]


def rows(df, *drop):
    return sorted(map(repr, df.drop(*drop).collect()))


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_jobs_match_their_sql(spark, sf001, odd, query, sql):
    for base in (sf001, odd):
        assert_same(query(spark, base), sql, base)


def test_erasure_from_odd_bodies(spark, scratch):
    """Made-up bodies: other values keep their JSON form, and what can't be cleaned in part is dropped."""
    gone = '{"login": {"uuid": "AB-1"}}'
    bodies = [
        '{"info": {"v": "1.40", "n": [1, null]}, "results": [{"z": 12.0}, %s, "x\\"y", null, 5, "5", true], "t": "é"}' % gone,
        '{"results": [%s]}' % gone, '{"results": [{"login": {"uuid": "AB-1', '{"error": "no user ab-1"}', '[%s]' % gone,
        '{"results": [{"login": {"uuid": " ab-1"}, "note": "ab-1"}]}', "<html>ab_1</html>", "", None,
    ]
    stored = spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string")
    requested = spark.createDataFrame([("ab-1",), ("another user",)], "requested string")
    report = [tuple(r)[1:] for r in corrections.erase_from_responses(stored, requested, scratch).sort("request_id").collect()]
    assert report == [(1, 6, False), (1, 0, False), (0, 0, True), (0, 0, True), (0, 0, True), (0, 1, False)] + [(0, 0, False)] * 3
    cleaned = [r.body for r in spark.read.parquet(f"{scratch}/api_responses.parquet").sort("request_id").collect()]
    expected = json.loads(bodies[0])
    del expected["results"][1]
    assert json.loads(cleaned[0]) == expected and '{"z":12.0}' in cleaned[0]
    assert cleaned[1:] == ['{"results":[]}', None, None, None, *bodies[5:]]
    nobody = corrections.erase_from_responses(stored, requested.limit(0), scratch + "/nobody")
    assert nobody.where("records_removed > 0 OR body_dropped").count() == 0


def test_recovered_users_are_loaded_once_and_other_rows_kept_with_reasons(spark, sf001, scratch):
    wh = daily.open_warehouse(spark, sf001, f"{scratch}/warehouse")
    before, landed = wh.read("dim_users").count(), tables.landed_users(spark, sf001)
    new = corrections.recover_users(wh, landed, scratch, daily.DEFAULT_AS_OF)
    assert wh.read("dim_users").count() == before + new.count() > before
    facts = wh.read(daily.FACT)
    assert facts.join(new, "user_uuid", "left_semi").count() == facts.count() - tables.warehouse_registrations(spark, sf001).count()
    refused = spark.read.parquet(f"{scratch}/rejected_rows/quarantined=true")
    assert refused.count() and refused.where("reason IS NULL OR reason = ''").count() == 0
    later = daily.DEFAULT_AS_OF + dt.timedelta(days=1)
    assert corrections.recover_users(wh, landed, scratch + "/again", later).count() == 0


def test_repaired_tables_pass_all_audits_and_stay_as_they_are(spark, odd, scratch):
    """The given tables, with made-up repeats of whole rows and of keys added."""
    worse = scratch + "/worse"
    for name in (audit_reports.USERS, audit_reports.LOCATIONS, audit_reports.FACTS):
        given = tables.read_table(spark, odd, name)
        given.unionByName(given.limit(5)).write.parquet(f"{worse}/{name}.parquet")
    repaired = corrections.repair_tables(spark, worse, scratch + "/first")
    for name, table in repaired.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
        set_aside = spark.read.parquet(f"{scratch}/first/{name}/quarantined=true")
        assert set_aside.where("reason IS NULL").count() == 0 < set_aside.count()
        assert set_aside.count() + table.count() == tables.read_table(spark, worse, name).count()
    assert audit_reports.constraint_audit_summary(spark, scratch).where("violations > 0").count() == 0
    again = corrections.repair_tables(spark, scratch, scratch + "/second")
    assert all(rows(again[name].select(*table.columns)) == rows(table) for name, table in repaired.items())


@pytest.mark.parametrize("place", [0, 2])
def test_warehouse_without_a_retracted_batch_is_as_if_it_never_landed(spark, sf001, scratch, place):
    landed = tables.landed_users(spark, sf001)
    accepted = sorted(r.batch_date for r in audit_reports.batch_acceptance_report(spark, sf001).where("accepted").collect())
    batch = accepted[place]
    table = landing.create_table(spark)
    landing.fill_table(table, landed)
    wh = daily.load_history(daily.open_warehouse(spark, sf001, f"{scratch}/warehouse"), landed)
    facts = {r.user_uuid: r.created_at for r in wh.read(daily.FACT).collect()}
    report = corrections.retract_batch(wh, table, batch, scratch).collect()
    others = landed.where(F.col("batch_date") != F.lit(batch))
    without = daily.load_history(daily.open_warehouse(spark, sf001, f"{scratch}/without"), others)
    assert rows(wh.read("dim_users")) == rows(without.read("dim_users"))
    keys = ("registration_id", "location_key")
    assert rows(wh.read(daily.FACT), *keys) == rows(without.read(daily.FACT), *keys)
    assert wh.read(daily.FACT).groupBy("registration_id").count().where("count > 1").count() == 0
    assert rows(landing.read_table(spark, table)) == rows(others)

    users = {r.user_uuid for r in wh.read("dim_users").collect()}
    left = {r.user_uuid: r.created_at for r in wh.read(daily.FACT).collect()}
    assert len(report) == landed.where(F.col("batch_date") == F.lit(batch)).count()
    for r in report:
        assert (r.user_outcome == "removed") == (r.user_uuid not in users)
        had, has = facts.get(r.user_uuid), left.get(r.user_uuid)
        expected = "none" if not had else "removed" if not has else "unchanged" if had == has else "replaced"
        assert r.fact_outcome == expected
        assert r.fact_from is None or has.date() == r.fact_from + dt.timedelta(days=1)


def test_a_refused_batch_has_nothing_to_retract(spark, odd):
    refused = audit_reports.batch_acceptance_report(spark, odd).where("NOT accepted").first().batch_date
    assert corrections.retract_loaded_batch(spark, odd, refused).count() == 0
