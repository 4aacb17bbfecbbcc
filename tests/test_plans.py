"""Plan shape and partitioning-independence checks."""

import contextlib
import datetime as dt
import io
import random

import pytest

from starmart.operators import calendar, keys, star
from starmart.plans import audit_reports, history_reports, staging_checks, warehouse_reports
from starmart.plans import daily
from starmart.sources import landing, tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


LAZY_QUERIES = [
    staging_checks.staging_quality_gate,
    staging_checks.dq_duplicate_uuids,
    audit_reports.batch_acceptance_report,
    audit_reports.column_null_profile,
    audit_reports.coordinate_cast_failures,
    audit_reports.constraint_audit_summary,
    history_reports.latest_user_state,
    history_reports.users_who_moved,
    history_reports.shared_address_occupancy,
    history_reports.fact_unmatched_rows,
    history_reports.approx_distinct_users_per_batch,
    warehouse_reports.registration_star_view,
    warehouse_reports.registrations_by_country_year,
    warehouse_reports.approx_age_quantiles,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_in_query_plans(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, node


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(history_reports.latest_user_state(spark, sf0001))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "first_name" not in read and "latitude" not in read


def test_fact_load_broadcasts_the_calendar(spark, sf0001):
    landed = landing.read_batch(tables.landed_users(spark, sf0001), dt.date(2026, 6, 30))
    new = star.new_facts(
        tables.warehouse_registrations(spark, sf0001), tables.warehouse_locations(spark, sf0001),
        calendar.calendar(spark), landed, dt.datetime(2026, 7, 1),
    )
    assert plan_text(new).count("BroadcastHashJoin") >= 2


def test_keys_do_not_depend_on_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 40), f"Street {rnd.randint(1, 12)}", f"{rnd.randint(0, 99):05d}") for _ in range(400)]
    df = spark.createDataFrame(rows, "street_number int, street_name string, postcode string").distinct()
    order = ["street_number", "street_name", "postcode"]
    one = sorted(tuple(r) for r in keys.assign_keys(df, order, "k", 10, partitions=1).collect())
    many = sorted(tuple(r) for r in keys.assign_keys(df.repartition(13), order, "k", 10, partitions=7).collect())
    assert one == many


def test_daily_load_never_changes_existing_location_keys(spark, sf0001, scratch):
    wh = daily.open_warehouse(spark, sf0001, scratch + "/wh")
    before = {tuple(r) for r in wh.read("dim_locations").collect()}
    daily.run_daily_load(spark, wh, tables.landed_users(spark, sf0001), dt.date(2026, 6, 30), dt.datetime(2026, 7, 1))
    after = {tuple(r) for r in wh.read("dim_locations").collect()}
    assert before <= after
    keys_after = [r.location_key for r in wh.read("dim_locations").select("location_key").collect()]
    assert len(keys_after) == len(set(keys_after))


def test_a_small_batch_does_not_shuffle_the_stored_keys(spark, sf001):
    """The stored tables are filtered by the batch's broadcast keys before any exchange."""
    staged = landing.read_batch(tables.landed_users(spark, sf001), dt.date(2026, 6, 30))
    new = star.new_locations(tables.warehouse_locations(spark, sf001), staged)
    tree = new._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(tree) if "warehouse_locations" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above, level = [], depth(tree[scan])
    for line in reversed(tree[:scan]):
        if depth(line) < level:
            above.append(line)
            level = depth(line)
    joined = next(i for i, line in enumerate(above) if "LeftSemi" in line)
    assert "BroadcastHashJoin" in above[joined] and not any("Exchange" in line for line in above[:joined])
