"""The daily star-schema load and the jobs built on it: rerun, resume and replay.

``run_daily_load`` is the whole daily run for one batch date: replace
staging, gate on the five checks and the load audits, write the three
dimensions, then the fact, and expire old landing batches in any case.
The warehouse is a :class:`~starmart.sources.warehouse.Warehouse`: a load
writes the partitions of its date and reads only the others, so a run that
stops midway is safe to run again.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_END, CALENDAR_START
from starmart.operators import calendar, star
from starmart.plans.audit_reports import batch_acceptance
from starmart.schema import DIM_USERS, columns
from starmart.session import fresh_dir
from starmart.sources import landing, tables
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_BATCH = dt.date(2026, 6, 30)
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)
DIMENSIONS = ["dim_users", "dim_locations", "dim_dates"]
FACT = "fact_user_registrations"


class RunStopped(RuntimeError):
    """The run was asked to stop after the dimensions (used to rehearse a restart)."""


@dataclasses.dataclass
class RunResult:
    batch_date: dt.date
    status: str  # loaded, refused, failed or stopped
    failed_checks: list[str]
    audit_failures: int
    load_date: dt.date | None = None
    expired: list[dt.date] = dataclasses.field(default_factory=list)
    error: str | None = None


def open_warehouse(spark: SparkSession, base: str, root: str) -> Warehouse:
    """The warehouse at ``root``, on top of the existing tables of ``base``.

    Before the first load, the dates dimension holds the days that the existing facts refer to.
    """
    facts = tables.warehouse_registrations(spark, base)
    return Warehouse(spark, root, {
        "dim_users": tables.warehouse_users(spark, base),
        "dim_locations": tables.warehouse_locations(spark, base),
        "dim_dates": calendar.calendar_for_keys(facts),
        FACT: facts,
    })


def stage(wh: Warehouse, landed: DataFrame, batch_date: dt.date) -> DataFrame:
    """Replace staging with one landed batch; refuse a missing or empty batch."""
    batch = landing.read_batch(landed, batch_date)
    landing.require_rows(batch, batch_date)
    return wh.replace_staging(batch)


def gate(staging: DataFrame) -> tuple[list[str], int]:
    """Failed checks and rows breaking a load rule of the staged batch (one aggregate)."""
    row = batch_acceptance(staging).first()
    return list(row.failed_checks), int(row.audit_failures)


def load_dimensions(wh: Warehouse, staging: DataFrame, as_of: dt.datetime, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> None:
    """Load audited rows into the three dimensions, as the load of the day of ``as_of``."""
    load, own = as_of.date(), [as_of.date()]
    wh.write("dim_users", star.changed_users(wh.read("dim_users", own), staging, as_of), load)
    wh.write("dim_locations", star.load_locations(wh.read("dim_locations", own), staging, audit=False), load)
    wh.write("dim_dates", star.new_dates(wh.read("dim_dates", own), start, end), load)


def load_fact(wh: Warehouse, staging: DataFrame, as_of: dt.datetime, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> None:
    """Load the facts of audited rows, once the dimensions hold them."""
    known = wh.read(FACT, [as_of.date()])
    facts = star.load_facts(known, wh.read("dim_locations"), wh.read("dim_dates"), staging, as_of, audit=False, start=start, end=end)
    wh.write(FACT, facts, as_of.date())


def run_daily_load(
    spark: SparkSession,
    wh: Warehouse,
    landed: DataFrame,
    batch_date: dt.date,
    as_of: dt.datetime,
    files: DataFrame | None = None,
    days_to_keep: int = 3,
    landing_table: str | None = None,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    stop_before_fact: bool = False,
) -> RunResult:
    """Run the daily load of one batch.

    A refused batch (failed check or load audit) writes nothing and returns
    status ``refused``. A failure inside a load propagates after retention
    has run. ``stop_before_fact`` stops after the dimensions are written.

    The load's date is that of ``as_of``; a second run with the same date
    replaces the first. With ``landing_table``, batches whose ``files`` are past
    retention are deleted from it, whatever became of the load.
    """
    result = RunResult(batch_date, "failed", [], 0)
    try:
        staging = stage(wh, landed, batch_date)
        failed, audit_failures = gate(staging)
        result.failed_checks, result.audit_failures = failed, audit_failures
        if failed or audit_failures:
            result.status = "refused"
            log.warning("batch %s refused: checks %s, %d rows break load rules", batch_date, failed, audit_failures)
            return result
        result.load_date = as_of.date()
        # The gate has audited every staged value the loads use.
        load_dimensions(wh, staging, as_of, start, end)
        if stop_before_fact:
            result.status = "stopped"
            raise RunStopped(f"stopped after the dimensions of batch {batch_date}")
        load_fact(wh, staging, as_of, start, end)
        result.status = "loaded"
        return result
    except RunStopped:
        raise
    except Exception as exc:
        result.error = str(exc)
        raise
    finally:
        if files is not None:
            result.expired = landing.expire_batches(spark, landing_table, files, as_of, days_to_keep)


# ------------------------------------------------------------------ queries


def daily_star_load(
    spark: SparkSession, base: str, batch_date: dt.date = DEFAULT_BATCH, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The fact table after the daily run for one batch date over the existing warehouse.

    The landing table is filled first, and afterwards holds no batch that is past retention.
    """
    wh = open_warehouse(spark, base, fresh_dir(spark, "warehouse"))
    table = landing.create_table(spark)
    landing.fill_table(table, tables.landed_users(spark, base))
    files = tables.landing_files(spark, base)
    run_daily_load(spark, wh, landing.read_table(spark, table), batch_date, as_of, files=files, landing_table=table)
    return wh.read(FACT)


def _compare_runs(first: dict[str, DataFrame], second: dict[str, DataFrame]) -> DataFrame:
    """Rows after each run and rows of the second with no equal row in the first (ignoring updated_at)."""
    spark = next(iter(first.values())).sparkSession
    out = []
    for name in ("dim_users", "dim_locations", FACT):
        a, b = first[name], second[name]
        cols = [c for c in a.columns if c != "updated_at"]
        same = None
        for c in cols:
            cond = b[c].eqNullSafe(a[c])
            same = cond if same is None else same & cond
        new = b.select(*cols).alias("b").join(a.select(*cols).alias("a"), same, "left_anti")
        out.append((name, a.count(), b.count(), new.count()))
    return spark.createDataFrame(out, "table_name string, rows_first bigint, rows_second bigint, new_rows bigint")


def rerun_batch_idempotent(spark: SparkSession, base: str, batch_date: dt.date = DEFAULT_BATCH) -> DataFrame:
    """Run the daily load twice for one batch; report what the rerun changed per table."""
    wh = open_warehouse(spark, base, fresh_dir(spark, "warehouse"))
    landed = tables.landed_users(spark, base)
    files = tables.landing_files(spark, base)
    names = ["dim_users", "dim_locations", FACT]
    run_daily_load(spark, wh, landed, batch_date, dt.datetime.combine(batch_date + dt.timedelta(days=1), dt.time()), files=files)
    snap = fresh_dir(spark, "first_run")
    for n in names:
        wh.read(n).write.mode("overwrite").parquet(f"{snap}/{n}")
    first = {n: spark.read.parquet(f"{snap}/{n}") for n in names}
    run_daily_load(spark, wh, landed, batch_date, dt.datetime.combine(batch_date + dt.timedelta(days=2), dt.time()), files=files)
    second = {n: wh.read(n) for n in names}
    return _compare_runs(first, second)


def resume_after_failed_fact_load(
    spark: SparkSession, base: str, batch_date: dt.date = DEFAULT_BATCH, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stop a daily run after its dimensions, restart it from the persisted tables, return the facts."""
    root = fresh_dir(spark, "warehouse")
    wh = open_warehouse(spark, base, root)
    landed = tables.landed_users(spark, base)
    files = tables.landing_files(spark, base)
    try:
        run_daily_load(spark, wh, landed, batch_date, as_of, files=files, stop_before_fact=True)
    except RunStopped:
        log.info("first attempt stopped before the fact load")
    restarted = open_warehouse(spark, base, root)
    run_daily_load(spark, restarted, landed, batch_date, as_of, files=files)
    return restarted.read(FACT)


def replay(
    spark: SparkSession,
    base: str,
    root: str,
    resume: bool = True,
    landed: DataFrame | None = None,
) -> tuple[Warehouse, list[RunResult]]:
    """Run the daily load for every landed batch in date order; refused batches are skipped.

    Each batch runs with as_of = the next day at midnight. With ``resume``,
    batches up to the last one whose facts are in the warehouse are not run
    again, so a stopped replay continues where it stopped.
    """
    wh = open_warehouse(spark, base, root)
    landed = landed if landed is not None else tables.landed_users(spark, base)
    dates = [r.batch_date for r in landed.select("batch_date").distinct().orderBy("batch_date").collect()]
    done = max(wh.loads(FACT), default=dt.date.min) if resume else dt.date.min
    as_of = {d: dt.datetime.combine(d + dt.timedelta(days=1), dt.time()) for d in dates}
    return wh, [run_daily_load(spark, wh, landed, d, as_of[d]) for d in dates if as_of[d].date() > done]


# ------------------------------------------------------------------ backfill


def backfill(
    spark: SparkSession,
    landed: DataFrame,
    users: DataFrame,
    locations: DataFrame,
    dates: DataFrame,
    facts: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> dict[str, DataFrame]:
    """The rows that replaying every accepted landed batch in date order writes, computed set-wise.

    Each has the ``load_date`` of the batch that writes it last. Users are those
    that a batch adds or overwrites; the other tables have new rows only.

    Equal to running :func:`run_daily_load` batch after batch (each with
    as_of = the next midnight), but in a handful of shuffles instead of one
    full rewrite of the user dimension per batch:

    * a batch is accepted or not from its own rows only (one aggregate);
    * a user's attributes come from its row in the last accepted batch, its
      username from the stored row or else its first accepted batch;
    * an address enters the location dimension from the first accepted
      batch holding it (lowest uuid there); rows with a NULL key part each
      add a row;
    * a user's fact comes from its first accepted batch with a complete
      address and both dates in the calendar.

    Every per-key choice is a min or max over a struct, combined map-side,
    so hot keys (a placeholder address, a frequent user) stay cheap.
    """
    from starmart.functions.dates import completed_years, day_key, in_range, parse_day
    from starmart.operators import keys, merge
    from starmart.schema import ADDRESS_KEY, DIM_LOCATIONS, STAGING_COLUMNS, USER_UPDATE_COLUMNS

    staged = landed.select(*STAGING_COLUMNS)
    # One verdict per batch date (bounded by the calendar): decided once, then
    # applied as a literal filter that the scans can prune on, instead of
    # recomputing the acceptance aggregate for each of the four uses below.
    accepted_dates = [r.batch_date for r in batch_acceptance(staged).where("accepted").select("batch_date").collect()]
    rows = staged.where(F.col("batch_date").isin(accepted_dates))

    # Users: last accepted appearance wins; username from the first one.
    per_user = rows.groupBy("uuid").agg(
        F.max(F.struct("batch_date", *USER_UPDATE_COLUMNS)).alias("last"),
        F.min(F.struct("batch_date", "username")).alias("first"),
    )
    source = per_user.select(
        "uuid",
        F.col("first.username").alias("username"),
        *[F.col(f"last.{c}").alias(c) for c in USER_UPDATE_COLUMNS],
        F.date_add("last.batch_date", 1).cast("timestamp_ntz").alias("stamp"),
    )
    insert_map = {"user_uuid": F.col("s.uuid"), "username": F.col("s.username")}
    insert_map.update({c: F.col(f"s.{c}") for c in USER_UPDATE_COLUMNS})
    matched = users.select(*columns(DIM_USERS)).join(source.select(F.col("uuid").alias("user_uuid")), "user_uuid", "left_semi")
    changed_users = merge.type1_upsert(
        matched, source, "user_uuid", "uuid", USER_UPDATE_COLUMNS, insert_map, "updated_at", F.col("s.stamp")
    )

    # Locations: first accepted batch holding each new complete address.
    loc_cols = [c for c in columns(DIM_LOCATIONS) if c != "location_key"]
    complete = rows.where(star.has_address())
    first_addr = merge.first_per_key(complete, ADDRESS_KEY, ["batch_date", "uuid"], ["batch_date", "uuid", *loc_cols])
    fresh = merge.new_keys_only(first_addr, locations, ADDRESS_KEY)
    partial = rows.where(~star.has_address()).select("batch_date", "uuid", *loc_cols)
    new_locs = fresh.select("batch_date", "uuid", *loc_cols).unionByName(partial).withColumns(
        {"latitude": star.to_coordinate("latitude"), "longitude": star.to_coordinate("longitude")}
    )
    keyed_locs = keys.assign_keys(
        new_locs, ["batch_date", *ADDRESS_KEY, "uuid", "city"], "location_key", keys.max_key(locations, "location_key")
    )
    all_locs = locations.select(*columns(DIM_LOCATIONS)).unionByName(keyed_locs.select(*columns(DIM_LOCATIONS)))

    # Dates: the first accepted batch adds every missing calendar day.
    new_dates = star.new_dates(dates, start, end) if accepted_dates else dates.limit(0)

    # Facts: first accepted batch with a complete address and dates in the calendar.
    eligible = complete.select(
        "uuid", "batch_date", *ADDRESS_KEY, parse_day("dob_date").alias("dob"), parse_day("registered_date").alias("reg")
    ).where(in_range("dob", start, end) & in_range("reg", start, end))
    first_fact = merge.first_per_key(eligible, ["uuid"], ["batch_date"], ["uuid", "batch_date", *ADDRESS_KEY, "dob", "reg"])
    loc_key = all_locs.where(star.has_address()).groupBy(*ADDRESS_KEY).agg(F.min("location_key").alias("location_key"))
    known = facts.select(F.col("user_uuid").alias("uuid")).where(F.col("uuid").isNotNull()).distinct()
    fresh_facts = first_fact.join(known, "uuid", "left_anti").join(loc_key, ADDRESS_KEY)
    age = completed_years("dob", "reg")
    measured = fresh_facts.select(
        F.col("uuid").alias("user_uuid"),
        "batch_date",
        "location_key",
        day_key("dob").alias("dob_date_key"),
        day_key("reg").alias("reg_date_key"),
        age.alias("age_at_registration"),
        completed_years("dob", F.date_add("batch_date", 1)).alias("current_age"),
        age.alias("registered_years"),
        F.date_add("batch_date", 1).cast("timestamp_ntz").alias("created_at"),
    )
    keyed_facts = keys.assign_keys(
        measured, ["batch_date", "user_uuid"], "registration_id", keys.max_key(facts, "registration_id")
    )
    first_load = min(accepted_dates, default=start) + dt.timedelta(days=1)
    return {
        "dim_users": changed_users.withColumn("load_date", F.to_date("updated_at")),
        "dim_locations": keyed_locs.withColumn("load_date", F.date_add("batch_date", 1)),
        "dim_dates": new_dates.withColumn("load_date", F.lit(first_load)),
        FACT: keyed_facts.withColumn("load_date", F.date_add("batch_date", 1)),
    }


def load_history(wh: Warehouse, landed: DataFrame) -> Warehouse:
    """Load all accepted batches of ``landed`` into a warehouse, dimensions before facts.

    Every batch's rows go to the partition of its own load date, as daily loads
    would put them. A stopped run is repeated: it reads only what was there before.
    """
    own = load_dates(landed)
    before = [wh.read(name, own) for name in ("dim_users", "dim_locations", "dim_dates", FACT)]
    for name, rows in backfill(wh.spark, landed, *before).items():
        wh.write_loads(name, rows)
    return wh


def load_dates(landed: DataFrame) -> list[dt.date]:
    """The load dates of all landed batches: the day after each."""
    return [r.batch_date + dt.timedelta(days=1) for r in landed.select("batch_date").distinct().sort("batch_date").collect()]


def _replayed(spark: SparkSession, base: str) -> Warehouse:
    return load_history(open_warehouse(spark, base, fresh_dir(spark, "replay")), tables.landed_users(spark, base))


def replay_landing_history(spark: SparkSession, base: str) -> DataFrame:
    """The user dimension after replaying every landed batch in date order (set-wise backfill)."""
    return _replayed(spark, base).read("dim_users")


def replay_fact_registrations(spark: SparkSession, base: str) -> DataFrame:
    """The fact table after replaying every landed batch in date order (set-wise backfill)."""
    return _replayed(spark, base).read(FACT)


def replay_batch_report(spark: SparkSession, base: str) -> DataFrame:
    """Per landed batch of a history replay: loaded or skipped, why, and what it adds.

    One row per batch date: status (``loaded`` or ``skipped``), the failed
    staging checks, rows breaking a load rule, and the users, location rows
    and facts the batch adds to the warehouse when replayed in date order.
    Computed set-wise like :func:`backfill`: each user, address and fact is
    credited to the first accepted batch that brings it.
    """
    return batch_effects(
        tables.landed_users(spark, base), tables.warehouse_users(spark, base),
        tables.warehouse_locations(spark, base), tables.warehouse_registrations(spark, base),
    )


def batch_effects(landed: DataFrame, users: DataFrame, locations: DataFrame, facts: DataFrame) -> DataFrame:
    """What each landed batch adds to a warehouse that holds the other three tables."""
    from starmart.functions.dates import in_range, parse_day
    from starmart.schema import ADDRESS_KEY, STAGING_COLUMNS

    staged = landed.select(*STAGING_COLUMNS)
    verdicts = batch_acceptance(staged)
    accepted = [r.batch_date for r in verdicts.where("accepted").select("batch_date").collect()]
    rows = staged.where(F.col("batch_date").isin(accepted))
    users = users.select(F.col("user_uuid").alias("uuid")).distinct()
    locations = locations.where(star.has_address()).select(*ADDRESS_KEY).distinct()
    facts = facts.select(F.col("user_uuid").alias("uuid")).distinct()

    new_users = (
        rows.groupBy("uuid").agg(F.min("batch_date").alias("batch_date")).join(users, "uuid", "left_anti")
        .groupBy("batch_date").agg(F.count(F.lit(1)).alias("new_users"))
    )
    first_addr = (
        rows.where(star.has_address()).groupBy(*ADDRESS_KEY).agg(F.min("batch_date").alias("batch_date"))
        .join(locations, ADDRESS_KEY, "left_anti").select("batch_date")
    )
    partial = rows.where(~star.has_address()).select("batch_date")
    new_locations = first_addr.unionByName(partial).groupBy("batch_date").agg(F.count(F.lit(1)).alias("new_locations"))
    eligible = rows.where(
        star.has_address()
        & in_range(parse_day("dob_date"), CALENDAR_START, CALENDAR_END)
        & in_range(parse_day("registered_date"), CALENDAR_START, CALENDAR_END)
    )
    new_facts = (
        eligible.groupBy("uuid").agg(F.min("batch_date").alias("batch_date")).join(facts, "uuid", "left_anti")
        .groupBy("batch_date").agg(F.count(F.lit(1)).alias("new_facts"))
    )
    out = verdicts
    for part in (new_users, new_locations, new_facts):
        out = out.join(part, "batch_date", "left")
    return out.select(
        "batch_date",
        F.when(F.col("accepted"), F.lit("loaded")).otherwise(F.lit("skipped")).alias("status"),
        "failed_checks",
        "audit_failures",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("new_users", "new_locations", "new_facts")],
    )


def _replay_report_sql() -> str:
    from starmart.plans.audit_reports import BATCH_ACCEPTANCE_REPORT_SQL

    day = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({c} AS DATE) END"
    return f"""
WITH acc AS ({BATCH_ACCEPTANCE_REPORT_SQL}),
r AS (SELECT l.* FROM landed_users l JOIN acc USING (batch_date) WHERE acc.accepted),
nu AS (SELECT b AS batch_date, count(*) AS n FROM (SELECT uuid, min(batch_date) AS b FROM r GROUP BY uuid)
       WHERE uuid NOT IN (SELECT user_uuid FROM warehouse_users) GROUP BY b),
fa AS (SELECT street_number, street_name, postcode, min(batch_date) AS b FROM r
       WHERE street_number IS NOT NULL AND street_name IS NOT NULL AND postcode IS NOT NULL
       GROUP BY 1, 2, 3),
nl AS (SELECT batch_date, count(*) AS n FROM (
         SELECT b AS batch_date FROM fa WHERE NOT EXISTS (
           SELECT 1 FROM warehouse_locations w WHERE w.street_number = fa.street_number
             AND w.street_name = fa.street_name AND w.postcode = fa.postcode)
         UNION ALL
         SELECT batch_date FROM r WHERE street_number IS NULL OR street_name IS NULL OR postcode IS NULL)
       GROUP BY batch_date),
el AS (SELECT uuid, batch_date FROM r
       WHERE street_number IS NOT NULL AND street_name IS NOT NULL AND postcode IS NOT NULL
         AND {day.format(c="dob_date")} BETWEEN DATE '2006-01-01' AND DATE '2026-12-31'
         AND {day.format(c="registered_date")} BETWEEN DATE '2006-01-01' AND DATE '2026-12-31'),
nf AS (SELECT b AS batch_date, count(*) AS n FROM (SELECT uuid, min(batch_date) AS b FROM el GROUP BY uuid)
       WHERE uuid NOT IN (SELECT user_uuid FROM warehouse_registrations WHERE user_uuid IS NOT NULL) GROUP BY b)
SELECT acc.batch_date, CASE WHEN acc.accepted THEN 'loaded' ELSE 'skipped' END AS status,
       acc.failed_checks, acc.audit_failures,
       coalesce(nu.n, 0) AS new_users, coalesce(nl.n, 0) AS new_locations, coalesce(nf.n, 0) AS new_facts
FROM acc LEFT JOIN nu USING (batch_date) LEFT JOIN nl USING (batch_date) LEFT JOIN nf USING (batch_date)
"""


REPLAY_BATCH_REPORT_SQL = _replay_report_sql()
