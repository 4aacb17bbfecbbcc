"""Single-table loads of one batch, surrogate keys, erasure, table creation and custom checks.

Each job writes what it produces under a fresh folder of the state root
(``spark.checkpoint.dir``) and returns the table as read back; the input
tables are never modified.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_END, CALENDAR_START
from starmart.operators import calendar, checks, keys, merge, star
from starmart.schema import ADDRESS_KEY, DIM_DATES, DIM_LOCATIONS, DIM_USERS, USER_UPDATE_COLUMNS, WAREHOUSE_TABLES, columns, ddl
from starmart.session import fresh_dir
from starmart.sources import landing, tables

DEFAULT_BATCH = dt.date(2026, 6, 30)
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)


def _batch(spark: SparkSession, base: str, batch_date: dt.date) -> DataFrame:
    return landing.read_batch(tables.landed_users(spark, base), batch_date)


def _write_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_dim_users(
    spark: SparkSession, base: str, batch_date: dt.date = DEFAULT_BATCH, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The user dimension after a type-1 upsert of one batch, written as a new table.

    The old dimension is never touched, so a refused batch leaves it intact.
    """
    users = tables.warehouse_users(spark, base).select(*columns(DIM_USERS))
    new = star.load_users(users, _batch(spark, base, batch_date), as_of)
    return _write_read(spark, new, "dim_users")


def load_dim_locations(spark: SparkSession, base: str, batch_date: dt.date = DEFAULT_BATCH) -> DataFrame:
    """The location dimension with one batch's new addresses appended under new keys."""
    locations = tables.warehouse_locations(spark, base).select(*columns(DIM_LOCATIONS))
    new = star.load_locations(locations, _batch(spark, base, batch_date))
    return locations.unionByName(_write_read(spark, new, "dim_locations_new"))


def load_fact_registrations(
    spark: SparkSession, base: str, batch_date: dt.date = DEFAULT_BATCH, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The fact table with one batch's newly seen users appended."""
    facts = tables.warehouse_registrations(spark, base)
    locations = tables.warehouse_locations(spark, base)
    dates = calendar.calendar(spark, CALENDAR_START, CALENDAR_END)
    new = star.load_facts(facts, locations, dates, _batch(spark, base, batch_date), as_of)
    return facts.unionByName(_write_read(spark, new, "facts_new"))


def load_dim_dates(
    spark: SparkSession, base: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Idempotent calendar load over the dimension of the days the facts refer to."""
    existing = _write_read(spark, calendar.calendar_for_keys(tables.warehouse_registrations(spark, base)), "dim_dates")
    missing = calendar.add_missing_days(existing, spark, start, end)
    return existing.unionByName(_write_read(spark, missing, "dim_dates_new")).select(*columns(DIM_DATES))


def assign_surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Dense location keys, in address order, for every new complete address of the landing history."""
    landed = tables.landed_users(spark, base).where(star.has_address())
    locations = tables.warehouse_locations(spark, base)
    new = merge.new_keys_only(landed.select(*ADDRESS_KEY).distinct(), locations, ADDRESS_KEY)
    start = keys.max_key(locations, "location_key")
    return keys.assign_keys(new, ADDRESS_KEY, "location_key", start).select(*ADDRESS_KEY, "location_key")


def _value_profile(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key and column: whether all rows hold one value (NULL counts as a value) and which."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    prof = df.groupBy(key).agg(*aggs)
    out = [key]
    for c in cols:
        single = (F.col(f"{c}__nulls") == F.col("_n")) | ((F.col(f"{c}__nulls") == 0) & (F.col(f"{c}__lo") == F.col(f"{c}__hi")))
        out += [single.alias(f"{c}__one"), F.col(f"{c}__lo").alias(f"{c}__v")]
    return prof.select(*out)


def change_classification(target: DataFrame, source: DataFrame) -> DataFrame:
    """new / matched / untouched per key, with the attributes a match changes.

    Instead of comparing every (source row, target row) pair of a key, each
    side is reduced to one row per key recording whether a column holds a
    single value and which; some pair differs exactly when either side holds
    several values or the two single values differ (NULL-safe).
    """
    cols = USER_UPDATE_COLUMNS
    s = _value_profile(source.withColumnRenamed("uuid", "user_uuid"), "user_uuid", cols).alias("s")
    t = _value_profile(target, "user_uuid", cols).alias("t")
    joined = s.join(t, "user_uuid", "full_outer")
    in_s = F.col(f"s.{cols[0]}__one").isNotNull()
    in_t = F.col(f"t.{cols[0]}__one").isNotNull()
    differs = [
        F.when(
            ~(F.col(f"s.{c}__one") & F.col(f"t.{c}__one") & F.col(f"s.{c}__v").eqNullSafe(F.col(f"t.{c}__v"))),
            F.lit(c),
        )
        for c in cols
    ]
    status = F.when(in_s & in_t, "matched").when(in_s, "new").otherwise("untouched")
    changed = F.when(in_s & in_t, F.filter(F.array(*differs), lambda x: x.isNotNull())).otherwise(
        F.array().cast("array<string>")
    )
    return joined.select("user_uuid", status.alias("status"), changed.alias("changed"))


def upsert_change_classification(spark: SparkSession, base: str, batch_date: dt.date = DEFAULT_BATCH) -> DataFrame:
    """Users sorted into new, matched and untouched for one batch's upsert, with changed attributes."""
    source = _batch(spark, base, batch_date).where(F.col("uuid").isNotNull())
    return change_classification(tables.warehouse_users(spark, base), source)


def cascade_delete_users(spark: SparkSession, base: str) -> DataFrame:
    """Erase requested users and, by cascade, their facts; list every deleted row.

    A request names a user when its uuid, surrounding spaces removed, equals
    the stored uuid ignoring case. The tables without the deleted rows are
    written as new tables.
    """
    requests = tables.erasure_requests(spark, base)
    users = tables.warehouse_users(spark, base)
    facts = tables.warehouse_registrations(spark, base)
    del_u, del_f, kept_u, kept_f = merge.cascade_delete(
        requests,
        users,
        facts,
        "user_uuid",
        "user_uuid",
        "user_uuid",
        request_norm=lambda c: F.lower(F.btrim(c, F.lit(" "))),
        stored_norm=F.lower,
    )
    out = fresh_dir(spark, "erasure")
    kept_u.write.mode("overwrite").parquet(f"{out}/dim_users")
    kept_f.write.mode("overwrite").parquet(f"{out}/fact_user_registrations")
    listed = del_u.select(
        F.lit("dim_users").alias("table_name"), "user_uuid", F.lit(None).cast("bigint").alias("registration_id")
    ).unionByName(del_f.select(F.lit("fact_user_registrations").alias("table_name"), "user_uuid", "registration_id"))
    listed.write.mode("overwrite").parquet(f"{out}/deleted")
    return spark.read.parquet(f"{out}/deleted")


def ensure_tables(spark: SparkSession, database: str, location: str, existing: dict[str, str]) -> DataFrame:
    """Create the staging, dimension and fact tables if absent; describe them all.

    ``existing`` maps table names to Parquet paths already holding them;
    those are registered over their data as they are, never rewritten.
    Missing tables are created empty from their declared columns.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, path in existing.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet LOCATION '{path}'")
    for name, fields in WAREHOUSE_TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl(fields)}) USING parquet")
    rows = []
    for name in WAREHOUSE_TABLES:
        schema = spark.table(f"{database}.{name}").schema
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def ensure_warehouse_tables(spark: SparkSession, base: str) -> DataFrame:
    """Create the five warehouse tables if absent, over the existing dimensions and fact."""
    database = f"starmart_{uuid.uuid4().hex[:10]}"
    existing = {
        "dim_users": tables.table_path(base, "warehouse_users"),
        "dim_locations": tables.table_path(base, "warehouse_locations"),
        "fact_user_registrations": tables.table_path(base, "warehouse_registrations"),
    }
    return ensure_tables(spark, database, fresh_dir(spark, "catalog"), existing)


def custom_sql_checks(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of every stored custom SQL check on every landed batch."""
    landed = tables.landed_users(spark, base)
    dates = [r.batch_date for r in landed.select("batch_date").distinct().sort("batch_date").collect()]
    rules = [(r.rule_name, r.sql_text) for r in tables.quality_rules(spark, base).collect()]
    return checks.run_checks(spark, landed, dates, rules)


# The jobs above stated as DuckDB SQL; the tests compare the two. For the
# default batch 2026-06-30 and as_of 2026-07-01 00:00:00.
_S = "(SELECT * FROM landed_users WHERE batch_date = DATE '2026-06-30')"
_ATTRS = ", ".join(USER_UPDATE_COLUMNS)

UPSERT_DIM_USERS_SQL = f"""
SELECT t.user_uuid, t.username, {", ".join(f"s.{c}" for c in USER_UPDATE_COLUMNS)},
       TIMESTAMP '2026-07-01 00:00:00' AS updated_at
FROM warehouse_users t JOIN {_S} s ON s.uuid = t.user_uuid
UNION ALL
SELECT * FROM warehouse_users t WHERE t.user_uuid NOT IN (SELECT uuid FROM {_S} WHERE uuid IS NOT NULL)
UNION ALL
SELECT s.uuid, s.username, {_ATTRS}, TIMESTAMP '2026-07-01 00:00:00'
FROM {_S} s WHERE s.uuid NOT IN (SELECT user_uuid FROM warehouse_users)
"""

ASSIGN_SURROGATE_KEYS_SQL = """
WITH new AS (
  SELECT DISTINCT street_number, street_name, postcode FROM landed_users l
  WHERE street_number IS NOT NULL AND street_name IS NOT NULL AND postcode IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM warehouse_locations w WHERE w.street_number = l.street_number
                    AND w.street_name = l.street_name AND w.postcode = l.postcode))
SELECT street_number, street_name, postcode,
       (SELECT max(location_key) FROM warehouse_locations) + row_number() OVER (ORDER BY street_number, street_name, postcode) AS location_key
FROM new
"""

UPSERT_CHANGE_CLASSIFICATION_SQL = f"""
WITH s AS (SELECT * FROM {_S} WHERE uuid IS NOT NULL),
k AS (SELECT uuid AS user_uuid FROM s UNION SELECT user_uuid FROM warehouse_users),
pairs AS (
  SELECT s.uuid AS user_uuid, {", ".join(f"bool_or(s.{c} IS DISTINCT FROM t.{c}) AS d_{c}" for c in USER_UPDATE_COLUMNS)}
  FROM s JOIN warehouse_users t ON t.user_uuid = s.uuid GROUP BY s.uuid)
SELECT k.user_uuid,
  CASE WHEN p.user_uuid IS NOT NULL THEN 'matched'
       WHEN k.user_uuid IN (SELECT uuid FROM s) THEN 'new' ELSE 'untouched' END AS status,
  CASE WHEN p.user_uuid IS NOT NULL THEN list_filter([{", ".join(f"CASE WHEN p.d_{c} THEN '{c}' END" for c in USER_UPDATE_COLUMNS)}], lambda x: x IS NOT NULL)
       ELSE CAST([] AS VARCHAR[]) END AS changed
FROM k LEFT JOIN pairs p USING (user_uuid)
"""

CASCADE_DELETE_USERS_SQL = """
WITH r AS (SELECT DISTINCT lower(trim(user_uuid, ' ')) AS k FROM erasure_requests)
SELECT 'dim_users' AS table_name, user_uuid, CAST(NULL AS BIGINT) AS registration_id
FROM warehouse_users WHERE lower(user_uuid) IN (SELECT k FROM r)
UNION ALL
SELECT 'fact_user_registrations', user_uuid, registration_id
FROM warehouse_registrations WHERE lower(user_uuid) IN (SELECT k FROM r)
"""

LOAD_DIM_DATES_SQL = """
WITH k AS (SELECT dob_date_key AS k FROM warehouse_registrations UNION SELECT reg_date_key FROM warehouse_registrations),
days AS (
  SELECT CAST(to_timestamp(k) AS DATE) AS d FROM k WHERE k IS NOT NULL
  UNION
  SELECT CAST(t.d AS DATE) FROM generate_series(TIMESTAMP '2006-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) t(d))
SELECT CAST(epoch(d) AS INT) AS date_key, d AS full_date, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       CAST(day(d) AS INT) AS day, CAST(quarter(d) AS INT) AS quarter, rpad(dayname(d), 9, ' ') AS day_of_week,
       isodow(d) IN (6, 7) AS is_weekend
FROM days
"""
