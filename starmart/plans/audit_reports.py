"""Load-rule audits of incoming rows and constraint audits of the warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_END, CALENDAR_START
from starmart.operators import audits, calendar, quality
from starmart.schema import FACT_LENGTHS, LOCATION_LENGTHS, USER_LENGTHS
from starmart.sources import tables

# Input tables holding the current warehouse, by name.
USERS, LOCATIONS, FACTS = "warehouse_users", "warehouse_locations", "warehouse_registrations"

NOT_NULL_SPEC = {
    USERS: ["user_uuid", "username", "first_name", "last_name"],
    LOCATIONS: ["location_key"],
    FACTS: ["registration_id"],
}
LENGTH_SPEC = {USERS: USER_LENGTHS, LOCATIONS: LOCATION_LENGTHS, FACTS: FACT_LENGTHS}
KEY_SPEC = [
    ("pk_dim_users", USERS, ["user_uuid"], True),
    ("pk_dim_locations", LOCATIONS, ["location_key"], True),
    ("uq_dim_locations_address", LOCATIONS, ["street_number", "street_name", "postcode"], False),
    ("pk_fact", FACTS, ["registration_id"], True),
    ("uq_fact_user", FACTS, ["user_uuid"], False),
]


def _warehouse(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, base, name) for name in (USERS, LOCATIONS, FACTS)}


# ---------------------------------------------------------------- incoming rows


def incoming_length_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per batch and staged column, values longer than the warehouse column they load into."""
    return audits.incoming_length_counts(tables.landed_users(spark, base))


def username_load_failures(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows the checks let through but the user load rejects: NULL or over-long usernames."""
    return audits.username_failures(tables.landed_users(spark, base))


def coordinate_cast_failures(spark: SparkSession, base: str) -> DataFrame:
    """Landed coordinates that cannot become DECIMAL(9,6), with the reason."""
    return audits.coordinate_failures(tables.landed_users(spark, base))


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per batch and record column: rows, NULLs and blank texts."""
    return audits.null_profile(tables.landed_users(spark, base))


def batch_acceptance(staged: DataFrame) -> DataFrame:
    """Whether the daily load would accept each batch: checks pass and no row breaks a load rule."""
    counts = quality.check_counts(staged, extra={"audit_failures": audits.load_rule_broken()})
    return counts.select(
        "batch_date",
        quality.failed_checks(counts).alias("failed_checks"),
        F.col("audit_failures").cast("bigint").alias("audit_failures"),
    ).withColumn("accepted", (F.size("failed_checks") == 0) & (F.col("audit_failures") == 0))


def batch_acceptance_report(spark: SparkSession, base: str) -> DataFrame:
    """Per landed batch: failed checks, rows breaking a load rule, and the verdict."""
    return batch_acceptance(tables.landed_users(spark, base))


# ------------------------------------------------------------ warehouse tables


def not_null_audit(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts of every NOT NULL or primary-key column of the warehouse."""
    return audits.not_null_counts(_warehouse(spark, base), NOT_NULL_SPEC)


def length_audit(spark: SparkSession, base: str) -> DataFrame:
    """Over-length counts of every length-limited text column of the warehouse."""
    return audits.length_counts(_warehouse(spark, base), LENGTH_SPEC)


def key_audit(spark: SparkSession, base: str) -> DataFrame:
    """NULL keys and repeated key values of the primary and unique keys."""
    wh = _warehouse(spark, base)
    frames = [audits.key_counts(wh[t], t, name, keys, pk) for name, t, keys, pk in KEY_SPEC]
    return audits._union(frames)


def foreign_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Registration facts whose user, location or date keys have no parent row."""
    wh = _warehouse(spark, base)
    dates = calendar.calendar(spark, CALENDAR_START, CALENDAR_END)
    return audits.foreign_key_orphans(
        wh[FACTS],
        [
            ("fk_user", "user_uuid", wh[USERS], "user_uuid"),
            ("fk_location", "location_key", wh[LOCATIONS], "location_key"),
            ("fk_dob_date", "dob_date_key", dates, "date_key"),
            ("fk_reg_date", "reg_date_key", dates, "date_key"),
        ],
    )


def off_calendar(key: str) -> Column:
    """A date key that is not the midnight of a calendar day; such keys need no lookup."""
    first, last = ((day - dt.date(1970, 1, 1)).days * 86400 for day in (CALENDAR_START, CALENDAR_END))
    return F.col(key).isNotNull() & ~(F.col(key).between(first, last) & (F.col(key) % 86400 == 0))


def _column_rules(df: DataFrame, table: str) -> DataFrame:
    """Violations of one table that a row shows by itself, counted in a single aggregate."""
    entries = [(f"nn_{table}_{c}", "not_null", F.count_if(F.col(c).isNull())) for c in NOT_NULL_SPEC.get(table, [])]
    entries += [
        (f"len_{table}_{c}", "length", F.count_if(audits.over_length(c, n))) for c, n in LENGTH_SPEC.get(table, {}).items()
    ]
    if table == FACTS:
        entries += [(f"fk_{d}_date", "foreign_key", F.count_if(off_calendar(f"{d}_date_key"))) for d in ("dob", "reg")]
    return _listed(df, entries)


def _reference_rules(facts: DataFrame, key: str, parent: DataFrame, foreign: str, unique: str | None = None) -> DataFrame:
    """Facts whose ``key`` has no parent row and, with ``unique``, those that share it, from one count per key value."""
    uses = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    known = parent.select(F.col(key).alias("_known")).distinct()
    rows_where = lambda broken: F.coalesce(F.sum(F.when(broken, F.col("n"))), F.lit(0))
    entries = [(foreign, "foreign_key", rows_where(F.col("_known").isNull()))]
    if unique:
        entries.append((unique, "unique", rows_where(F.col("n") > 1)))
    return _listed(uses.join(known, F.col(key) == F.col("_known"), "left"), entries)


def _listed(df: DataFrame, entries: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per (constraint, kind, aggregate over ``df``)."""
    wide = df.agg(*[agg.alias(f"_{i}") for i, (_, _, agg) in enumerate(entries)])
    stacked = F.array(
        *[
            F.struct(F.lit(name).alias("constraint_name"), F.lit(kind).alias("kind"), F.col(f"_{i}").cast("bigint").alias("violations"))
            for i, (name, kind, _) in enumerate(entries)
        ]
    )
    return wide.select(F.explode(stacked).alias("r")).select("r.*")


def constraint_audit_summary(spark: SparkSession, base: str) -> DataFrame:
    """One violation count and verdict per declared warehouse constraint; each key column of the facts is grouped once."""
    wh = _warehouse(spark, base)
    frames = [_column_rules(wh[t], t) for t in (USERS, LOCATIONS, FACTS)]
    frames += [
        _reference_rules(wh[FACTS], "user_uuid", wh[USERS], "fk_user", unique="uq_fact_user"),
        _reference_rules(wh[FACTS], "location_key", wh[LOCATIONS], "fk_location"),
    ]
    for name, table, keys, primary in KEY_SPEC:
        if name != "uq_fact_user":
            counts = audits.key_counts(wh[table], table, name, keys, primary)
            kind = F.lit("primary_key" if primary else "unique").alias("kind")
            frames.append(counts.select("constraint_name", kind, (F.col("null_key_rows") + F.col("duplicate_rows")).alias("violations")))
    return audits._union(frames).withColumn("passed", F.col("violations") == 0)


# The audits above stated as DuckDB SQL; the tests compare the two.
def _incoming_length_sql() -> str:
    from starmart.schema import STAGED_LENGTHS

    parts = [
        f"SELECT batch_date, '{c}' AS column_name, {n} AS max_length, "
        f"count(*) FILTER (WHERE length(rtrim({c}, ' ')) > {n}) AS over_length_rows FROM landed_users GROUP BY batch_date"
        for c, n in STAGED_LENGTHS.items()
    ]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE over_length_rows > 0"


INCOMING_LENGTH_AUDIT_SQL = _incoming_length_sql()

USERNAME_LOAD_FAILURES_SQL = """
SELECT batch_date, uuid, CAST(length(username) AS INT) AS username_length,
       CASE WHEN username IS NULL THEN 'null_username' ELSE 'too_long' END AS reason
FROM landed_users WHERE username IS NULL OR length(rtrim(username, ' ')) > 150
"""

_NUM = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *'"

COORDINATE_CAST_FAILURES_SQL = f"""
WITH c AS (
  SELECT batch_date, uuid, 'latitude' AS column_name, latitude AS value FROM landed_users
  UNION ALL SELECT batch_date, uuid, 'longitude', longitude FROM landed_users)
SELECT batch_date, uuid, column_name, value,
  CASE WHEN NOT regexp_full_match(value, {_NUM}) THEN 'not_a_number' ELSE 'out_of_range' END AS reason
FROM c
WHERE value IS NOT NULL AND (NOT regexp_full_match(value, {_NUM})
   OR try_cast(trim(value, ' ') AS DECIMAL(38,6)) IS NULL
   OR abs(try_cast(trim(value, ' ') AS DECIMAL(38,6))) >= 1000)
"""


def _null_profile_sql() -> str:
    from starmart.schema import RECORD_FIELDS

    parts = []
    for c, t in RECORD_FIELDS:
        blanks = f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '')" if t == "string" else "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT batch_date, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {blanks} AS blanks FROM landed_users GROUP BY batch_date"
        )
    return " UNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _null_profile_sql()


def _acceptance_sql() -> str:
    from starmart.schema import STAGED_LENGTHS

    over = " OR ".join(f"length(rtrim({c}, ' ')) > {n}" for c, n in STAGED_LENGTHS.items())
    bad_coord = " OR ".join(
        f"({c} IS NOT NULL AND (NOT regexp_full_match({c}, {_NUM}) OR try_cast(trim({c}, ' ') AS DECIMAL(38,6)) IS NULL "
        f"OR abs(try_cast(trim({c}, ' ') AS DECIMAL(38,6))) >= 1000))"
        for c in ("latitude", "longitude")
    )
    bad_date = " OR ".join(
        f"({c} IS NOT NULL AND NOT coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast({c} AS DATE) IS NOT NULL, false))"
        for c in ("dob_date", "registered_date")
    )
    return f"""
WITH g AS ({STAGING_GATE_INNER}),
a AS (SELECT batch_date, count(*) FILTER (WHERE username IS NULL OR coalesce({over}, false) OR {bad_coord} OR {bad_date}) AS audit_failures
      FROM landed_users GROUP BY batch_date),
f AS (SELECT batch_date, list(check_name ORDER BY ord) FILTER (WHERE violations > 0) AS failed FROM g GROUP BY batch_date)
SELECT f.batch_date, coalesce(f.failed, []) AS failed_checks, a.audit_failures,
       (len(coalesce(f.failed, [])) = 0 AND a.audit_failures = 0) AS accepted
FROM f JOIN a USING (batch_date)
"""


STAGING_GATE_INNER = """
WITH per_key AS (
  SELECT batch_date, uuid, count(*) AS n,
         count(*) FILTER (WHERE uuid IS NULL OR trim(uuid, ' ') = '') AS a,
         count(*) FILTER (WHERE first_name IS NULL OR trim(first_name, ' ') = '' OR last_name IS NULL
                             OR trim(last_name, ' ') = '' OR email IS NULL OR trim(email, ' ') = '') AS c,
         count(*) FILTER (WHERE dob_date IS NULL OR registered_date IS NULL
                             OR NOT regexp_full_match(dob_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             OR NOT regexp_full_match(registered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS d
  FROM landed_users GROUP BY batch_date, uuid),
b AS (SELECT batch_date, sum(a) AS a, count(*) FILTER (WHERE n > 1) AS dup, sum(c) AS c, sum(d) AS d FROM per_key GROUP BY batch_date)
SELECT batch_date, 2 AS ord, 'dq_no_null_uuid' AS check_name, a AS violations FROM b
UNION ALL SELECT batch_date, 3, 'dq_no_duplicate_uuid', dup FROM b
UNION ALL SELECT batch_date, 4, 'dq_required_fields_present', c FROM b
UNION ALL SELECT batch_date, 5, 'dq_valid_dates', d FROM b
"""

BATCH_ACCEPTANCE_REPORT_SQL = _acceptance_sql()

NOT_NULL_AUDIT_SQL = """
SELECT 'warehouse_users' AS table_name, 'user_uuid' AS column_name, count(*) FILTER (WHERE user_uuid IS NULL) AS null_rows FROM warehouse_users
UNION ALL SELECT 'warehouse_users', 'username', count(*) FILTER (WHERE username IS NULL) FROM warehouse_users
UNION ALL SELECT 'warehouse_users', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM warehouse_users
UNION ALL SELECT 'warehouse_users', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM warehouse_users
UNION ALL SELECT 'warehouse_locations', 'location_key', count(*) FILTER (WHERE location_key IS NULL) FROM warehouse_locations
UNION ALL SELECT 'warehouse_registrations', 'registration_id', count(*) FILTER (WHERE registration_id IS NULL) FROM warehouse_registrations
"""


def _length_sql() -> str:
    parts = []
    for table, limits in LENGTH_SPEC.items():
        for c, n in limits.items():
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {n} AS max_length, "
                f"count(*) FILTER (WHERE length(rtrim({c}, ' ')) > {n}) AS over_length_rows FROM {table}"
            )
    return " UNION ALL ".join(parts)


LENGTH_AUDIT_SQL = _length_sql()


def _key_sql() -> str:
    parts = []
    for name, table, keys, pk in KEY_SPEC:
        any_null = " OR ".join(f"{k} IS NULL" for k in keys)
        no_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        nulls = f"(SELECT count(*) FROM {table} WHERE {any_null})" if pk else "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS constraint_name, {nulls} AS null_key_rows, "
            f"(SELECT count(*) FROM (SELECT 1 FROM {table} WHERE {no_null} GROUP BY {', '.join(keys)} HAVING count(*) > 1)) AS duplicate_groups, "
            f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {no_null} GROUP BY {', '.join(keys)} HAVING count(*) > 1)) AS duplicate_rows"
        )
    return " UNION ALL ".join(parts)


KEY_AUDIT_SQL = _key_sql()

FOREIGN_KEY_AUDIT_SQL = """
WITH cal AS (SELECT CAST(epoch(d) AS INT) AS date_key
             FROM range(DATE '2006-01-01', DATE '2026-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT registration_id, 'fk_user' AS constraint_name, user_uuid AS value FROM warehouse_registrations f
 WHERE user_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse_users u WHERE u.user_uuid = f.user_uuid)
UNION ALL SELECT registration_id, 'fk_location', CAST(location_key AS VARCHAR) FROM warehouse_registrations f
 WHERE location_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse_locations l WHERE l.location_key = f.location_key)
UNION ALL SELECT registration_id, 'fk_dob_date', CAST(dob_date_key AS VARCHAR) FROM warehouse_registrations f
 WHERE dob_date_key IS NOT NULL AND dob_date_key NOT IN (SELECT date_key FROM cal)
UNION ALL SELECT registration_id, 'fk_reg_date', CAST(reg_date_key AS VARCHAR) FROM warehouse_registrations f
 WHERE reg_date_key IS NOT NULL AND reg_date_key NOT IN (SELECT date_key FROM cal)
"""
