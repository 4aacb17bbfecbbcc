"""Reports over the landing history: arrivals, repeats, user changes and addresses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    completed_years,
    in_range,
    parse_day,
)
from starmart.functions.text import email_domain, is_blank
from starmart.operators import keys
from starmart.schema import ADDRESS_KEY, LANDED_COLUMNS
from starmart.sources import tables

AS_OF_DATE = dt.date(2026, 7, 1)

# log2 of the bucket count of the HyperLogLog sketches: about 0.8% relative
# standard error once a sketch leaves its exact small-set mode.
SKETCH_LG_K = 14


def sketch_distinct(c: str | F.Column) -> F.Column:
    """Estimated distinct non-NULL values, from a mergeable HyperLogLog sketch.

    The sketch ignores empty strings, so every value gets a one-character
    prefix: an empty value is still a value.
    """
    col = F.col(c) if isinstance(c, str) else c
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), col), SKETCH_LG_K)
    return F.hll_sketch_estimate(sketch).cast("double")


def _has_address() -> F.Column:
    return F.col("street_number").isNotNull() & F.col("street_name").isNotNull() & F.col("postcode").isNotNull()


def exact_duplicate_records(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows delivered more than once, identical in every column."""
    landed = tables.landed_users(spark, base)
    return (
        landed.groupBy(*LANDED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("batch_date", "extracted_at", "uuid", "copies")
    )


def late_arriving_records(spark: SparkSession, base: str) -> DataFrame:
    """Per batch, rows extracted on a later UTC day than the batch date, and the worst delay."""
    landed = tables.landed_users(spark, base)
    late = F.datediff(F.to_date("extracted_at"), F.col("batch_date"))
    return (
        landed.select("batch_date", late.alias("days_late"))
        .groupBy("batch_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("days_late") >= 1).alias("late_rows"),
            F.greatest(F.max("days_late"), F.lit(0)).cast("int").alias("max_days_late"),
        )
    )


def missing_batch_dates(spark: SparkSession, base: str) -> DataFrame:
    """Days between the first and last batch on which no batch landed."""
    batches = tables.landed_users(spark, base).select("batch_date").distinct()
    span = batches.agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    return days.join(batches, days["missing_date"] == batches["batch_date"], "left_anti")


def batch_volume_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per batch: rows, distinct users and users seen for the first time anywhere."""
    landed = tables.landed_users(spark, base)
    known = tables.warehouse_users(spark, base).select(F.col("user_uuid").alias("uuid")).distinct()
    per_key = landed.groupBy("batch_date", "uuid").agg(F.count(F.lit(1)).alias("n"))
    volume = per_key.groupBy("batch_date").agg(
        F.sum("n").alias("rows"), F.count("uuid").alias("distinct_uuids")
    )
    first = (
        per_key.where(F.col("uuid").isNotNull())
        .groupBy("uuid")
        .agg(F.min("batch_date").alias("batch_date"))
        .join(known, "uuid", "left_anti")
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("first_seen_uuids"))
    )
    return volume.join(first, "batch_date", "left").select(
        "batch_date",
        F.col("rows").cast("bigint").alias("rows"),
        "distinct_uuids",
        F.coalesce("first_seen_uuids", F.lit(0)).cast("bigint").alias("first_seen_uuids"),
    )


def latest_user_state(spark: SparkSession, base: str) -> DataFrame:
    """Each user's latest landed record (latest batch, then latest extraction) and appearances.

    A max over a struct led by the ordering columns is an ordinary
    aggregate, so it is combined map-side: a user with millions of rows
    costs one partial value per task rather than one task.
    """
    landed = tables.landed_users(spark, base).where(~is_blank("uuid"))
    latest = F.max(
        F.struct("batch_date", "extracted_at", "email", "phone", "street_number", "street_name", "postcode")
    )
    return (
        landed.groupBy("uuid")
        .agg(latest.alias("s"), F.count(F.lit(1)).alias("appearances"))
        .select(
            "uuid",
            "s.batch_date",
            "s.extracted_at",
            "s.email",
            "s.phone",
            "s.street_number",
            "s.street_name",
            "s.postcode",
            "appearances",
        )
    )


def user_attribute_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each change of a user's email or phone between consecutive landed appearances.

    Appearances tied on (batch, extraction) are reduced to distinct values
    first. The previous appearance comes from range partitions of all
    appearances (:func:`keys.with_previous`), not from a window per uuid, so a
    user with a huge history is spread over many tasks.
    """
    landed = tables.landed_users(spark, base).where(~is_blank("uuid"))
    seen = landed.select("uuid", "batch_date", "extracted_at", "email", "phone").distinct()
    with_prev = keys.with_previous(
        seen, ["uuid", "batch_date", "extracted_at", "email", "phone"], "uuid", ["email", "phone"]
    )
    changes = F.array(
        F.when(
            ~F.col("email").eqNullSafe(F.col("prev_email")),
            F.struct(F.lit("email").alias("column_name"), F.col("prev_email").alias("old_value"), F.col("email").alias("new_value")),
        ),
        F.when(
            ~F.col("phone").eqNullSafe(F.col("prev_phone")),
            F.struct(F.lit("phone").alias("column_name"), F.col("prev_phone").alias("old_value"), F.col("phone").alias("new_value")),
        ),
    )
    return with_prev.select(
        "uuid", "batch_date", "extracted_at", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c")
    ).select("uuid", "batch_date", "extracted_at", "c.column_name", "c.old_value", "c.new_value")


def users_who_moved(spark: SparkSession, base: str) -> DataFrame:
    """Users whose landed address changed: distinct addresses and the batch span they cover."""
    landed = tables.landed_users(spark, base).where(~is_blank("uuid") & _has_address())
    return (
        landed.groupBy("uuid")
        .agg(
            F.count_distinct(F.struct(*ADDRESS_KEY)).alias("addresses"),
            F.min("batch_date").alias("first_batch_date"),
            F.max("batch_date").alias("last_batch_date"),
        )
        .where(F.col("addresses") >= 2)
    )


def shared_address_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Addresses held by two or more users, with rows and distinct recorded cities.

    The distinct counts shuffle on (address, value), which splits a hot
    placeholder address across tasks before the per-address merge.
    """
    landed = tables.landed_users(spark, base).where(_has_address())
    return (
        landed.groupBy(*ADDRESS_KEY)
        .agg(
            F.count_distinct("uuid").alias("distinct_uuids"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("city").alias("distinct_cities"),
        )
        .where(F.col("distinct_uuids") >= 2)
    )


def completed_years_ages(spark: SparkSession, base: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Ages in completed calendar years to registration and to ``as_of`` for every landed row with valid dates."""
    landed = tables.landed_users(spark, base)
    rows = landed.select(
        "batch_date", "uuid", parse_day("dob_date").alias("dob"), parse_day("registered_date").alias("registered")
    ).where(F.col("dob").isNotNull() & F.col("registered").isNotNull())
    as_of_col = F.lit(as_of)
    return rows.select(
        "batch_date",
        "uuid",
        "dob",
        "registered",
        completed_years("dob", "registered").alias("age_at_registration"),
        completed_years("dob", as_of_col).alias("age_at_as_of"),
        completed_years("registered", as_of_col).alias("registered_years_at_as_of"),
    )


def unmatched_reason(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> F.Column:
    """The first lookup of the fact load a staged row fails, or NULL."""
    return (
        F.when(~_has_address(), F.lit("address"))
        .when(~in_range(parse_day("dob_date"), start, end), F.lit("birth"))
        .when(~in_range(parse_day("registered_date"), start, end), F.lit("registration"))
    )


def fact_unmatched_rows(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows of users without a fact that can never get one, with the first failed lookup."""
    landed = tables.landed_users(spark, base).where(F.col("uuid").isNotNull())
    facts = tables.warehouse_registrations(spark, base).select(F.col("user_uuid").alias("uuid")).distinct()
    return (
        landed.join(facts, "uuid", "left_anti")
        .select("batch_date", "uuid", unmatched_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def unmatched_reason_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per batch and reason, landed rows that can never get a fact."""
    return fact_unmatched_rows(spark, base).groupBy("batch_date", "reason").agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct_users_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-NULL uuids per batch, estimated with a HyperLogLog++ sketch."""
    landed = tables.landed_users(spark, base)
    return landed.groupBy("batch_date").agg(
        sketch_distinct("uuid").alias("approx_distinct_uuids")
    )


def approx_distinct_emails_by_domain(spark: SparkSession, base: str) -> DataFrame:
    """Distinct lower-cased landed emails per domain, estimated with a sketch."""
    landed = tables.landed_users(spark, base)
    return (
        landed.select(email_domain("email").alias("domain"), F.lower("email").alias("e"))
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(sketch_distinct("e").alias("approx_emails"))
    )


# The reports above stated as DuckDB SQL; the tests compare the two.
EXACT_DUPLICATE_RECORDS_SQL = f"""
SELECT batch_date, extracted_at, uuid, count(*) AS copies FROM landed_users
GROUP BY {", ".join(LANDED_COLUMNS)} HAVING count(*) > 1
"""

LATE_ARRIVING_RECORDS_SQL = """
SELECT batch_date, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', batch_date, CAST(extracted_at AS DATE)) >= 1) AS late_rows,
       CAST(greatest(max(date_diff('day', batch_date, CAST(extracted_at AS DATE))), 0) AS INT) AS max_days_late
FROM landed_users GROUP BY batch_date
"""

MISSING_BATCH_DATES_SQL = """
SELECT CAST(d AS DATE) AS missing_date
FROM generate_series((SELECT CAST(min(batch_date) AS TIMESTAMP) FROM landed_users),
                     (SELECT CAST(max(batch_date) AS TIMESTAMP) FROM landed_users), INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT batch_date FROM landed_users)
"""

BATCH_VOLUME_PROFILE_SQL = """
WITH f AS (SELECT uuid, min(batch_date) AS b FROM landed_users WHERE uuid IS NOT NULL GROUP BY uuid),
fs AS (SELECT b AS batch_date, count(*) AS n FROM f
       WHERE uuid NOT IN (SELECT user_uuid FROM warehouse_users) GROUP BY b),
v AS (SELECT batch_date, count(*) AS rows, count(DISTINCT uuid) AS distinct_uuids FROM landed_users GROUP BY batch_date)
SELECT v.batch_date, v.rows, v.distinct_uuids, coalesce(fs.n, 0) AS first_seen_uuids
FROM v LEFT JOIN fs USING (batch_date)
"""

LATEST_USER_STATE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY batch_date DESC, extracted_at DESC,
            email DESC NULLS LAST, phone DESC NULLS LAST, street_number DESC NULLS LAST,
            street_name DESC NULLS LAST, postcode DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY uuid) AS appearances
  FROM landed_users WHERE uuid IS NOT NULL AND trim(uuid, ' ') <> '')
SELECT uuid, batch_date, extracted_at, email, phone, street_number, street_name, postcode, appearances
FROM r WHERE rn = 1
"""

USER_ATTRIBUTE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT uuid, batch_date, extracted_at, email, phone FROM landed_users
           WHERE uuid IS NOT NULL AND trim(uuid, ' ') <> ''),
p AS (SELECT *, lag(email) OVER w AS pe, lag(phone) OVER w AS pp, row_number() OVER w AS rn FROM d
      WINDOW w AS (PARTITION BY uuid ORDER BY batch_date, extracted_at, email NULLS FIRST, phone NULLS FIRST))
SELECT uuid, batch_date, extracted_at, 'email' AS column_name, pe AS old_value, email AS new_value
FROM p WHERE rn > 1 AND email IS DISTINCT FROM pe
UNION ALL
SELECT uuid, batch_date, extracted_at, 'phone', pp, phone FROM p WHERE rn > 1 AND phone IS DISTINCT FROM pp
"""

USERS_WHO_MOVED_SQL = """
SELECT uuid, count(DISTINCT (street_number, street_name, postcode)) AS addresses,
       min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date
FROM landed_users
WHERE uuid IS NOT NULL AND trim(uuid, ' ') <> ''
  AND street_number IS NOT NULL AND street_name IS NOT NULL AND postcode IS NOT NULL
GROUP BY uuid HAVING count(DISTINCT (street_number, street_name, postcode)) >= 2
"""

SHARED_ADDRESS_OCCUPANCY_SQL = """
SELECT street_number, street_name, postcode, count(DISTINCT uuid) AS distinct_uuids, count(*) AS rows,
       count(DISTINCT city) AS distinct_cities
FROM landed_users
WHERE street_number IS NOT NULL AND street_name IS NOT NULL AND postcode IS NOT NULL
GROUP BY street_number, street_name, postcode HAVING count(DISTINCT uuid) >= 2
"""

COMPLETED_YEARS_AGES_SQL = """
WITH v AS (
  SELECT batch_date, uuid,
         CASE WHEN regexp_full_match(dob_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(dob_date AS DATE) END AS dob,
         CASE WHEN regexp_full_match(registered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(registered_date AS DATE) END AS registered
  FROM landed_users)
SELECT batch_date, uuid, dob, registered,
       CAST(date_sub('year', dob, registered) AS INT) AS age_at_registration,
       CAST(date_sub('year', dob, DATE '2026-07-01') AS INT) AS age_at_as_of,
       CAST(date_sub('year', registered, DATE '2026-07-01') AS INT) AS registered_years_at_as_of
FROM v WHERE dob IS NOT NULL AND registered IS NOT NULL
"""

FACT_UNMATCHED_ROWS_SQL = """
WITH v AS (
  SELECT batch_date, uuid, street_number, street_name, postcode,
         CASE WHEN regexp_full_match(dob_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(dob_date AS DATE) END AS dob,
         CASE WHEN regexp_full_match(registered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(registered_date AS DATE) END AS reg
  FROM landed_users
  WHERE uuid IS NOT NULL AND uuid NOT IN (SELECT user_uuid FROM warehouse_registrations WHERE user_uuid IS NOT NULL)),
r AS (
  SELECT batch_date, uuid,
    CASE WHEN street_number IS NULL OR street_name IS NULL OR postcode IS NULL THEN 'address'
         WHEN dob IS NULL OR dob NOT BETWEEN DATE '2006-01-01' AND DATE '2026-12-31' THEN 'birth'
         WHEN reg IS NULL OR reg NOT BETWEEN DATE '2006-01-01' AND DATE '2026-12-31' THEN 'registration' END AS reason
  FROM v)
SELECT batch_date, uuid, reason FROM r WHERE reason IS NOT NULL
"""

UNMATCHED_REASON_SUMMARY_SQL = f"""
SELECT batch_date, reason, count(*) AS rows FROM ({FACT_UNMATCHED_ROWS_SQL}) GROUP BY batch_date, reason
"""
