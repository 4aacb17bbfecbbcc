"""Analytic reports over the warehouse: users, registrations, calendar and landing files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import completed_years, is_weekend, key_day
from starmart.functions.text import email_domain
from starmart.operators import calendar
from starmart.sources import tables

AS_OF_DATE = dt.date(2026, 7, 1)

# Quantiles of the age report and the sketch accuracy: a relative rank error
# of 1/10,000, far inside the 1% allowed.
AGE_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
QUANTILE_ACCURACY = 10000


def username_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Usernames held by two or more distinct users of the user dimension."""
    users = tables.warehouse_users(spark, base).where(F.col("username").isNotNull())
    return (
        users.groupBy("username")
        .agg(F.count_distinct("user_uuid").alias("users"))
        .where(F.col("users") >= 2)
    )


def email_domain_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per email domain: distinct users and distinct (lower-cased) emails."""
    users = tables.warehouse_users(spark, base)
    return (
        users.select("user_uuid", email_domain("email").alias("domain"), F.lower("email").alias("e"))
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count_distinct("user_uuid").alias("users"), F.count_distinct("e").alias("emails"))
    )


def users_by_nationality_gender(spark: SparkSession, base: str) -> DataFrame:
    """Distinct users per nationality and gender, as stored."""
    users = tables.warehouse_users(spark, base)
    return users.groupBy("nationality", "gender").agg(F.count_distinct("user_uuid").alias("users"))


def registration_star_view(spark: SparkSession, base: str) -> DataFrame:
    """Each registration with its user, location and registration day."""
    facts = tables.warehouse_registrations(spark, base)
    users = tables.warehouse_users(spark, base).select("user_uuid", "username")
    locations = tables.warehouse_locations(spark, base).select("location_key", "country", "city")
    return (
        facts.join(users, "user_uuid")
        .join(locations, "location_key")
        .select(
            "registration_id",
            "user_uuid",
            "username",
            "country",
            "city",
            key_day("reg_date_key").alias("registration_date"),
            "age_at_registration",
        )
    )


def registrations_by_country_year(spark: SparkSession, base: str) -> DataFrame:
    """Registrations and mean age at registration per country and registration year."""
    facts = tables.warehouse_registrations(spark, base)
    locations = tables.warehouse_locations(spark, base).select("location_key", "country")
    return (
        facts.join(locations, "location_key")
        .groupBy("country", F.year(key_day("reg_date_key")).alias("registration_year"))
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.avg("age_at_registration").cast("double").alias("avg_age_at_registration"),
        )
    )


def age_at_registration_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Registrations per age at registration and their share of all registrations.

    The window for the total runs over the aggregated ages (one row per
    distinct age), not over the fact rows.
    """
    facts = tables.warehouse_registrations(spark, base)
    per_age = facts.groupBy("age_at_registration").agg(F.count(F.lit(1)).alias("registrations"))
    total = F.sum("registrations").over(Window.partitionBy())
    return per_age.select(
        "age_at_registration", "registrations", (F.col("registrations") / total).cast("double").alias("share")
    )


def weekend_registration_share(spark: SparkSession, base: str) -> DataFrame:
    """Per registration year, registrations and the share that fell on a weekend."""
    facts = tables.warehouse_registrations(spark, base).where(F.col("reg_date_key").isNotNull())
    day = key_day("reg_date_key")
    return (
        facts.groupBy(F.year(day).alias("registration_year"))
        .agg(F.count(F.lit(1)).alias("registrations"), F.count_if(is_weekend(day)).alias("weekend_registrations"))
        .withColumn("weekend_share", (F.col("weekend_registrations") / F.col("registrations")).cast("double"))
    )


def current_age_as_of(spark: SparkSession, base: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """The frozen age measures of every fact, recomputed as of ``as_of``."""
    facts = tables.warehouse_registrations(spark, base)
    as_of_col = F.lit(as_of)
    return facts.select(
        "registration_id",
        completed_years(key_day("dob_date_key"), as_of_col).alias("current_age_as_of"),
        completed_years(key_day("reg_date_key"), as_of_col).alias("registered_years_as_of"),
    )


def approx_age_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of age at registration."""
    facts = tables.warehouse_registrations(spark, base)
    q = facts.agg(F.percentile_approx("age_at_registration", AGE_QUANTILES, QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in AGE_QUANTILES]).alias("q"), F.col("v").alias("value"))
    return q.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("int").alias("value")
    ).where(F.col("value").isNotNull())


def generate_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Calendar rows for every day a registration fact refers to."""
    return calendar.calendar_for_keys(tables.warehouse_registrations(spark, base))


def landing_storage_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Per batch date: landed files, total bytes and the span of modification times."""
    files = tables.landing_files(spark, base)
    return files.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"),
    )


# The reports above stated as DuckDB SQL; the tests compare the two.
USERNAME_COLLISIONS_SQL = """
SELECT username, count(DISTINCT user_uuid) AS users FROM warehouse_users
WHERE username IS NOT NULL GROUP BY username HAVING count(DISTINCT user_uuid) >= 2
"""

EMAIL_DOMAIN_SUMMARY_SQL = """
WITH d AS (SELECT user_uuid, lower(email) AS e,
                  CASE WHEN strpos(email, '@') > 0 AND split_part(email, '@', -1) <> ''
                       THEN lower(split_part(email, '@', -1)) END AS domain
           FROM warehouse_users)
SELECT domain, count(DISTINCT user_uuid) AS users, count(DISTINCT e) AS emails FROM d
WHERE domain IS NOT NULL GROUP BY domain
"""

USERS_BY_NATIONALITY_GENDER_SQL = """
SELECT nationality, gender, count(DISTINCT user_uuid) AS users FROM warehouse_users GROUP BY nationality, gender
"""

REGISTRATION_STAR_VIEW_SQL = """
SELECT f.registration_id, f.user_uuid, u.username, l.country, l.city,
       CAST(to_timestamp(f.reg_date_key) AS DATE) AS registration_date, f.age_at_registration
FROM warehouse_registrations f
JOIN warehouse_users u ON u.user_uuid = f.user_uuid
JOIN warehouse_locations l ON l.location_key = f.location_key
"""

REGISTRATIONS_BY_COUNTRY_YEAR_SQL = """
SELECT l.country, CAST(year(CAST(to_timestamp(f.reg_date_key) AS DATE)) AS INT) AS registration_year,
       count(*) AS registrations, avg(f.age_at_registration) AS avg_age_at_registration
FROM warehouse_registrations f JOIN warehouse_locations l ON l.location_key = f.location_key
GROUP BY 1, 2
"""

AGE_AT_REGISTRATION_DISTRIBUTION_SQL = """
SELECT age_at_registration, count(*) AS registrations,
       count(*) / (SELECT count(*) FROM warehouse_registrations) AS share
FROM warehouse_registrations GROUP BY age_at_registration
"""

WEEKEND_REGISTRATION_SHARE_SQL = """
WITH d AS (SELECT CAST(to_timestamp(reg_date_key) AS DATE) AS day FROM warehouse_registrations
           WHERE reg_date_key IS NOT NULL)
SELECT CAST(year(day) AS INT) AS registration_year, count(*) AS registrations,
       count(*) FILTER (WHERE isodow(day) IN (6, 7)) AS weekend_registrations,
       count(*) FILTER (WHERE isodow(day) IN (6, 7)) / count(*) AS weekend_share
FROM d GROUP BY 1
"""

CURRENT_AGE_AS_OF_SQL = """
SELECT registration_id,
       CAST(date_sub('year', CAST(to_timestamp(dob_date_key) AS DATE), DATE '2026-07-01') AS INT) AS current_age_as_of,
       CAST(date_sub('year', CAST(to_timestamp(reg_date_key) AS DATE), DATE '2026-07-01') AS INT) AS registered_years_as_of
FROM warehouse_registrations
"""

GENERATE_CALENDAR_SQL = """
WITH k AS (SELECT dob_date_key AS k FROM warehouse_registrations UNION SELECT reg_date_key FROM warehouse_registrations),
d AS (SELECT DISTINCT CAST(to_timestamp(k) AS DATE) AS d FROM k WHERE k IS NOT NULL)
SELECT CAST(epoch(d) AS INT) AS date_key, d AS full_date, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       CAST(day(d) AS INT) AS day, CAST(quarter(d) AS INT) AS quarter, rpad(dayname(d), 9, ' ') AS day_of_week,
       isodow(d) IN (6, 7) AS is_weekend
FROM d
"""

LANDING_STORAGE_BY_DATE_SQL = """
SELECT batch_date, count(*) AS files, sum(size_bytes) AS total_bytes,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM landing_files GROUP BY batch_date
"""
