"""Staging-quality reports over the whole landing history.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import quality
from starmart.session import fresh_dir
from starmart.sources.tables import landed_users


def staging_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Per batch date, violations of each of the five staging checks and whether it passed."""
    return quality.check_report(landed_users(spark, base))


def dq_duplicate_uuids(spark: SparkSession, base: str) -> DataFrame:
    """uuids held by two or more rows of one batch, with row and distinct-row counts."""
    return quality.duplicate_groups(landed_users(spark, base)).select(
        "batch_date", "uuid", "rows", "versions"
    )


def dq_violation_rows(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine every landed row that breaks a row-level check, once per check.

    The rows are written as a Parquet quarantine table (a fresh folder under
    the state root unless ``quarantine`` is given) and read back from it.
    """
    rows = quality.violation_rows(landed_users(spark, base))
    target = quarantine or fresh_dir(spark, "quarantine")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# The reports above stated as DuckDB SQL; the tests compare the two.
STAGING_QUALITY_GATE_SQL = """
WITH per_key AS (
  SELECT batch_date, uuid, count(*) AS n,
         count(*) FILTER (WHERE uuid IS NULL OR trim(uuid, ' ') = '') AS blank_uuid,
         count(*) FILTER (WHERE first_name IS NULL OR trim(first_name, ' ') = ''
                             OR last_name IS NULL OR trim(last_name, ' ') = ''
                             OR email IS NULL OR trim(email, ' ') = '') AS missing_fields,
         count(*) FILTER (WHERE dob_date IS NULL OR registered_date IS NULL
                             OR NOT regexp_full_match(dob_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             OR NOT regexp_full_match(registered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS bad_dates
  FROM landed_users GROUP BY batch_date, uuid),
per_batch AS (
  SELECT batch_date, sum(n) AS rows, sum(blank_uuid) AS a, count(*) FILTER (WHERE n > 1) AS b,
         sum(missing_fields) AS c, sum(bad_dates) AS d
  FROM per_key GROUP BY batch_date),
long AS (
  SELECT batch_date, 'dq_staging_not_empty' AS check_name, CAST(CASE WHEN rows = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM per_batch
  UNION ALL SELECT batch_date, 'dq_no_null_uuid', CAST(a AS BIGINT) FROM per_batch
  UNION ALL SELECT batch_date, 'dq_no_duplicate_uuid', CAST(b AS BIGINT) FROM per_batch
  UNION ALL SELECT batch_date, 'dq_required_fields_present', CAST(c AS BIGINT) FROM per_batch
  UNION ALL SELECT batch_date, 'dq_valid_dates', CAST(d AS BIGINT) FROM per_batch)
SELECT batch_date, check_name, violations, violations = 0 AS passed FROM long
"""

DQ_DUPLICATE_UUIDS_SQL = """
SELECT batch_date, uuid, count(*) AS rows, count(DISTINCT landed_users) AS versions
FROM landed_users GROUP BY batch_date, uuid HAVING count(*) > 1
"""

DQ_VIOLATION_ROWS_SQL = """
WITH dup AS (SELECT batch_date, uuid FROM landed_users GROUP BY batch_date, uuid HAVING count(*) > 1),
flagged AS (
  SELECT l.batch_date, l.extracted_at, l.uuid, l.email,
    (l.uuid IS NULL OR trim(l.uuid, ' ') = '') AS f1,
    EXISTS (SELECT 1 FROM dup d WHERE d.batch_date = l.batch_date AND d.uuid IS NOT DISTINCT FROM l.uuid) AS f2,
    (l.first_name IS NULL OR trim(l.first_name, ' ') = '' OR l.last_name IS NULL OR trim(l.last_name, ' ') = ''
       OR l.email IS NULL OR trim(l.email, ' ') = '') AS f3,
    (l.dob_date IS NULL OR l.registered_date IS NULL
       OR NOT regexp_full_match(l.dob_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       OR NOT regexp_full_match(l.registered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS f4
  FROM landed_users l)
SELECT batch_date, extracted_at, uuid, email, 'dq_no_null_uuid' AS check_name FROM flagged WHERE f1
UNION ALL SELECT batch_date, extracted_at, uuid, email, 'dq_no_duplicate_uuid' FROM flagged WHERE f2
UNION ALL SELECT batch_date, extracted_at, uuid, email, 'dq_required_fields_present' FROM flagged WHERE f3
UNION ALL SELECT batch_date, extracted_at, uuid, email, 'dq_valid_dates' FROM flagged WHERE f4
"""
