"""The landing area: flat user rows as Parquet partitioned by batch date.

A rerun of a date replaces that date's partition only (dynamic partition
overwrite), so reruns are safe and other dates are never touched. Reading one
date prunes to its partition.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import LANDED_COLUMNS, RECORD_FIELDS, STAGING_COLUMNS
from starmart.session import state_root

log = logging.getLogger(__name__)

LANDING_DDL = "extracted_at timestamp, " + ", ".join(f"{name} {t}" for name, t in RECORD_FIELDS)


class EmptyBatchError(ValueError):
    """A batch date with no landed rows: the load refuses it."""


def land(df: DataFrame, path: str) -> None:
    """Write rows into the landing area, replacing only the dates present in ``df``.

    Rows are first rebalanced on batch_date: each task then holds one date,
    so a date lands as a few large files instead of one small file per task.
    Adaptive execution splits a date that holds a third of all rows over
    many tasks and merges small ones, at run time and without the sampling
    pass a range partitioning would add over the upstream plan.
    """
    (
        df.hint("rebalance", "batch_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .parquet(path)
    )


def read_landing(spark: SparkSession, path: str, columns: list[str] = LANDED_COLUMNS) -> DataFrame:
    """The whole landing area with the batch date back in its declared position.

    An area to which nothing has been accepted yet has no rows.
    """
    return spark.read.schema(LANDING_DDL + ", batch_date date").parquet(path).select(*columns)


def read_batch(landed: DataFrame, batch_date: dt.date) -> DataFrame:
    """Staging rows of one batch: the batch date and the 24 record columns (no extraction time)."""
    return landed.where(F.col("batch_date") == F.lit(batch_date)).select(*STAGING_COLUMNS)


def require_rows(batch: DataFrame, batch_date: dt.date) -> None:
    """Refuse a missing or empty batch before anything is written."""
    if batch.isEmpty():
        raise EmptyBatchError(f"no landed rows for batch {batch_date}")


def expiry_report(files: DataFrame, as_of: dt.datetime, days_to_keep: int = 3) -> DataFrame:
    """Per batch: files, latest modification and whether it is past retention.

    The cutoff is ``as_of`` minus ``days_to_keep`` days of 86,400 seconds; a
    batch last modified exactly at the cutoff is kept. The date in the file
    path plays no part.
    """
    cutoff = F.lit(as_of.isoformat(sep=" ")).cast("timestamp") - F.make_interval(days=F.lit(days_to_keep))
    return (
        files.groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("files"), F.max("modified_at").alias("last_modified_at"))
        .withColumn("expired", F.col("last_modified_at") < cutoff)
    )


def drop_batches(spark: SparkSession, table: str, dates: list[dt.date]) -> list[tuple[dt.date, str]]:
    """Drop the partitions of ``dates`` from a partitioned landing table in the catalog.

    Dates go in groups of 100 per statement; if a group fails, its dates
    are retried one by one. A failed drop is logged and returned, not
    raised, so that retention never fails the run it follows.
    """
    failures = []

    def drop(group: list[dt.date]) -> None:
        specs = ", ".join(f"PARTITION (batch_date = DATE'{d.isoformat()}')" for d in group)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")

    for i in range(0, len(dates), 100):
        group = dates[i : i + 100]
        try:
            drop(group)
            continue
        except Exception as exc:
            log.warning("dropping %d batches from %s failed, retrying one by one: %s", len(group), table, exc)
        for d in group:
            try:
                drop([d])
            except Exception as exc:
                log.warning("could not drop batch %s from %s: %s", d, table, exc)
                failures.append((d, str(exc)))
    return failures


def create_table(spark: SparkSession) -> str:
    """A new landing table in the catalog, partitioned by batch date.

    It owns its files, so dropping a batch deletes them. They lie in the shared folder of the session.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS starmart LOCATION '{state_root(spark)}/starmart/tables'")
    table = f"starmart.landing_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {table} ({LANDING_DDL}, batch_date date) USING parquet PARTITIONED BY (batch_date)")
    return table


def fill_table(table: str, rows: DataFrame) -> None:
    """Write rows into a landing table, replacing only the dates present in ``rows``.

    Where the rows lack an extraction time, it is stored as NULL.
    """
    if "extracted_at" not in rows.columns:
        rows = rows.withColumn("extracted_at", F.lit(None).cast("timestamp"))
    rows.select("extracted_at", *[name for name, _ in RECORD_FIELDS], "batch_date").hint("rebalance", "batch_date").write.insertInto(table, overwrite=True)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a landing table, with the batch date in its declared position."""
    return spark.table(table).select(*LANDED_COLUMNS)


def stored_files(spark: SparkSession, table: str) -> DataFrame:
    """``batch_date`` and ``modified_at`` of every file of a landing table that holds rows."""
    files = spark.table(table).select("batch_date", "_metadata.file_path", "_metadata.file_modification_time")
    return files.groupBy("batch_date", "file_path").agg(F.max("file_modification_time").alias("modified_at"))


def expire_batches(spark: SparkSession, table: str | None, files: DataFrame, as_of: dt.datetime, days_to_keep: int = 3) -> list[dt.date]:
    """Delete the batches whose files are too old, and return their dates. A failed deletion is logged, not raised."""
    report = expiry_report(files, as_of, days_to_keep)
    expired = [r.batch_date for r in report.where("expired").select("batch_date").sort("batch_date").collect()]
    if table:
        drop_batches(spark, table, expired)
    return expired


def erase_users(spark: SparkSession, table: str, requested: DataFrame) -> DataFrame:
    """Delete the rows of requested users from a landing table; rows ``rows_removed`` and ``rows_left`` per batch.

    ``requested`` has distinct lower-case uuids in column ``requested``. Dates
    that hold none of them are found first and their files stay as they are.
    """
    rows = spark.table(table)
    named = F.lower(rows["uuid"]) == requested["requested"]
    touched = rows.join(requested, named, "left_semi").groupBy("batch_date").agg(F.count("*").alias("rows_removed"))
    removed = {r.batch_date: r.rows_removed for r in touched.collect()}  # one row per day
    stored = {r.batch_date: r["count"] for r in rows.groupBy("batch_date").count().collect()}
    emptied = [d for d, n in removed.items() if n == stored[d]]
    rewritten = [d for d in removed if d not in emptied]
    if rewritten:
        kept = rows.where(F.col("batch_date").isin(rewritten)).join(requested, named, "left_anti")
        fill_table(table, kept)
    drop_batches(spark, table, emptied)
    counts = [(d, removed.get(d, 0), n - removed.get(d, 0)) for d, n in stored.items()]
    return spark.createDataFrame(counts, "batch_date date, rows_removed bigint, rows_left bigint")
