"""Landed rows per extraction-time window, counted from a stream with a watermark.

The watermark trails the latest extraction time seen by ``LATENESS``; a row
older than that when it arrives no longer changes its window, which bounds
the state kept per window. Counts are emitted in update mode and each
micro-batch's updates are written under its epoch, so the table is the
latest count per window and replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import fresh_dir
from starmart.streaming.source import run_available, table_stream

WINDOW = "1 hour"
LATENESS = "2 days"


def windowed_counts(stream: DataFrame, window: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    return (
        stream.withWatermark("extracted_at", lateness)
        .groupBy(F.window("extracted_at", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows")
    )


def stream_windowed_record_counts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Latest landed-row count of every extraction-time window after streaming all rows."""
    root = root or fresh_dir(spark, "stream_counts")
    updates = f"{root}/updates"

    def per_batch(rows: DataFrame, epoch: int) -> None:
        rows.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch").parquet(updates)

    counts = windowed_counts(table_stream(spark, base, "landed_users"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(per_batch), f"{root}/_checkpoint")
    latest = spark.read.parquet(updates)
    pick = F.max(F.struct("epoch", "rows")).alias("m")
    return latest.groupBy("window_start", "window_end").agg(pick).select(
        "window_start", "window_end", F.col("m.rows").alias("rows")
    )



# The windowed counts stated as DuckDB SQL, for a table streamed in one
# micro-batch (no row arrives behind the watermark).
STREAM_WINDOWED_RECORD_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, extracted_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, extracted_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows
FROM landed_users GROUP BY 1, 2
"""
