"""The five-check staging report per batch date, kept current from a stream of landed rows.

Rows of any batch may arrive in any micro-batch, late ones included. The
state is the counts per (batch date, uuid), kept per batch date in versions
named by epoch. Micro-batch N reduces its rows to partial counts, merges
them with the latest state version before N of each batch date it touches,
and writes the merged state of those dates as version N; a small index
table records which dates each version holds. A replayed micro-batch reads
the same earlier versions and overwrites its own, so nothing is counted
twice, and each micro-batch reads one state version per touched date, not
the whole history. The report rows of the touched dates are recomputed from
their merged state and replace only those dates in the report table. No
row is ever dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.session import fresh_dir
from starmart.streaming.source import latest_versions, run_available, table_stream


def partial_counts(rows: DataFrame) -> DataFrame:
    """Per (batch_date, uuid): rows and rows breaking each row-level check."""
    flags = quality.row_flags(rows)
    return rows.groupBy("batch_date", "uuid").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(p).alias(name) for name, p in flags.items()]
    )


def report_from_state(state: DataFrame) -> DataFrame:
    """The five-check report per batch date from per-(batch_date, uuid) counts."""
    counts = state.groupBy("batch_date").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("n") > 1).alias("dq_no_duplicate_uuid"),
        *[F.sum(c).alias(c) for c in CHECK_COUNTS],
    ).withColumn("dq_staging_not_empty", (F.col("rows") == 0).cast("bigint"))
    return quality.to_long(counts)


CHECK_COUNTS = ("dq_no_null_uuid", "dq_required_fields_present", "dq_valid_dates")


def _merge(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("batch_date", "uuid").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in CHECK_COUNTS]
    )


def maintain_report(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Run the stream to the end of the available rows, keeping ``root``/report current."""
    state_path, index_path, report_path = f"{root}/state", f"{root}/state_index", f"{root}/report"

    def per_batch(rows: DataFrame, epoch: int) -> None:
        spark = rows.sparkSession
        partial = partial_counts(rows)
        touched = [r.batch_date for r in partial.select("batch_date").distinct().collect()]
        if not touched:
            return
        frames = [partial]
        latest = latest_versions(spark, index_path, epoch, touched)
        if latest:
            paths = [f"{state_path}/epoch={e}/batch_date={d}" for d, e in latest.items()]
            frames.append(spark.read.option("basePath", state_path).parquet(*paths).drop("epoch"))
        merged = _merge(frames)
        merged.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch", "batch_date").parquet(state_path)
        spark.createDataFrame([(d, epoch) for d in touched], "batch_date date, epoch int").write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(index_path)
        current = spark.read.option("basePath", state_path).parquet(f"{state_path}/epoch={epoch}").drop("epoch")
        report_from_state(current).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_date"
        ).parquet(report_path)

    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)


def stream_quality_report(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The staging check report after streaming every landed row; restartable from its checkpoint."""
    root = root or fresh_dir(spark, "stream_quality")
    maintain_report(table_stream(spark, base, "landed_users"), root, f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/report").select("batch_date", "check_name", "violations", "passed")
