"""Stored API responses landed continuously as flat user rows.

Whether a batch date is accepted depends on the latest request of every url
of that date, which may arrive in a later micro-batch and may refuse a date
accepted before. The state is therefore the latest request per (batch date,
url), kept per batch date in versions named by epoch. Micro-batch N merges
its requests with the latest state version before N of each date it
touches, keeps the latest request per url, and writes that as version N (a
replay rereads the same versions and overwrites its own). The touched
dates are then re-derived from their state: landing partitions replaced,
verdicts updated. Readers see the landing rows of dates whose current
verdict is accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.ingest import extract_rows, request_outcomes
from starmart.schema import STAGING_COLUMNS
from starmart.session import fresh_dir
from starmart.sources import landing, responses
from starmart.streaming.source import latest_versions, run_available, table_stream


def maintain_landing(stream: DataFrame, root: str, checkpoint: str) -> None:
    state_path, index_path = f"{root}/requests", f"{root}/requests_index"
    land_path, verdict_path = f"{root}/landing", f"{root}/verdicts"

    def per_batch(rows: DataFrame, epoch: int) -> None:
        spark = rows.sparkSession
        touched = [r.batch_date for r in rows.select("batch_date").distinct().collect()]
        if not touched:
            return
        frames = [rows]
        latest = latest_versions(spark, index_path, epoch, touched)
        if latest:
            paths = [f"{state_path}/epoch={e}/batch_date={d}" for d, e in latest.items()]
            frames.append(spark.read.option("basePath", state_path).parquet(*paths).drop("epoch").select(*rows.columns))
        merged = frames[0]
        for f in frames[1:]:
            merged = merged.unionByName(f)
        counted = responses.counted_requests(merged)
        counted.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch", "batch_date").parquet(state_path)
        spark.createDataFrame([(d, epoch) for d in touched], "batch_date date, epoch int").write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(index_path)
        current = spark.read.option("basePath", state_path).parquet(f"{state_path}/epoch={epoch}").drop("epoch")
        landing.land(extract_rows(current), land_path)
        verdicts = request_outcomes(current).groupBy("batch_date").agg(F.max("refused").alias("refused"))
        verdicts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(verdict_path)

    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows of the dates whose current verdict is accepted."""
    accepted = spark.read.schema("refused boolean, batch_date date").parquet(f"{root}/verdicts").where(~F.col("refused")).select("batch_date")
    rows = landing.read_landing(spark, f"{root}/landing", STAGING_COLUMNS)
    return rows.join(F.broadcast(accepted), "batch_date", "left_semi")


def stream_responses_to_landing(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Landed rows after streaming every stored response; restartable from its checkpoint."""
    root = root or fresh_dir(spark, "stream_landing")
    maintain_landing(table_stream(spark, base, "api_responses"), root, f"{root}/_checkpoint")
    return landed_rows(spark, root).select(*STAGING_COLUMNS)
