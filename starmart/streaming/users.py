"""The user dimension kept current from a stream of landed rows; the newest record wins.

Rows may arrive in any order. Per uuid the job keeps two values in Spark's
streaming state store: the latest record (by batch date, then extraction
time) and the earliest (whose username a new user keeps). Both are a max
or min over a struct, so a late row never overwrites a newer one. The
aggregation runs in update mode: each micro-batch emits only the users it
changed, written under its epoch (a replay overwrites its own epoch), and
the state lives in a RocksDB store checkpointed with the query, so neither
the state nor the output is rewritten whole per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import is_blank
from starmart.schema import DIM_USERS, USER_UPDATE_COLUMNS, columns
from starmart.session import fresh_dir
from starmart.sources import tables
from starmart.streaming.source import run_available, table_stream

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def reduce_rows(rows: DataFrame) -> DataFrame:
    """Per uuid: the latest and the earliest record among ``rows`` (blank uuids ignored)."""
    return rows.where(~is_blank("uuid")).groupBy("uuid").agg(
        F.max(F.struct("batch_date", "extracted_at", *USER_UPDATE_COLUMNS)).alias("latest"),
        F.min(F.struct("batch_date", "extracted_at", "username")).alias("earliest"),
    )


def maintain_state(stream: DataFrame, updates: str, checkpoint: str) -> None:
    """Run the stream to the end of the available rows, writing changed users per epoch."""
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def per_batch(changed: DataFrame, epoch: int) -> None:
        changed.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch").parquet(updates)

    run_available(reduce_rows(stream).writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)


def current_state(spark: SparkSession, updates: str) -> DataFrame:
    """Each user's values as of the last epoch that changed them."""
    last = F.max(F.struct("epoch", "latest", "earliest")).alias("m")
    return spark.read.parquet(updates).groupBy("uuid").agg(last).select(
        "uuid", F.col("m.latest").alias("latest"), F.col("m.earliest").alias("earliest")
    )


def apply_state(users: DataFrame, state: DataFrame) -> DataFrame:
    """The user dimension: untouched stored users as they are, one row per streamed user."""
    stored_name = users.groupBy(F.col("user_uuid").alias("uuid")).agg(
        F.max("username").alias("stored_username"), F.lit(True).alias("_stored")
    )
    streamed = state.join(stored_name, "uuid", "left").fillna(False, subset=["_stored"]).select(
        F.col("uuid").alias("user_uuid"),
        F.when(F.col("_stored"), F.col("stored_username")).otherwise(F.col("earliest.username")).alias("username"),
        *[F.col(f"latest.{c}").alias(c) for c in USER_UPDATE_COLUMNS],
        F.date_add("latest.batch_date", 1).cast("timestamp_ntz").alias("updated_at"),
    )
    kept = users.join(state.select(F.col("uuid").alias("user_uuid")), "user_uuid", "left_anti")
    return kept.select(*columns(DIM_USERS)).unionByName(streamed.select(*columns(DIM_USERS)))


def stream_dim_users_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The user dimension after streaming every landed row into it; restartable from its checkpoint."""
    root = root or fresh_dir(spark, "stream_users")
    maintain_state(table_stream(spark, base, "landed_users"), f"{root}/updates", f"{root}/_checkpoint")
    return apply_state(tables.warehouse_users(spark, base), current_state(spark, f"{root}/updates"))
