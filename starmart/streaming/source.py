"""Streaming reads of the input tables and the run helper shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.session import apply_settings, path_exists, table_path


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """The files of table ``name`` as a stream, whether it is one file or a folder of part files.

    New part files are picked up as they land in the folder. The schema is
    that of the table as it stands, never inferred per batch.
    """
    apply_settings(spark)
    path = table_path(base, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Written as a pattern: a plain path would have to be a folder.
    return reader.parquet(path.replace(f"{name}.", f"{name}[.]"))


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept at ``checkpoint``.

    Rerunning with the same checkpoint resumes after the last committed
    micro-batch, so nothing is lost or processed twice.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def latest_versions(spark: SparkSession, index_path: str, epoch: int, touched: list) -> dict:
    """Per touched batch date, the last epoch before ``epoch`` that holds its state.

    The index is missing only before the first micro-batch has ended. An index
    that is there but cannot be read raises: going on without the earlier state
    would lose it.
    """
    if not path_exists(spark, index_path):
        return {}
    index = spark.read.schema("batch_date date, epoch int").parquet(index_path)
    rows = index.where((index["epoch"] < epoch) & index["batch_date"].isin(touched)).groupBy("batch_date").max("epoch").collect()
    return {r[0]: r[1] for r in rows}
