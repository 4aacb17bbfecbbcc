"""Helpers shared by the corpus operators: persisted steps and row filters."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import fresh_dir


def persisted(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as a table read from there.

    Later steps then read files that every executor can reach: nothing is
    computed twice and a lost executor costs no more than its running tasks.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` inside the folder ``base``."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other letter keeps its case."""
    # For ASCII text this is what lower() does, and much faster than translate().
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def row_key(df: DataFrame) -> Column:
    """A 64-bit hash over every hashable column: rows that are equal in all columns share it."""
    hashable = [f.name for f in df.schema if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    return F.xxhash64(*[df[f"`{name}`"] for name in hashable])


def keep_rows(docs: DataFrame, kept: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose ``(id_key, row_hash)`` is in ``kept``, with the columns of ``docs``.

    ``kept`` comes from ``keyed(docs)``. ``once`` returns a single row where
    ``docs`` repeats a row exactly. Only the narrow keys meet the texts, in one
    shuffle over near-unique keys, so no hot source or group gathers in a task.
    """
    marked = docs.select("*", *_keys(docs))
    names = ["__id_key", "__row_hash"]
    out = marked.join(kept.select(F.col("id_key").alias(names[0]), F.col("row_hash").alias(names[1])), names, "left_semi")
    if once:
        out = out.dropDuplicates(names)
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])


def keyed(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of ``docs`` after the two key columns that ``keep_rows`` matches."""
    id_key, hashed = _keys(docs)
    return docs.select(id_key.alias("id_key"), hashed.alias("row_hash"), *columns)


def _keys(docs: DataFrame) -> tuple[Column, Column]:
    # A missing id becomes text of its own, so that such rows still match themselves.
    return F.coalesce(docs["doc_id"].cast("string"), F.lit("none")).alias("__id_key"), row_key(docs).alias("__row_hash")
