"""Readers for the input tables: one Parquet table per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import apply_settings, table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` (``<base>/<name>.parquet``).

    Catalyst prunes the columns and pushes the filters of whatever is built
    on top down to the Parquet scan.
    """
    apply_settings(spark)
    return spark.read.parquet(table_path(base, name))


def landed_users(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_users")


def api_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_responses")


def landing_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landing_files")


def warehouse_users(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "warehouse_users")


def warehouse_locations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "warehouse_locations")


def warehouse_registrations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "warehouse_registrations")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "quality_rules")


def erasure_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "erasure_requests")
