"""A star-schema warehouse of plain Parquet tables, each partitioned by load date.

A load writes its rows of every table as the partition of its date. Running it
again replaces that partition, and it is computed from the other partitions
only, so a run that stopped anywhere is simply repeated. Insert-only tables hold
new rows in each partition. The user dimension holds the users that a load adds
or overwrites, and readers take each user from the newest load.

The tables that existed before the first load are read where they are and never
changed. One writer runs at a time, as with a daily scheduler.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import merge
from starmart.schema import WAREHOUSE_TABLES, columns, ddl
from starmart.session import child_names, state_root

#: Tables whose rows a later load replaces, with the key that names them.
REPLACED = {"dim_users": "user_uuid"}


class Warehouse:
    """Tables of one warehouse under folder ``root``, on top of ``existing`` tables."""

    def __init__(self, spark: SparkSession, root: str, existing: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.existing = existing or {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def loads(self, name: str) -> list[dt.date]:
        """The dates of the loads that have written table ``name``."""
        found = (child.split("=", 1) for child in child_names(self.spark, self.path(name)) if child.startswith("load_date="))
        return sorted(dt.date.fromisoformat(value) for _, value in found)

    def read(self, name: str, without: list[dt.date] | None = None) -> DataFrame:
        """Current rows of a table, or what they would be without the loads of some dates."""
        fields = WAREHOUSE_TABLES[name]
        before = self.existing.get(name)
        before = self.spark.createDataFrame([], ddl(fields)) if before is None else before.select(*[F.col(c).cast(t).alias(c) for c, t in fields])
        if not self.loads(name):
            return before
        loaded = self._loaded(name)
        if without:
            loaded = loaded.where(~F.col("load_date").isin(without))
        if name in REPLACED:
            key = REPLACED[name]
            newest = merge.sized(loaded.select(key, "load_date")).groupBy(key).agg(F.max("load_date").alias("load_date"))
            loaded = loaded.join(newest, [key, "load_date"], "left_semi")
            before = before.join(newest, key, "left_anti")
        return before.select(*columns(fields)).unionByName(loaded.select(*columns(fields)))

    def write(self, name: str, rows: DataFrame, load_date: dt.date) -> None:
        """Write one load's rows of a table: for the user dimension all rows of changed users, else the new rows."""
        self._typed(name, rows).write.mode("overwrite").parquet(f"{self.path(name)}/load_date={load_date.isoformat()}")

    def write_loads(self, name: str, rows: DataFrame) -> None:
        """Write the rows of several loads at once; column ``load_date`` says which one each row belongs to."""
        typed = self._typed(name, rows, "load_date").hint("rebalance", "load_date")
        typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(self.path(name))

    def correct(self, name: str, key: str, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all loaded rows of some keys by ``rows``, which have a ``load_date`` each.

        Only the partitions in which a row differs are written again.
        """
        state_root(self.spark)
        rows = self._typed(name, rows, "load_date").checkpoint()
        loaded = self._loaded(name)
        theirs = loaded.join(keys, key, "left_semi").select(*rows.columns)  # rows are compared by position
        differing = theirs.subtract(rows).unionByName(rows.subtract(theirs)).select(key, "load_date").checkpoint()
        touched = [r.load_date for r in differing.select("load_date").distinct().collect()]  # one per load
        changed, concerned = differing.select(key).distinct(), F.col("load_date").isin(touched)
        result = loaded.where(concerned).join(changed, key, "left_anti").unionByName(rows.where(concerned).join(changed, key, "left_semi"))
        left = {r.load_date for r in result.select("load_date").distinct().collect()}
        self.write_loads(name, result)
        for load_date in set(touched) - left:
            self.write(name, rows.limit(0), load_date)

    def _loaded(self, name: str) -> DataFrame:
        return self.spark.read.schema(ddl(WAREHOUSE_TABLES[name]) + ", load_date date").parquet(self.path(name))

    def _typed(self, name: str, rows: DataFrame, *more: str) -> DataFrame:
        return rows.select(*[F.col(c).cast(t).alias(c) for c, t in WAREHOUSE_TABLES[name]], *more)

    # ------------------------------------------------------------ staging

    def replace_staging(self, batch: DataFrame) -> DataFrame:
        """Overwrite the staging table with one batch and return it as read back."""
        self._typed("staging_users", batch).write.mode("overwrite").parquet(self.path("staging_users"))
        return self.staging()

    def replace_staging_jdbc(self, batch: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
        """Replace a staging table in a relational database with one batch.

        The table is truncated and reloaded in inserts of 1,000 rows, each
        task writing its own partition over its own connection.
        """
        writer = self._typed("staging_users", batch).write.mode("overwrite").option("truncate", "true").option("batchsize", 1000)
        writer.jdbc(url, table, properties=properties or {})

    def staging(self) -> DataFrame:
        return self.spark.read.schema(ddl(WAREHOUSE_TABLES["staging_users"])).parquet(self.path("staging_users"))
