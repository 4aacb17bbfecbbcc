"""Dense, deterministic surrogate keys assigned without a single-partition window.

A global ``row_number()`` with no partitioning pulls every row into one task.
Instead the new rows are materialised once, range-partitioned on the key
order and sorted within partitions, the layout is pinned with a reliable
checkpoint (so the two passes below see identical partitions), each
partition is counted, and each row's key is the start value plus the rows
of all earlier partitions plus its place in its own partition. Only one
count per partition reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import state_root


def _in_ranges(rows: DataFrame, order: list[str | Column], partitions: int | None = None) -> DataFrame:
    """``rows`` sorted into range partitions that stay as they are, each row with its partition as ``_pid``."""
    state_root(rows.sparkSession)
    # Materialise the new rows once: the range partitioner samples its input
    # in a separate pass, which would otherwise recompute the whole plan
    # that produced them.
    materialised = rows.checkpoint(eager=True)
    ordered = materialised.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
    return ordered.checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())


def assign_keys(
    rows: DataFrame,
    order: list[str | Column],
    key_col: str,
    start_after: Column | int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number ``rows`` 1, 2, ... in ``order`` and add ``start_after`` as ``key_col`` (BIGINT).

    ``order`` must be a total order over the rows for the keys to be
    deterministic. Without ``partitions``, adaptive execution sizes them to the data. ``start_after`` may be a literal or a one-row aggregate
    column such as the current largest key.
    """
    numbered = _in_ranges(rows, order, partitions).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is a window over that tiny frame.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    base = F.lit(start_after) if isinstance(start_after, int) else start_after
    keyed = numbered.join(F.broadcast(offsets), "_pid").withColumn(
        key_col, (base + F.col("_before") + F.col("_local") + F.lit(1)).cast("bigint")
    )
    return keyed.drop("_pid", "_local", "_before")


def max_key(df: DataFrame, col: str) -> int:
    """The largest key of a table, 0 when it is empty (one aggregate row)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def with_previous(rows: DataFrame, order: list[str], group: str, carry: list[str]) -> DataFrame:
    """Each row with the ``carry`` columns of the row before it in ``order`` within its ``group``.

    A lag over a window partitioned by ``group`` sorts a whole group in one
    task, which a group holding a third of all rows cannot afford. Here the
    window runs over range partitions, which split a large group, and the
    first row of each takes over from the last row before it: one boundary
    row per partition, small enough to broadcast. ``order`` must start with
    ``group`` and be a total order over the rows. Rows without a predecessor
    in their group are dropped.
    """
    ranged = _in_ranges(rows, order)
    own = F.struct(F.col(group).alias("_group"), *[F.col(c).alias(f"prev_{c}") for c in carry])
    last = ranged.groupBy("_pid").agg(F.max_by(own, F.struct(*order)).alias("_last"))
    boundary = last.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_boundary"))
    within = F.lag(own).over(Window.partitionBy("_pid").orderBy(*order))
    paired = ranged.withColumn("_before", within).join(F.broadcast(boundary), "_pid")
    previous = paired.withColumn("_before", F.coalesce("_before", "_boundary")).where(F.col("_before._group") == F.col(group))
    return previous.select(*rows.columns, *[f"_before.prev_{c}" for c in carry])
