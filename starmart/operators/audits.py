"""Constraint audits.

Parquet tables accept declared keys, NOT NULL and length limits without
enforcing them, so the loads audit data instead: incoming staged rows before
any write, and the warehouse tables as they stand. Every audit is one
aggregate (or an anti-join for foreign keys); only small count rows reach
the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import is_invalid_day
from starmart.functions.numbers import coordinate_failure
from starmart.functions.text import is_blank, over_length
from starmart.schema import STAGED_LENGTHS, TEXT_RECORD_COLUMNS, RECORD_FIELDS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(df: DataFrame, keep: list[str], entries: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn per-entry value lists into rows: one row per entry per input row."""
    structs = [
        F.struct(*[v.alias(n) for v, n in zip(values, names)]) for _, values in entries
    ]
    out = df.select(*keep, F.explode(F.array(*structs)).alias("_e"))
    return out.select(*keep, *[F.col(f"_e.{n}").alias(n) for n in names])


# ---------------------------------------------------------------- incoming rows


def incoming_length_counts(staged: DataFrame, limits: dict[str, int] = STAGED_LENGTHS) -> DataFrame:
    """(batch_date, column_name, max_length, over_length_rows) for columns with any over-long value."""
    wide = staged.groupBy("batch_date").agg(
        *[F.count_if(over_length(c, n)).alias(c) for c, n in limits.items()]
    )
    entries = [(c, [F.lit(c), F.lit(n), F.col(c).cast("bigint")]) for c, n in limits.items()]
    long = _stack(wide, ["batch_date"], entries, ["column_name", "max_length", "over_length_rows"])
    return long.where(F.col("over_length_rows") > 0)


def username_failures(staged: DataFrame) -> DataFrame:
    """Rows the user load rejects for their username: NULL or over 150 characters."""
    reason = (
        F.when(F.col("username").isNull(), F.lit("null_username"))
        .when(over_length("username", STAGED_LENGTHS["username"]), F.lit("too_long"))
    )
    return (
        staged.select("batch_date", "uuid", F.char_length("username").alias("username_length"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def coordinate_failures(staged: DataFrame) -> DataFrame:
    """One row per (row, coordinate column) whose text cannot become DECIMAL(9,6)."""
    entries = [
        (c, [F.lit(c), F.col(c), coordinate_failure(c)]) for c in ("latitude", "longitude")
    ]
    long = _stack(staged, ["batch_date", "uuid"], entries, ["column_name", "value", "reason"])
    return long.where(F.col("reason").isNotNull())


def load_rule_broken(limits: dict[str, int] = STAGED_LENGTHS) -> Column:
    """A staged row the loads would reject even though the five checks passed.

    NULL username, any over-long value, an unreadable coordinate, or a
    non-NULL date that is not a real yyyy-MM-dd date.
    """
    preds = [F.col("username").isNull()]
    preds += [over_length(c, n) for c, n in limits.items()]
    preds += [coordinate_failure(c).isNotNull() for c in ("latitude", "longitude")]
    preds += [is_invalid_day("dob_date"), is_invalid_day("registered_date")]
    return reduce(lambda a, b: a | b, preds)


def null_profile(staged: DataFrame) -> DataFrame:
    """Per batch and record column: rows, NULLs and blank texts (one pass)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, t in RECORD_FIELDS:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__n"))
        if t == "string":
            aggs.append(F.count_if(F.col(name).isNotNull() & is_blank(name)).alias(f"{name}__b"))
    wide = staged.groupBy("batch_date").agg(*aggs)
    entries = []
    for name, t in RECORD_FIELDS:
        blanks = F.col(f"{name}__b") if name in TEXT_RECORD_COLUMNS else F.lit(0).cast("bigint")
        entries.append((name, [F.lit(name), F.col("_rows"), F.col(f"{name}__n"), blanks]))
    return _stack(wide, ["batch_date"], entries, ["column_name", "rows", "nulls", "blanks"])


# ------------------------------------------------------------ warehouse tables


def not_null_counts(tables: dict[str, DataFrame], spec: dict[str, list[str]]) -> DataFrame:
    """(table_name, column_name, null_rows) for every declared NOT NULL column."""
    frames = []
    for table, cols in spec.items():
        wide = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        entries = [(c, [F.lit(table), F.lit(c), F.col(c).cast("bigint")]) for c in cols]
        frames.append(_stack(wide, [], entries, ["table_name", "column_name", "null_rows"]))
    return _union(frames)


def length_counts(tables: dict[str, DataFrame], spec: dict[str, dict[str, int]]) -> DataFrame:
    """(table_name, column_name, max_length, over_length_rows) for every limited column."""
    frames = []
    for table, limits in spec.items():
        wide = tables[table].agg(*[F.count_if(over_length(c, n)).alias(c) for c, n in limits.items()])
        entries = [
            (c, [F.lit(table), F.lit(c), F.lit(n), F.col(c).cast("bigint")]) for c, n in limits.items()
        ]
        frames.append(_stack(wide, [], entries, ["table_name", "column_name", "max_length", "over_length_rows"]))
    return _union(frames)


def key_counts(df: DataFrame, table: str, constraint: str, keys: list[str], primary: bool) -> DataFrame:
    """NULL key rows (primary keys only) and repeated key values of one key.

    Rows holding a NULL key part are left out of the repeat count. One
    partially aggregated shuffle on the key: a hot key value costs one
    counter per task, not one task.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", any_null)
    null_rows = F.sum(F.when(F.col("_null"), F.col("n")).otherwise(F.lit(0))) if primary else F.lit(0)
    repeated = ~F.col("_null") & (F.col("n") > 1)
    return groups.agg(
        F.coalesce(null_rows, F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(repeated).alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(repeated, F.col("n")).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(constraint).alias("constraint_name"),
        "null_key_rows",
        "duplicate_groups",
        "duplicate_rows",
    )


def foreign_key_orphans(
    fact: DataFrame,
    parents: list[tuple[str, str, DataFrame, str]],
) -> DataFrame:
    """(registration_id, constraint_name, value) for non-NULL keys without a parent.

    ``parents`` lists (constraint, fact column, parent frame, parent column).
    Each is a left anti-join on the key: the fact keeps its partitioning on
    the key and the parent side is reduced to its distinct keys first.
    """
    frames = []
    for constraint, fk, parent, pk in parents:
        keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
        orphans = fact.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")
        frames.append(
            orphans.select(
                "registration_id",
                F.lit(constraint).alias("constraint_name"),
                F.col(fk).cast("string").alias("value"),
            )
        )
    return _union(frames)
