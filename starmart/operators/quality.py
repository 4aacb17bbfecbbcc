"""The five staging data-quality checks, computed per batch in one pass.

Each check counts violations; a batch passes when every count is zero. The
report is built from a single scan: a partial aggregate per (batch, uuid),
then a per-batch aggregate, so only one small row per check and batch ever
reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import has_date_shape
from starmart.functions.text import any_blank, is_blank
from starmart.schema import STAGING_CHECKS


class QualityGateError(RuntimeError):
    """Raised when a batch fails one or more staging checks."""

    def __init__(self, failed: list[str], detail: str = ""):
        self.failed = failed
        super().__init__(f"staging checks failed: {', '.join(failed)}{detail}")


def row_flags(df: DataFrame) -> dict[str, Column]:
    """Row-level violation predicates of the checks that look at one row."""
    return {
        "dq_no_null_uuid": is_blank("uuid"),
        "dq_required_fields_present": any_blank("first_name", "last_name", "email"),
        "dq_valid_dates": ~(has_date_shape("dob_date") & has_date_shape("registered_date")),
    }


def check_counts(
    staged: DataFrame, batch_col: str = "batch_date", extra: dict[str, Column] | None = None
) -> DataFrame:
    """Wide report: one row per batch with a violation count per check.

    Batches are the distinct values of ``batch_col``; a batch present in the
    data is never empty, so ``dq_staging_not_empty`` is 0 there (see
    :func:`check_counts_single` for a staging table that may be empty).
    ``extra`` adds more per-row counts (name -> predicate) to the same pass.
    """
    flags = {**row_flags(staged), **(extra or {})}
    per_key = staged.groupBy(batch_col, "uuid").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(pred).alias(name) for name, pred in flags.items()],
    )
    return per_key.groupBy(batch_col).agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("n") > 1).alias("dq_no_duplicate_uuid"),
        *[F.sum(name).alias(name) for name in flags],
    ).withColumn("dq_staging_not_empty", (F.col("rows") == 0).cast("bigint"))


def failed_checks(counts: DataFrame) -> Column:
    """Names of the failed checks of a wide report row, in check order."""
    names = F.array(*[F.when(F.col(n) != 0, F.lit(n)) for n in STAGING_CHECKS])
    return F.filter(names, lambda x: x.isNotNull())


def to_long(counts: DataFrame, batch_col: str = "batch_date") -> DataFrame:
    """(batch, check_name, violations, passed) in the fixed check order."""
    stacked = counts.select(
        batch_col,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("ord"), F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations"))
                    for i, n in enumerate(STAGING_CHECKS)
                ]
            )
        ).alias("c"),
    )
    return stacked.select(
        batch_col,
        F.col("c.check_name").alias("check_name"),
        F.col("c.violations").alias("violations"),
        (F.col("c.violations") == 0).alias("passed"),
    )


def check_report(staged: DataFrame, batch_col: str = "batch_date") -> DataFrame:
    """Long report of the five checks for every batch in ``staged``."""
    return to_long(check_counts(staged, batch_col), batch_col)


def check_counts_single(staging: DataFrame) -> dict[str, int]:
    """Violation counts of one staging table, which may be empty."""
    flags = row_flags(staging)
    per_key = staging.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(pred).alias(name) for name, pred in flags.items()],
    )
    row = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("dq_no_null_uuid"), F.lit(0)).alias("dq_no_null_uuid"),
        F.count_if(F.col("n") > 1).alias("dq_no_duplicate_uuid"),
        F.coalesce(F.sum("dq_required_fields_present"), F.lit(0)).alias("dq_required_fields_present"),
        F.coalesce(F.sum("dq_valid_dates"), F.lit(0)).alias("dq_valid_dates"),
    ).first()
    out = {"dq_staging_not_empty": int(row["rows"] == 0)}
    for name in STAGING_CHECKS[1:]:
        out[name] = int(row[name])
    return out


def enforce(counts: dict[str, int]) -> None:
    """Raise :class:`QualityGateError` naming every failed check."""
    failed = [name for name in STAGING_CHECKS if counts.get(name, 0) != 0]
    if failed:
        detail = "; " + ", ".join(f"{n}={counts[n]}" for n in failed)
        raise QualityGateError(failed, detail)


def duplicate_keys(staged: DataFrame, batch_col: str = "batch_date") -> DataFrame:
    """(batch, uuid) values held by two or more rows; NULL uuids form one group."""
    return (
        staged.groupBy(batch_col, "uuid")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def duplicate_groups(staged: DataFrame, batch_col: str = "batch_date") -> DataFrame:
    """Repeated uuids of a batch with their row count and number of distinct rows.

    ``versions`` compares whole rows with NULL equal to NULL. The distinct
    count is planned as a shuffle on (batch, uuid, row), so one hot uuid is
    spread over many tasks before its counts are merged.
    """
    whole_row = F.struct(*[F.col(c) for c in staged.columns])
    return (
        staged.groupBy(batch_col, "uuid")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("versions"))
        .where(F.col("rows") > 1)
    )


def violation_rows(staged: DataFrame, batch_col: str = "batch_date") -> DataFrame:
    """Every row that breaks a row-level check, once per broken check.

    Duplicate keys are found by aggregation and joined back (null-safe on
    uuid), not by a window: a window would put a hot uuid (or all NULL
    uuids) into a single task, while adaptive skew-join handling can split
    the join.
    """
    flags = row_flags(staged)
    dups = duplicate_keys(staged, batch_col).select(
        F.col(batch_col).alias("_b"), F.col("uuid").alias("_u"), F.lit(True).alias("_dup")
    )
    joined = staged.join(
        dups,
        (staged[batch_col] == dups["_b"]) & staged["uuid"].eqNullSafe(dups["_u"]),
        "left",
    )
    checks = F.array(
        F.when(flags["dq_no_null_uuid"], F.lit("dq_no_null_uuid")),
        F.when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("dq_no_duplicate_uuid")),
        F.when(flags["dq_required_fields_present"], F.lit("dq_required_fields_present")),
        F.when(flags["dq_valid_dates"], F.lit("dq_valid_dates")),
    )
    return (
        joined.select(
            staged[batch_col].alias(batch_col),
            "extracted_at",
            staged["uuid"].alias("uuid"),
            "email",
            F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("check_name"),
        )
    )
