"""Custom SQL checks: user-written queries decided by the first cell they return.

A check is arbitrary SQL over ``staging_users``, a table holding one batch. Its
text stays as it is: it becomes a lateral subquery, run for every batch, whose
``staging_users`` has the rows of that batch. Spark turns this into one plan over
all batches, so a check reads the table once and only the columns it needs.

Spark can't do this for every query, and a check may fail while it runs, on a
cast for example. Then the check is run batch by batch, and fails for those
batches only in which it can't run. Checks are submitted from a few threads, and
only (batch, check, verdict) rows ever reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from starmart.functions.verdicts import passes_sql

log = logging.getLogger(__name__)

VIEW = "staging_users"


def _literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return "'" + str(value).replace("'", "''") + "'"


def _scoped(sql: str, source: str, batch_col: str, value) -> str:
    """The check's SQL with ``staging_users`` naming one batch of ``source``.

    A trailing semicolon, allowed in a stand-alone check, is dropped so the
    check can sit inside the statement.
    """
    rows = f"SELECT * FROM {source} WHERE {batch_col} = {_literal(value)}"
    body = sql.strip().rstrip(";").rstrip()
    return f"WITH {VIEW} AS ({rows}) SELECT * FROM ({body})"


def check_statement(rule: tuple[str, str, str, int], source: str, batch_col: str, value) -> str:
    """SQL giving (batch, rule_name, outcome, passed) of one rule on one batch.

    A rule is (name, sql, pass expression over the first cell ``first(v)``,
    number of result columns). Result columns are renamed by position, so the
    first cell is found whatever the columns are called.
    """
    name, sql, ok, width = rule
    first = f"SELECT * FROM ({_scoped(sql, source, batch_col, value)}) LIMIT 1"
    names = ", ".join(["v", *[f"_c{i}" for i in range(1, width)]])
    return (
        f"SELECT {_literal(value)} AS _batch, {_literal(name)} AS rule_name, CASE WHEN count(*) = 0 THEN 'no_rows' "
        f"WHEN {ok} THEN 'pass' ELSE 'fail' END AS outcome, count(*) > 0 AND {ok} AS passed "
        f"FROM (SELECT v FROM ({first}) t({names}))"
    )


def lateral_statement(rule: tuple[str, str, str, int], source: str, batch_col: str) -> str:
    """SQL giving (batch, rule_name, outcome, passed) of one rule on every batch of ``source``."""
    name, sql, ok, width = rule
    body = sql.strip().rstrip(";").rstrip()
    batch = f"SELECT * FROM {source} AS _rows WHERE _rows.{batch_col} = _batches._batch"
    first = f"SELECT *, true FROM (WITH {VIEW} AS ({batch}) SELECT * FROM ({body})) LIMIT 1"
    names = ", ".join(["v", *[f"_c{i}" for i in range(1, width)], "_found"])
    return (
        f"SELECT _batch, {_literal(name)} AS rule_name, CASE WHEN count(_found) = 0 THEN 'no_rows' "
        f"WHEN {ok} THEN 'pass' ELSE 'fail' END AS outcome, count(_found) > 0 AND {ok} AS passed "
        f"FROM (SELECT DISTINCT {batch_col} AS _batch FROM {source}) AS _batches "
        f"LEFT JOIN LATERAL ({first}) AS _first({names}) ON true GROUP BY _batch"
    )


def run_checks(
    spark: SparkSession,
    rows: DataFrame,
    batch_values: list,
    rules: list[tuple[str, str]],
    batch_col: str = "batch_date",
    workers: int = 8,
    batches_per_statement: int = 16,
) -> DataFrame:
    """Verdicts of every rule over every batch: (batch, rule_name, outcome, passed)."""
    schema_out = f"{batch_col} date, rule_name string, outcome string, passed boolean"
    if not batch_values or not rules:
        return spark.createDataFrame([], schema_out)
    view = f"starmart_checked_{uuid.uuid4().hex[:10]}"
    rows.createOrReplaceTempView(view)
    typed, failed = [], []
    for name, sql in rules:
        try:
            schema = spark.sql(_scoped(sql, view, batch_col, batch_values[0])).schema
        except PySparkException as exc:  # a check that cannot be planned fails; the others still run
            log.warning("custom check %s cannot run: %s", name, str(exc).splitlines()[0])
            failed += [(value, name, "fail", False) for value in batch_values]
            continue
        typed.append((name, sql, passes_sql("first(v)", schema.fields[0].dataType), len(schema.fields)))

    def verdicts(parts: list[tuple]) -> list[tuple]:
        """Run (rule, batch) pairs in one statement; if it fails, find the pair at fault by halving."""
        sql = " UNION ALL ".join(check_statement(rule, view, batch_col, value) for rule, value in parts)
        try:
            return [tuple(r) for r in spark.sql(sql).collect()]
        except PySparkException as exc:
            if len(parts) == 1:
                (rule, value), reason = parts[0], str(exc).splitlines()[0]
                log.warning("custom check %s failed on batch %s: %s", rule[0], value, reason)
                return [(value, rule[0], "fail", False)]
            half = len(parts) // 2
            return verdicts(parts[:half]) + verdicts(parts[half:])

    def everywhere(rule: tuple) -> list[tuple]:
        """The verdicts of one rule on all batches, from one statement if that is possible."""
        try:
            found = spark.sql(lateral_statement(rule, view, batch_col)).collect()
            return [tuple(r) for r in found if r[0] in wanted]
        except PySparkException as exc:
            log.info("custom check %s is run batch by batch: %s", rule[0], str(exc).splitlines()[0])
        groups = [batch_values[i : i + batches_per_statement] for i in range(0, len(batch_values), batches_per_statement)]
        return [row for group in groups for row in verdicts([(rule, value) for value in group])]

    wanted = set(batch_values)
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(typed)))) as pool:
            results = [row for part in pool.map(everywhere, typed) for row in part]
    finally:
        spark.catalog.dropTempView(view)
    return spark.createDataFrame(results + failed, schema_out)
