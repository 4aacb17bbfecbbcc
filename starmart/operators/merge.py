"""Set-based replacements for MERGE, ON CONFLICT and ON DELETE CASCADE.

Each operator takes the current table and the incoming rows as DataFrames and
returns the rows to write; nothing here writes. Matching is an equi-join on
the key, so both sides shuffle on the key once (or the small side is
broadcast by adaptive execution). Inner and one-sided joins split hot keys at
run time; the upsert is a full outer join, which Spark does not split, and
relies on keys being nearly unique.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one side of a join may have to be broadcast. A broadcast passes through Spark's driver.
BROADCAST_ROWS = 100_000


def sized(rows: DataFrame) -> DataFrame:
    """``rows`` as a side of joins: if they are many, they are shuffled and never broadcast.

    Spark guesses the size of a few columns from that of the compressed file, so
    it would broadcast millions of keys as if they were a few megabytes.
    """
    return rows.hint("merge") if rows.count() > BROADCAST_ROWS else rows


def _key_match(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lk] == right[rk] for lk, rk in pairs])


def type1_upsert(
    target: DataFrame,
    source: DataFrame,
    target_key: str,
    source_key: str,
    update_cols: list[str],
    insert_map: dict[str, Column],
    stamp_col: str,
    stamp: Column,
) -> DataFrame:
    """Type-1 upsert: overwrite ``update_cols`` of matched target rows, insert new keys.

    ``source`` must hold each key at most once. Matched rows take every
    update column from the source even where it is NULL, and get ``stamp``.
    Target rows with no match are kept as they are (repeats included).
    ``insert_map`` gives each target column of a new row as an expression
    over the source; ``stamp`` may refer to source columns as ``s.<name>``.
    """
    t = target.alias("t")
    s = source.alias("s")
    joined = t.join(s, F.col(f"t.{target_key}") == F.col(f"s.{source_key}"), "full_outer")
    in_t = F.col(f"t.{target_key}").isNotNull()
    in_s = F.col(f"s.{source_key}").isNotNull()
    out = []
    for c in target.columns:
        if c == stamp_col:
            expr = F.when(in_s, stamp).otherwise(F.col(f"t.{c}"))
        elif c in update_cols:
            expr = F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            expr = F.when(in_t, F.col(f"t.{c}")).otherwise(insert_map[c])
        out.append(expr.alias(c))
    return joined.select(*out)


def new_keys_only(source: DataFrame, target: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Source rows whose key no target row holds: ON CONFLICT DO NOTHING.

    NULL never matches unless ``null_safe``, which treats NULL parts as equal.
    The distinct keys are shuffled already, so they are not broadcast as well.
    """
    existing = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct().hint("merge")
    if null_safe:
        cond = reduce(lambda a, b: a & b, [source[k].eqNullSafe(existing[f"_t_{k}"]) for k in keys])
    else:
        cond = _key_match(source, existing, [(k, f"_t_{k}") for k in keys])
    return source.join(existing, cond, "left_anti")


def within_batch(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The stored rows whose key the batch holds.

    Spark broadcasts the keys of a small batch. The stored table is then filtered
    where it is read, and only what is left gets shuffled. Pass a batch that may be
    large through :func:`sized`.
    """
    return stored.join(batch.select(*keys), keys, "left_semi")


def first_per_key(rows: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per key, the one first in ``order`` (a min over a struct led by ``order``).

    A min is combined map-side, so a key held by a third of all rows still
    costs one partial value per task.
    """
    rest = [c for c in cols if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return rows.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest])


def cascade_delete(
    requested: DataFrame,
    parent: DataFrame,
    child: DataFrame,
    request_key: str,
    parent_key: str,
    child_key: str,
    request_norm=None,
    stored_norm=None,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete requested parents and, by cascade, their children.

    Returns (deleted parents, deleted children, kept parents, kept children).
    ``request_norm`` and ``stored_norm`` map a requested key and a stored
    key to comparable values (for example trimming and lower-casing). The
    request side is reduced to distinct normalised keys before it meets the
    tables.
    """
    rnorm = request_norm or (lambda c: c)
    snorm = stored_norm or (lambda c: c)
    req = requested.select(rnorm(F.col(request_key)).alias("_rk")).where(F.col("_rk").isNotNull()).distinct()
    p_match = snorm(parent[parent_key]) == req["_rk"]
    deleted_p = parent.join(req, p_match, "left_semi")
    kept_p = parent.join(req, p_match, "left_anti")
    c_match = snorm(child[child_key]) == req["_rk"]
    deleted_c = child.join(req, c_match, "left_semi")
    kept_c = child.join(req, c_match, "left_anti")
    return deleted_p, deleted_c, kept_p, kept_c
