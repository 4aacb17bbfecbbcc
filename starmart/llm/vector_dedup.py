"""Near-duplicate vectors by p-stable hashing.

Vectors are scaled to unit length, so that a cosine is a Euclidean distance. In
each of several tables a vector's key is made of random projections, cut into
steps of equal width: close vectors often share a key, distant ones hardly ever.
Vectors that share a key in any table are candidates, and an exact cosine decides.

Equal vectors are one node from the start. Keys shared by few vectors give pairs.
Where many share a key, their number of pairs would grow with the square: each
such vector gets one home, its largest bucket, and whole homes are compared as
matrices in blocks of bounded size, which return sums per vector instead of pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import persisted
from starmart.llm.components import connected

MIN_COSINE = 0.93

#: Tables, projections in a key, and the width of their steps. Two vectors at cosine 0.93 meet with a chance of
#: 92 %, at 0.95 of 98 % and at 0.97 of 99.9 %; unrelated ones in one of 3,000 cases. Tables of far over a million
#: vectors with one label want more projections, and more tables to make up for it.
TABLES, HASHES, WIDTH = 32, 16, 2.0
SEED = 11

#: Vectors that share a key are paired up to this many; more are compared by their homes.
PAIRED_BUCKET = 32

#: Vectors of a home in one block.
BLOCK_ROWS = 2048

_LINKS = "node long, links long, least long"


def unit_vectors(vectors: pd.Series) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: the places of all vectors with a direction, and these vectors at unit length in double precision."""
    places: dict[int, list[int]] = {}
    for i, v in enumerate(vectors):
        if v is not None and len(v):
            places.setdefault(len(v), []).append(i)
    found = {}
    for size, at in places.items():
        x = np.array([vectors.iloc[i] for i in at], np.float64)
        largest = np.abs(x).max(axis=1)
        usable = np.isfinite(largest) & (largest > 0)
        x = x[usable] / largest[usable, None]
        found[size] = np.array(at)[usable], x / np.linalg.norm(x, axis=1, keepdims=True)
    return found


@lru_cache(maxsize=8)
def _projections(size: int, tables: int, hashes: int, width: float) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng([SEED, size])
    odd = rng.integers(0, 1 << 63, (tables, hashes), np.uint64) * np.uint64(2) + np.uint64(1)
    return rng.standard_normal((size, tables * hashes)) / width, rng.random(tables * hashes), odd, rng.integers(0, 1 << 63, tables, np.uint64)


def keys(units: np.ndarray, tables: int = TABLES, hashes: int = HASHES, width: float = WIDTH) -> np.ndarray:
    """One 64-bit key per unit vector and table: its steps in that table's projections, mixed together."""
    directions, shifts, odd, salts = _projections(units.shape[1], tables, hashes, width)
    steps = np.floor(units @ directions + shifts).astype(np.int64).view(np.uint64)
    return (steps.reshape(-1, tables, hashes) * odd).sum(axis=2, dtype=np.uint64) + salts


def _with_buckets(vectors: DataFrame, tables: int, hashes: int, width: float) -> DataFrame:
    """The ids, with the ``node`` of equal vectors and its bucket in each table; both NULL for vectors that link with nothing."""

    def compute(group: pd.Series, embeddings: pd.Series) -> pd.Series:
        out = np.full(len(embeddings), None, object)
        for at, units in unit_vectors(embeddings).values():
            salt = group.to_numpy(np.int64)[at].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            for i, row in zip(at, (keys(units, tables, hashes, width) + salt[:, None]).view(np.int64), strict=True):
                out[i] = row
        return pd.Series(out)

    # Marked so that the optimizer computes it once.
    buckets = F.pandas_udf(compute, "array<long>").asNondeterministic()(F.xxhash64("label"), F.col("embedding"))
    found = vectors.select("vec_id", "label", F.xxhash64("label", "embedding").alias("node"), buckets.alias("buckets"))
    usable = F.col("buckets").isNotNull() & F.col("label").isNotNull()
    return found.select("vec_id", F.when(usable, F.col("node")).alias("node"), F.when(usable, F.col("buckets")).alias("buckets"))


def _cosines(a: pd.Series, b: pd.Series) -> pd.Series:
    """The cosine of each pair of vectors; pairs of different lengths have none."""
    out = np.full(len(a), np.nan)
    left, right = unit_vectors(a), unit_vectors(b)
    for size in left.keys() & right.keys():
        (at, x), (there, y) = left[size], right[size]
        both, i, j = np.intersect1d(at, there, return_indices=True)
        out[both] = np.einsum("ij,ij->i", x[i], y[j])
    return pd.Series(out)


def _linked_blocks(pdf: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For each vector of two blocks (or of one): the vectors it links with in the other, and the smallest node reached."""
    sides = [pdf[pdf["side"] == s] for s in (0, 1)]
    alone = sides[1].empty
    first, second = sides[0], sides[0] if alone else sides[1]
    if first.empty or second.empty:
        return pd.DataFrame([], columns=["node", "links", "least"]).astype("int64")
    close = np.zeros((len(first), len(second)), bool)
    right = unit_vectors(second["embedding"])
    for size, (at, x) in unit_vectors(first["embedding"]).items():
        if size in right:
            close[np.ix_(at, right[size][0])] = x @ right[size][1].T >= min_cosine
    if alone:
        np.fill_diagonal(close, False)
    nodes = [first["node"].to_numpy(), second["node"].to_numpy()]
    least, most = [n.copy() for n in nodes], np.iinfo(np.int64).max
    while True:  # hand the smallest node known along the links until nothing changes
        there = np.minimum(least[1], np.where(close, least[0][:, None], most).min(axis=0))
        here = np.minimum(least[0], np.where(close, there[None, :], most).min(axis=1))
        if (there == least[1]).all() and (here == least[0]).all():
            break
        least = [here, there]
    links = [close @ second["copies"].to_numpy(), first["copies"].to_numpy() @ close]
    parts = [pd.DataFrame({"node": n, "links": k, "least": low}) for n, k, low in zip(nodes, links, least, strict=True)]
    return parts[0] if alone else pd.concat(parts)


def near_duplicates(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, hashes: int = HASHES, width: float = WIDTH
) -> DataFrame:
    """Each vector with ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Vectors with equal
    labels are linked where their cosine is at least ``min_cosine``; ``n_links``
    counts those linked directly, ``component_id`` is the smallest ``vec_id`` that
    links can reach, its own included, and ``kept`` marks the vector with that id.

    Vectors that are NULL, empty or zero, or that hold a NULL or a number that
    isn't finite, link with nothing, and neither do those without a label or of
    different lengths. Repeated rows are linked copies. A row without an id takes
    part and gets the smallest id of its component, NULL if none has one. An
    empty table gives no rows. Other columns are ignored.
    """
    rows = persisted(_with_buckets(vectors, tables, hashes, width), "vector-buckets")
    copies = persisted(
        rows.where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "vector-nodes"
    )
    entries = rows.where("node IS NOT NULL").select("node", F.explode("buckets").alias("bucket"))
    shared = persisted(
        entries.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("a"), F.max("node").alias("b")).where("a < b"), "shared-buckets"
    )
    members = persisted(entries.join(shared.where("size > 2").select("bucket", "size"), "bucket").distinct(), "bucket-members")
    few, many = members.where(F.col("size") <= PAIRED_BUCKET), members.where(F.col("size") > PAIRED_BUCKET)
    homes = persisted(many.groupBy("node").agg(F.max(F.struct("size", "bucket")).alias("h")).select("node", F.col("h.bucket").alias("home")), "vector-homes")

    paired = few.select("bucket", F.col("node").alias("a")).join(few.select("bucket", F.col("node").alias("b")), "bucket").where("a < b").select("a", "b")
    met = shared.where("size = 2").select("a", "b").unionByName(paired).distinct()
    met = met.join(homes.toDF("a", "home_a"), "a", "left").join(homes.toDF("b", "home_b"), "b", "left")
    # Pairs of vectors that both have a home are left to the comparison of their homes.
    pairs = persisted(met.where("home_a IS NULL OR home_b IS NULL").select("a", "b"), "vector-pairs")
    meeting = many.join(homes, "node").select("bucket", "home").distinct()
    near_homes = meeting.toDF("bucket", "home_a").join(meeting.toDF("bucket", "home_b"), "bucket").where("home_a <= home_b").select("home_a", "home_b")
    near_homes = persisted(near_homes.unionByName(
        met.where("home_a IS NOT NULL AND home_b IS NOT NULL").selectExpr("least(home_a, home_b) AS home_a", "greatest(home_a, home_b) AS home_b")
    ).distinct(), "near-homes")

    # The vectors themselves move only for candidates, each node's once.
    wanted = pairs.selectExpr("explode(array(a, b)) AS node").union(homes.select("node")).distinct()
    by_node = vectors.select(F.xxhash64("label", "embedding").alias("node"), "embedding").join(wanted, "node", "left_semi")
    known = persisted(by_node.groupBy("node").agg(F.first("embedding").alias("embedding")).join(copies.select("node", "copies"), "node"), "candidate-vectors")

    cosine = F.pandas_udf(_cosines, "double")
    ends = pairs.join(known.toDF("a", "vector_a", "copies_a"), "a").join(known.toDF("b", "vector_b", "copies_b"), "b")
    close = persisted(ends.where(cosine("vector_a", "vector_b") >= min_cosine).select("a", "b", "copies_a", "copies_b"), "close-pairs")
    blocks = persisted(_compared_homes(known.join(homes, "node"), near_homes, min_cosine), "close-blocks")

    components = connected(close.select("a", "b").union(blocks.selectExpr("node", "least")))
    links = close.selectExpr("explode(array(struct(a AS node, copies_b AS links), struct(b AS node, copies_a AS links))) AS l").select("l.*")
    links = links.union(blocks.select("node", "links")).groupBy("node").agg(F.sum("links").alias("links"))
    found = copies.join(links, "node", "left").join(components, "node", "left").select(
        "node", "first_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    first = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = found.join(first, "component").select("node", "n_links", "component_id")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def _compared_homes(members: DataFrame, near_homes: DataFrame, min_cosine: float) -> DataFrame:
    """``node, links, least`` from every two blocks of homes that share a bucket, and within each home."""
    sizes = members.groupBy("home").agg(F.expr(f"CAST(ceil(count(*) / {BLOCK_ROWS}) AS INT)").alias("blocks"))
    pairs = near_homes.join(sizes.toDF("home_a", "blocks_a"), "home_a").join(sizes.toDF("home_b", "blocks_b"), "home_b")
    tasks = pairs.selectExpr("*", "explode(sequence(0, blocks_a - 1)) AS block_a").selectExpr("*", "explode(sequence(0, blocks_b - 1)) AS block_b")
    tasks = tasks.where("home_a < home_b OR block_a <= block_b")
    key = ["home_a", "home_b", "block_a", "block_b"]
    placed = members.join(sizes, "home").withColumn("block", F.expr("CAST(pmod(xxhash64(node, 1), blocks) AS INT)"))
    vectors = ["node", "copies", "embedding"]
    sides = [
        tasks.where(also).select(*key).join(placed.select(F.col("home").alias(f"home_{s}"), F.col("block").alias(f"block_{s}"), *vectors), [f"home_{s}", f"block_{s}"])
        .select(*key, F.lit(number).alias("side"), *vectors)
        for number, s, also in ((0, "a", "true"), (1, "b", "home_a < home_b OR block_a < block_b"))
    ]
    return sides[0].unionByName(sides[1]).groupBy(*key).applyInPandas(lambda pdf: _linked_blocks(pdf.reset_index(drop=True), min_cosine), _LINKS)
