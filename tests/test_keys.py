"""Dense keys and previous-row pairs against plain Python, with one hot group."""

import random

import pytest

from starmart.operators import keys


def test_assign_keys_dense_in_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), f"s{rnd.randint(0, 9)}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    out = keys.assign_keys(df, ["a", "b", "c"], "k", 100, partitions=5).collect()
    ordered = sorted(rows)
    got = sorted((r.k, (r.a, r.b, r.c)) for r in out)
    assert [k for k, _ in got] == list(range(101, 601))
    assert [row for _, row in got] == ordered


@pytest.mark.parametrize("merged", ["true", "false"])
def test_with_previous_matches_python_with_hot_group(spark, merged):
    """In one merged partition and in several, where boundary rows link the parts of the hot group."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, merged)
    rnd = random.Random(11)
    rows = [("hot", i, rnd.choice(["x", "y", None])) for i in range(800)]
    rows += [(f"g{g}", i, rnd.choice(["x", "y"])) for g in range(30) for i in range(rnd.randint(1, 4))]
    df = spark.createDataFrame(rows, "g string, t int, v string")
    try:
        out = keys.with_previous(df, ["g", "t"], "g", ["v"]).collect()
    finally:
        spark.conf.set(setting, before)
    got = sorted((r.g, r.t, r.v, r.prev_v) for r in out)
    want = []
    by = {}
    for g, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        if g in by:
            want.append((g, t, v, by[g]))
        by[g] = v
    assert got == sorted(want, key=lambda r: (r[0], r[1]))
