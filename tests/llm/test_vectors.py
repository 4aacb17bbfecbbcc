import numpy as np
import pytest

from starmart.llm import vector_dedup, whitening
from tests.llm.test_duplicates import plain_components

SCHEMA = "vec_id long, embedding array<float>, label int, node string, bucket int, copies int, row long"


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "n", 1, 2, 3) for i, v, label in rows], SCHEMA)


def plain_links(rows, least):
    """All pairs of rows by the definition: equal labels, both vectors with a direction, cosine high enough."""
    def unit(v):
        if v is None or not len(v) or any(x is None for x in v):
            return None
        v = np.asarray(v, np.float32).astype(float)
        return v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else None

    units = [unit(v) for _, v, _ in rows]
    return [
        (a, b) for a in range(len(rows)) for b in range(a + 1, len(rows))
        if rows[a][2] is not None and rows[a][2] == rows[b][2] and units[a] is not None and units[b] is not None
        and len(units[a]) == len(units[b]) and units[a] @ units[b] >= least
    ]


@pytest.mark.parametrize("paired,block", [(32, 2048), (1, 5), (4, 16)])
def test_links_and_components_follow_all_pairs(spark, monkeypatch, paired, block):
    monkeypatch.setattr(vector_dedup, "PAIRED_BUCKET", paired)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(paired)
    rows, i = [], 0
    for size, noise in ((1, 0), (1, 0), (2, 0.01), (3, 0.02), (60, 0.025), (25, 0.0)):
        centre = rng.standard_normal(24)
        centre /= np.linalg.norm(centre)
        for _ in range(size):
            rows.append((i, (centre + noise * rng.standard_normal(24)) * rng.choice([1, 3]), int(i % 7 == 0)))
            i += 1
    rows += [(i, None, 0), (i + 1, [], 0), (i + 2, [0.0] * 24, 0), (i + 3, [None] + [1.0] * 23, 0), (i + 4, [float("nan")] * 24, 0)]
    rows += [(i + 5, rows[5][1], None), (i + 6, [1.0, 2.0], 0), (i + 7, [float("inf")] * 24, 0), (i + 8, [2.0, 4.0], 0)]
    links = plain_links(rows, vector_dedup.MIN_COSINE)
    component = plain_components(links, range(len(rows)))
    counts = np.bincount(np.array(links).ravel(), minlength=len(rows))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicates(frame(spark, rows)).collect()}
    assert found == {n: (counts[n], component[n], component[n] == n) for n in range(len(rows))}


def test_recall_at_the_least_cosine():
    """Pairs that are barely similar enough share a key in nine of ten cases."""
    rng = np.random.default_rng(0)
    a = rng.standard_normal((4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.standard_normal(a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * side
    assert (vector_dedup.keys(a) == vector_dedup.keys(b)).any(axis=1).mean() >= 0.9


def test_repeated_and_nameless_vectors(spark):
    rows = [(7, [1, 0], 1), (7, [1, 0], 1), (None, [2, 0], 1), (None, [0, 1], 1), (3, [0, 5], 2)]
    found = [(r.vec_id, r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicates(frame(spark, rows)).collect()]
    assert sorted(found, key=str) == [(3, 0, 3, True), (7, 2, 7, True), (7, 2, 7, True), (None, 0, None, True), (None, 2, 7, False)]
    assert vector_dedup.near_duplicates(frame(spark, [])).count() == 0


@pytest.mark.parametrize("block,blocks", [(1024, 32), (4, 2)])
def test_whitened_vectors_have_unit_covariance(spark, monkeypatch, block, blocks):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block)
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", blocks)
    rng = np.random.default_rng(1)
    x = (rng.standard_normal((50, 6)) @ rng.standard_normal((6, 6)) + 3).astype(np.float32)
    rows = [(i, v, 0) for i, v in enumerate(x)] + [(100 + i, x[0], 0) for i in range(30)]
    rows += [(200, None, 0), (201, [], 0), (202, [1.0], 0), (203, [None] * 6, 0), (204, [float("nan")] * 6, 0), (205, [float("-inf")] * 6, 0)]
    found = whitening.whiten(frame(spark, rows), components=4)
    out = {r.vec_id: r.whitened for r in found.rows.collect()}
    assert found.fitted == 50 and set(out) == {*range(50), *range(100, 130)} and found.identity_error < 1e-9
    assert found.rows.columns == ["vec_id", "label", "node", "bucket", "copies", "row", "whitened"]
    centred = x.astype(float) - x.astype(float).mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 50)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = np.array([out[i] for i in range(50)])
    np.testing.assert_allclose(np.abs(got), np.abs(expected), atol=1e-7)
    np.testing.assert_allclose(found.explained, variances[::-1][:4] / variances.sum())
    assert all(out[100 + i] == out[0] for i in range(30))


def test_whitening_needs_two_different_vectors(spark):
    assert [r.whitened for r in whitening.whiten(frame(spark, [(1, [1, 2], 0), (2, [1, 2], 0)])).rows.collect()] == [[], []]
    assert whitening.whiten(frame(spark, [])).rows.count() == 0
    flat = whitening.whiten(frame(spark, [(1, [1, 2], 0), (2, [3, 2], 0)]))  # varies in one direction only
    assert sorted(abs(r.whitened[0]) for r in flat.rows.collect()) == [1, 1] and len(flat.variances) == 1
