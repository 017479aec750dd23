"""Whitening and near-duplicate vectors against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditmart.llm import queries
from creditmart.llm.eigen import leading_eigenpairs
from creditmart.llm.near_vectors import near_blocks, similar_vectors
from creditmart.llm.whitening import centred, squares, whiten, whole_numbers

SCHEMA = "vec_id long, embedding array<double>"


def matrices():
    rng = np.random.default_rng(1)
    for dims in (1, 2, 5, 40):
        rows = rng.normal(size=(60, dims))
        yield rows.T @ rows / 60
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    yield turn @ np.diag([5.0] * 5 + [5 - 1e-9] * 5 + [1.0] * 10 + [1e-8] * 10) @ turn.T
    yield from (np.eye(7), np.zeros((4, 4)), np.ones((6, 6)) - np.eye(6))


@pytest.mark.parametrize("matrix", list(matrices()))
def test_leading_eigenpairs(matrix):
    """Ties, equal and negative eigenvalues and missing rank included."""
    values, vectors = leading_eigenpairs(matrix, 16)
    size = max(np.abs(matrix).max(), 1)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], atol=1e-11 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10 * size)


def test_sums_stay_exact_beyond_64_bits():
    x = np.array([[2**61, 5], [-(2**61), 7]])
    assert centred(x, 3, [10, 1]).tolist() == [[3 * 2**61 - 10, 14], [-3 * 2**61 - 10, 20]]
    assert squares(np.array([[3, 4], [2**31, 2**31], [2**32, 0]])) == [25, None, None]
    assert squares(np.array([[2**31, 2**30]])) == [2**62 + 2**60]


def vectors(spark, rows):
    """The vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({c: F.lit(c) for c in ("x", "row", "key", "n", "node", "place", "block")})


NO_VECTOR = [(-1, None), (-2, []), (-3, [1.0, None, 2.0]), (-4, [float("nan")] * 3), (-5, [float("inf"), 0.0, 0.0]), (-6, [1.0, 2.0])]


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(3)
    mix = rng.normal(size=(3, 3))
    data = rng.normal(size=(200, 3)) @ mix
    rows = [*enumerate(data.tolist()), *((900 + i, data[0].tolist()) for i in range(50)), (None, data[1].tolist()), *NO_VECTOR]
    found = whiten(vectors(spark, rows), whole_numbers(F.col("embedding"), 64, 1000), 16).collect()
    assert sorted(str(r.row.vec_id) for r in found) == sorted(str(i) for i, _ in rows[:251])
    whole = np.unique(np.floor(64 * data).astype(int) + 1000, axis=0)
    n, sums = len(whole), whole.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    for r in found:
        x = np.floor(64 * np.array(r.row.embedding)).astype(int) + 1000
        assert (r.n, r.deviation) == (n, ((n * x - sums) ** 2).sum())
        assert np.allclose(np.abs(r.whitened), np.abs((x - sums / n) @ axes / np.sqrt(values))[::-1], atol=1e-8)
        assert np.allclose(r.explained, (values / values.sum())[::-1]) and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    same = whiten(vectors(spark, [(i, [1.0, 2.0]) for i in range(5)]), whole_numbers(F.col("embedding"), 64, 0))
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same.collect()] == [(1, 0, [], [])] * 5
    for rows in ([], NO_VECTOR[:5]):
        assert whiten(vectors(spark, rows), whole_numbers(F.col("embedding"), 64, 0)).count() == 0
    line = whiten(vectors(spark, [(i, [float(i), 2.0 * i]) for i in range(5)]), whole_numbers(F.col("embedding"), 64, 0)).collect()
    assert {len(r.whitened) for r in line} == {1} and line[0].explained == [pytest.approx(1)]


def plain_groups(rows, cosine):
    """``key: (links, smallest key reachable, kept)`` by comparing all pairs."""
    units = {k: np.array(v) / np.linalg.norm(v) for k, v in rows}
    links = {a: {b for b in units if a != b and (np.array_equal(dict(rows)[a], dict(rows)[b]) or units[a] @ units[b] >= cosine)} for a in units}
    found = {}
    for start in sorted(units):
        todo = [start] if start not in found else []
        while todo:
            if (k := todo.pop()) not in found:
                found[k] = start
                todo += links[k]
    return {k: (len(links[k]), found[k], found[k] == k) for k in units}


@pytest.mark.parametrize("size", [8, 2048])
def test_similar_vectors_match_brute_force(spark, size):
    """Clusters, chains, a third of all rows near one vector, exact and scaled copies; small blocks give the join three levels."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 6))
    data = np.concatenate([
        centres[rng.integers(0, 40, 200)] + 0.15 * rng.normal(size=(200, 6)), centres[0] + 0.05 * rng.normal(size=(150, 6)), [centres[1]] * 30, 3 * centres[1:9],
        [[np.cos(t), np.sin(t), 0, 0, 0, 0] for t in np.arange(0, 2, 0.2)],
    ])
    rows = [(int(k), v) for k, v in zip(rng.permutation(len(data)), data.tolist())]
    alone = [(10_000 + i, v) for i, (_, v) in enumerate(NO_VECTOR)] + [(20_000, [0.0] * 6), (20_001, [-0.0] * 6)]
    found = {r.vec_id: tuple(r)[1:] for r in similar_vectors(vectors(spark, rows + alone), cosine=0.95, size=size).collect()}
    assert found == plain_groups(rows, 0.95) | {k: (0, k, True) for k, _ in alone}


def test_similar_vectors_without_keys_or_rows(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.01]), (3, [1.0, 0.02]), (3, [1.0, 0.02]), (None, [0.0, 1.0]), (None, None)]
    found = sorted(tuple(map(str, r)) for r in similar_vectors(vectors(spark, rows)).collect())
    assert found == sorted([("None", "3", "3", "False")] * 2 + [("3", "3", "3", "True")] * 2 + [("None", "0", "None", "True")] * 2)
    for empty in ([], [(1, None)]):
        assert [tuple(r) for r in similar_vectors(vectors(spark, empty)).collect()] == [(1, 0, 1, True)] * len(empty)


def test_distant_blocks_are_skipped(spark):
    places = [(i, [float(i // 3), 0.0], [i // 3 + 0.5, 1.0]) for i in range(300)]
    pairs = near_blocks(spark.createDataFrame(places, "block long, low array<double>, high array<double>"), 300, 2, 0.4).collect()
    assert sorted(map(tuple, pairs)) == [(a, b) for a in range(300) for b in range(a, 300) if a // 3 == b // 3]


def test_embedding_queries(spark, small_dir):
    rows = {r.vec_id: np.array(r.embedding, float) for r in queries.table(spark, small_dir, "embeddings").collect()}
    found = queries.whitened_embeddings(spark, small_dir).toPandas()
    assert len(found) == 16 * len(rows) and set(found.component) == set(range(1, 17))
    whole = np.unique([np.floor(64 * v) for v in rows.values()], axis=0)
    assert set(found.n) == {len(whole)} and found.identity_error.max() < 1e-4
    explained = found.groupby("component").explained.first().to_numpy()
    values = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert np.allclose(explained, values[:16] / values.sum(), rtol=1e-8)
    similar = queries.similar_embeddings(spark, small_dir).collect()
    assert {r.vec_id: tuple(r)[1:] for r in similar} == plain_groups([(k, v.tolist()) for k, v in rows.items()], 0.95)
