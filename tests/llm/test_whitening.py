"""Whitening against numpy's eigendecomposition of all vectors at once."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from martsmith.llm.queries import whitened_embeddings
from martsmith.llm.whitening import Spectrum, add_rank_one, fit_whitening, fixed_point, secular_roots, whiten_vectors


def some_vectors(rng, count, width):
    """Integer vectors far from zero with different variances."""
    return np.floor(rng.normal(size=(count, width)) @ np.diag(np.linspace(3, 12, width))).astype(np.int64) + 1_000_000


def test_secular_roots():
    poles, weights = np.array([0.0, 1.0, 1.0001, 50.0]), np.array([0.5, 1e-9, 2.0, 3.0])
    roots, away = secular_roots(poles, weights)
    assert np.allclose(roots, np.linalg.eigvalsh(np.diag(poles) + np.sqrt(np.outer(weights, weights))), rtol=1e-13)
    assert np.abs(1 + (weights / away).sum(axis=1)).max() < 1e-6


def test_rank_one_steps_with_equal_and_untouched_directions():
    values, vectors = np.array([0.0, 0.0, 2.0, 2.0, 2.0, 7.0]), np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))[0]
    for x in [vectors @ [1, 2, 0, 3, 4, 0], vectors[:, 5] * 2, np.zeros(6), vectors[:, 0] * 1e-9]:
        new, turned = add_rank_one(values, vectors, x)
        want = (vectors * values) @ vectors.T + np.outer(x, x)
        assert np.allclose((turned * new) @ turned.T, want, atol=1e-12) and np.allclose(turned.T @ turned, np.eye(6), atol=1e-12)
        assert (np.diff(new) >= 0).all()


@pytest.mark.parametrize(("count", "width"), [(1, 3), (2, 3), (40, 1), (300, 20)])
def test_merged_spectra_hold_all_vectors(count, width):
    rows = some_vectors(np.random.default_rng(count), count, width)
    own = Spectrum.of(rows[: max(1, count // 3)])
    if count > 1:
        own.merge(Spectrum.of(rows[max(1, count // 3) :]))
    apart = rows - rows.mean(axis=0)
    assert own.count == count and (own.sums == rows.sum(axis=0)).all()
    assert np.allclose((own.vectors * own.values) @ own.vectors.T, apart.T @ apart, rtol=1e-9, atol=1e-6)


def plain_whitening(rows, components):
    """Exact sums and numpy's components of the distinct rows, applied to all rows."""
    fitted = np.unique(rows, axis=0)
    count, sums = len(fitted), fitted.sum(axis=0)
    apart = (count * fitted - sums) / count
    values, vectors = np.linalg.eigh(apart.T @ apart / count)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return count, ((count * rows - sums) ** 2).sum(axis=1), (count * rows - sums) / count @ vectors / np.sqrt(values), values / np.trace(apart.T @ apart / count)


@pytest.mark.parametrize("partitions", [3, 40])
def test_vectors_are_whitened(spark, partitions):
    rng = np.random.default_rng(5)
    rows, short = some_vectors(rng, 600, 12), some_vectors(rng, 30, 4)
    rows[100:300] = rows[100]  # copies count once
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(1000 + i, r.tolist()) for i, r in enumerate(short)] + [(1, rows[1].tolist()), (2000, None), (2001, []), (2002, [5] * 7), (None, rows[3].tolist())]
    df = spark.createDataFrame(table, "vec_id long, vector array<long>").withColumn("component", F.lit("clash")).repartition(partitions)
    found, repeated = defaultdict(dict), 0
    for r in whiten_vectors(df, components=5).collect():
        repeated += r.vec_id == 1
        found[r.vec_id][r.component] = r
    assert repeated == 10 and set(found) == {None, *range(600), *range(1000, 1030)}
    for first, own in ((0, rows), (1000, short)):
        count, deviation, want, explained = plain_whitening(own, 5)
        got = np.array([[found[first + i][c + 1].whitened for c in range(want.shape[1])] for i in range(len(own))])
        signs = np.sign((got * want).sum(axis=0))
        assert np.abs(got - want * signs).max() < 1e-8
        some = found[first]
        assert [some[c + 1].explained for c in range(want.shape[1])] == pytest.approx(explained.tolist(), rel=1e-10)
        assert all(r.n == count and 0 <= r.identity_error < 1e-10 for r in some.values())
        assert all(found[first + i][1].deviation == d for i, d in enumerate(deviation.tolist()))
    assert whiten_vectors(df.limit(0)).count() == 0
    assert len(fit_whitening(df.where("vec_id = 2002")).variances) == 0


def test_embeddings_are_rounded_down(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [-0.01, 0.5]), (1, [0.02, 0.25]), (2, [1.0, -1.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1e30, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [r[0] for r in table.orderBy("vec_id").select(fixed_point("embedding", 64, 100)).collect()] == [[99, 132], [101, 116], [164, 36]] + [None] * 5
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert {(r.vec_id, r.component, r.n) for r in found} == {(i, c, 3) for i in range(3) for c in (1, 2)}
    assert sum(r.whitened**2 for r in found) == pytest.approx(6)
