"""Whitened embeddings, compared with plain calculations."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from scrubline.llm.whitening import Moments, product_sums, whiten, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize("most", [1, 2, 1000, 2**40])
def test_sums_of_products_are_exact(most):
    rng = random.Random(most)
    rows = [[rng.randrange(most) for _ in range(5)] for _ in range(133)]
    expected = [[sum(r[i] * r[j] for r in rows) for j in range(5)] for i in range(5)]
    assert product_sums(np.array(rows)).tolist() == expected


def test_blocks_with_negative_numbers_add_up():
    rows = np.random.default_rng(3).integers(-500, 400, (300, 4))
    found = Moments(0, np.zeros(4, object), np.zeros((4, 4), object))
    found.add(rows[:100])
    found.add(rows[100:])
    assert (found.n, found.sums.tolist(), found.products.tolist()) == (300, rows.sum(axis=0).tolist(), (rows.T @ rows).tolist())
    assert np.allclose(found.covariance(), np.cov(rows.T, bias=True), rtol=1e-12)


def _check(vectors, found, components):
    """``vectors`` by id, all usable; the result must follow from the definitions."""
    x = {i: [math.floor(64 * float(c)) + 1_000_000 for c in v] for i, v in vectors.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), [sum(c) for c in zip(*fit.tolist(), strict=True)]
    covariance = np.cov((fit - 1_000_000).T, bias=True)
    rows = {(r.vec_id, r.component): r for r in found}
    assert len(rows) == len(x) * components
    whitened = np.array([[rows[i, c + 1].whitened for c in range(components)] for i in x])
    for i, v in x.items():
        assert rows[i, 1].deviation == sum((n * a - s) ** 2 for a, s in zip(v, sums, strict=True))
    first = {tuple(v): k for k, v in enumerate(x.values())}
    assert np.abs(np.cov(whitened[list(first.values())].T, bias=True) - np.eye(components)).max() < 1e-8
    some = rows[next(iter(x)), 1]
    assert some.n == n and some.identity_error < 1e-8
    variances = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    for c in range(components):
        assert rows[next(iter(x)), c + 1].explained == pytest.approx(variances[c] / variances.sum(), rel=1e-8)
    # Distances are kept by whitening with all components, so projections can be told from any rotation.
    centred = np.array(list(x.values())) - np.array(sums) / n
    back = np.linalg.lstsq(centred, whitened, rcond=None)[0] * np.sqrt(variances[:components])
    assert np.allclose(np.linalg.norm(back, axis=0), 1, atol=1e-6)


def test_odd_rows(spark):
    rng = np.random.default_rng(1)
    good = {i: v.astype(np.float32).tolist() for i, v in enumerate(rng.normal(size=(60, 5)))}
    good |= {100: good[3], 101: [50.0, -70.5, 0.0, 1e3, 3.25]}
    odd = [(200, None), (201, []), (202, [1.0, None, 1.0, 1.0, 1.0]), (203, [float("nan")] * 5), (204, [float("inf")] * 5), (205, [1.0, 2.0])]
    table = spark.createDataFrame(list(good.items()) + odd, SCHEMA).selectExpr("*", "1 x", "'a' place", "2 n").repartition(5)
    _check(good, whiten(table).collect(), 5)
    repeated = whiten(table.where("vec_id < 60").union(table.where("vec_id = 7")))
    assert repeated.where("vec_id = 7").count() == 10 and repeated.first().n == 60


def test_too_few_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)
    assert whiten(rows).count() == 0 == whiten(rows.limit(0)).count()
    two = whiten(rows.union(spark.createDataFrame([(3, [2.0, 5.0])], SCHEMA))).collect()
    assert sorted((r.vec_id, r.component, r.n, abs(round(r.whitened, 9)), r.explained) for r in two) == [(i, 1, 2, 1.0, 1.0) for i in (1, 2, 3)]


def test_huge_entries(spark):
    rows = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 1.0]), (3, [0.0, 2.0])], SCHEMA)
    found = whiten(rows).collect()
    assert {r.vec_id for r in found} == {1, 2, 3} and any(r.deviation is None for r in found)


def test_stored_embeddings(spark, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "embeddings.parquet")).select("vec_id", "embedding").collect()
    _check({i: v for i, v in rows if v}, whitened_embeddings(spark, sf0001).collect(), 16)
