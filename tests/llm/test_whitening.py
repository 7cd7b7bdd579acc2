"""Whitening against a plain eigendecomposition, on made-up vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from dropledger.llm import whitening
from dropledger.llm.whitening import fit_whitening, identity_error, scaled_vectors, whiten


@pytest.fixture(scope="module")
def table(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    return spark.createDataFrame(rows + [(900 + i, v, "odd") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, whitened string")


def test_equals_eigendecomposition(spark, table):
    scaled = scaled_vectors(table)
    assert scaled.count() == 200
    different = scaled.select("x").distinct()
    fitted = fit_whitening(different)
    x = np.array([r.x for r in scaled.orderBy("vec_id").collect()])
    own = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(own.T, bias=True))
    assert fitted.n == len(own) == 161
    assert np.allclose(fitted.scatter / fitted.n**2, values[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(fitted.components * vectors.T[::-1][:4], 1)), 1, atol=1e-12)
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    assert identity_error(whiten(different, fitted), 4) < 1e-12

    rows = whiten(scaled.select("vec_id", "x"), fitted).orderBy("vec_id").collect()
    wanted = ((x - own.mean(0)) @ fitted.components.T) / np.sqrt(values[::-1][:4])
    assert np.allclose([r.whitened for r in rows], wanted, atol=1e-9)
    sums = own.sum(0).tolist()
    assert [int(r.deviation) for r in rows] == [sum((len(own) * v - s) ** 2 for v, s in zip(row, sums, strict=True)) for row in x.tolist()]


def test_polynomial_and_roots_of_repeated_values(spark):
    turned = np.array([[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 0]], object)
    polynomial = whitening.characteristic_polynomial(spark, turned)
    assert polynomial == [0, -9, 15, -7, 1]
    roots = [Fraction(a, 1 << b) for a, b in whitening.largest_roots(polynomial, 4, 7)]
    assert [round(float(r), 12) for r in roots] == [3, 3, 1]


def test_large_numbers_stay_exact(spark):
    rows = [([2**40 + i, -(2**40) * i],) for i in range(5)]
    n, sums, scatter = whitening.scatter_matrix(spark.createDataFrame(rows, "x array<long>"))
    assert (n, sums) == (5, [5 * 2**40 + 10, -10 * 2**40])
    assert scatter.tolist() == [[50, -50 * 2**40], [-50 * 2**40, 50 * 2**80]]


def test_no_variance_gives_no_components(spark, table):
    for rows in (table.limit(0), table.where("vec_id = 1")):
        scaled = scaled_vectors(rows).select("vec_id", "x")
        fitted = fit_whitening(scaled.select("x"))
        assert len(fitted.scatter) == 0
        assert identity_error(whiten(scaled, fitted), 0) == 0
        assert [r.whitened for r in whiten(scaled, fitted).collect()] == [[]] * scaled.count()
