"""Whitened components against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from matchlog.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, component int"


def test_eigenpairs_equal_a_direct_decomposition():
    rng = np.random.default_rng(3)
    for size, equal in ((1, 0), (5, 0), (40, 0), (40, 6)):
        turned, _ = np.linalg.qr(rng.standard_normal((size, size)))
        values = np.sort(rng.random(size) * 10)[::-1]
        values[:equal] = values[0] if equal else 0
        if not equal:
            values = np.sort(rng.random(size) * 10)[::-1]
        matrix = (turned * values) @ turned.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.largest_eigenpairs(matrix, 16)
        assert np.allclose(found, np.sort(values)[::-1][:16], rtol=1e-12)
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
        assert whitening.count_above(matrix, values[size // 2] - 1e-6) == (values > values[size // 2] - 1e-6).sum()


def test_whitened_rows_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((60, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "text", 1) for i, v in enumerate(data)] + [(100 + i, data[0].tolist(), None, None) for i in range(30)]
    rows += [(200, None, "", 0), (201, [1.0, None, 1.0, 1.0, 1.0, 1.0], "", 0), (202, [float("nan")] * 6, "", 0), (203, [1.0], "", 0),
             (204, [], "", 0), (205, [float("inf")] * 6, "", 0)]
    out = whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA), components=3).toPandas()
    x = np.floor(64 * data.astype(np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(out) == 90 * 3 and set(out["n"]) == {n} and out["identity_error"].max() < 1e-9
    for k in range(3):
        part = out[out["component"] == k + 1].set_index("vec_id")
        direct = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        got = part["whitened"].loc[range(n)].to_numpy()
        assert np.allclose(got, direct, atol=1e-9) or np.allclose(got, -direct, atol=1e-9)
        assert part["explained"].iloc[0] == pytest.approx(values[-1 - k] / values.sum())
        assert part["whitened"].loc[range(100, 130)].nunique() == 1
        assert part["deviation"].loc[range(n)].tolist() == np.square(n * x - sums).sum(axis=1).tolist()


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)], SCHEMA)
    assert whitening.whitened_embeddings(same).count() == 0
    assert whitening.whitened_embeddings(same.limit(0)).count() == 0
