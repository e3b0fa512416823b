"""Whitening against a direct eigendecomposition."""

import math

import numpy as np
import pytest

from abode.llm import whitening

RNG = np.random.default_rng(5)
TURN = np.linalg.qr(RNG.normal(size=(40, 40)))[0]


@pytest.mark.parametrize("values", [
    np.linspace(1, 3e4, 40), np.concatenate([np.full(10, 5.0), 5 + 1e-9 * np.arange(10), 10.0 + np.arange(20)]),
    5 + 1e-13 * np.arange(40), 10.0 ** -np.arange(40), np.zeros(40),
], ids=["apart", "clusters", "nearly equal", "falling", "none"])
def test_eigenvectors_are_right_to_double_precision(values):
    matrix = TURN * values @ TURN.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.components(matrix)
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(found - np.linalg.eigvalsh(matrix)[::-1]).max() <= 1e-14 * size
    assert np.abs(matrix @ vectors - vectors * found).max() <= 2e-15 * size
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() <= 2e-15


def test_products_have_more_digits_than_doubles():
    a, b = RNG.normal(size=(2, 30, 30)).astype(whitening._WIDE) / 3
    assert np.abs(whitening.product(a, b) - a @ b).max() < 1e-17


def plain(vectors, count):
    x = np.array(vectors, object)
    n, sums = len(x), x.sum(axis=0)
    centred = ((n * x - sums) / n).astype(float)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    return centred @ directions[:, ::-1][:, :count] / np.sqrt(values[::-1][:count]), ((n * x - sums) ** 2).sum(axis=1), values[::-1] / values.sum()


def test_vectors_are_whitened(spark, tmp_path):
    clean = (RNG.normal(size=(300, 12)) * np.arange(1, 13) / 20).astype(np.float32).tolist()
    odd = [None, [None] + clean[0][1:], [math.nan] + clean[0][1:], [math.inf] + clean[0][1:], clean[0][:5], []]
    rows = [(i, v, "x") for i, v in enumerate(clean + odd)] + [(7, clean[7], "x"), (None, clean[8], "x")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    fitted = [*enumerate(clean), (7, clean[7]), (None, clean[8])]
    whole = [[math.floor(1024 * c) + 100_000 for c in v] for _, v in fitted]
    want, deviation, share = plain(whole, 8)
    assert len(got) == 8 * len(fitted)
    first = {(r.vec_id, r.component): r for r in got}
    values = np.array([[first[i, k + 1].whitened for k in range(8)] for i, _ in fitted])
    assert np.abs(np.abs(values) - np.abs(want)).max() < 1e-10
    assert np.allclose(values * np.sign((values * want).sum(axis=0)), want, atol=1e-10)
    assert [first[i, 1].deviation for i, _ in fitted] == deviation.tolist()
    assert all(r.n == len(fitted) and r.identity_error < 1e-9 and abs(r.explained - share[r.component - 1]) < 1e-12 for r in got)


def test_equal_and_missing_vectors(spark, tmp_path):
    """Without any variance no direction can be scaled, so values are null."""
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    same.write.parquet(f"{tmp_path}/same/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, f"{tmp_path}/same").collect()
    assert len(got) == 10 and all(r.whitened is None and r.deviation == 0 and r.identity_error is None for r in got)
    same.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/none").count() == 0


def test_large_numbers_stay_exact(spark):
    rows = [[10**9 * i, 3 * 10**8 - i * i] for i in range(1, 40)]
    vectors = spark.createDataFrame([(v,) for v in rows], "vector array<long>")
    model = whitening.fit_whitening(vectors, 2)
    got = {tuple(r.vector): r for r in whitening.whiten(vectors, model).collect()}
    _, deviation, _ = plain(rows, 2)
    assert model.sums == [sum(c) for c in zip(*rows)]
    for v, d in zip(rows, deviation.tolist()):
        assert got[tuple(v)].deviation == (d if d < 2**63 else None)
