"""Whitening against an eigendecomposition of the covariance."""

import numpy as np
import pytest

from nocturne.llm import whitening


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1.0) for i, v in enumerate(rows)],
                                 "vec_id long, embedding array<float>, x string, n double")


@pytest.fixture(scope="module")
def samples():
    dice = np.random.default_rng(5)
    mixed = dice.normal(size=(300, 12)) @ dice.normal(size=(12, 12)) * 3
    dependent = np.column_stack([mixed[:, :4], mixed[:, :3], np.full(300, 2.5)])
    return {"full": mixed, "dependent and constant": dependent, "fewer rows than dimensions": mixed[:5],
            "repeated rows": np.repeat(mixed[:20], 9, axis=0)}


@pytest.mark.parametrize("name", ["full", "dependent and constant", "fewer rows than dimensions", "repeated rows"])
def test_components_equal_the_eigenvectors(spark, samples, name):
    rows = samples[name].astype(np.float32)
    odd = [None, [], [None] * rows.shape[1], [float("nan")] * rows.shape[1], [float("inf")] * rows.shape[1]]
    got = whitening.whiten_embeddings(_vectors(spark, rows.tolist() + odd), components=6).toPandas()

    x = np.floor(rows.astype(float) * 64)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)
    kept = min(6, int((values > values.max() * 1e-10).sum()))
    values, vectors = values[order], vectors[:, order[:kept]]
    want = centred @ vectors / np.sqrt(values[:kept])

    assert len(got) == len(rows) * kept
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    sign = np.sign((white * want).sum(axis=0))
    assert np.abs(white * sign - want).max() < 1e-6
    assert np.abs(white.T @ white / len(x) - np.eye(kept)).max() < 1e-6
    assert got.identity_error.max() < 1e-6
    shares = got.groupby("component").explained.first().to_numpy()
    assert shares == pytest.approx(values[:kept] / values.sum(), rel=1e-6)
    whole = x.astype(int)
    far = ((len(x) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert (got.deviation == far[got.vec_id]).all()


def test_nothing_to_whiten(spark):
    for rows in ([], [None], [[1.0, 2.0]] * 4):
        assert whitening.whiten_embeddings(_vectors(spark, rows)).count() == 0


def test_different_lengths_are_an_error(spark):
    with pytest.raises(Exception, match="same length"):
        whitening.whiten_embeddings(_vectors(spark, [[1.0, 2.0], [1.0], [3.0, 4.0]]))
