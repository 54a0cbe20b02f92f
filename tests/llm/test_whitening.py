"""Whitening against a full decomposition by NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from farfield.llm import whitening
from farfield.llm.whitening import Spectrum

SCHEMA = "vec_id long, embedding array<float>, label int"


def scatter(x: np.ndarray) -> np.ndarray:
    centred = x - x.mean(0)
    return centred.T @ centred


@pytest.mark.parametrize("kind", ["full", "low rank", "constant", "graded", "few", "repeated"])
def test_updates_keep_the_decomposition(kind):
    draw = np.random.default_rng(1)
    x = draw.normal(0, 30, (80, 12))
    if kind == "low rank":
        x = x[:, :3] @ draw.normal(0, 1, (3, 12))
    if kind == "constant":
        x[:, 5:] = 7
    if kind == "graded":
        x *= np.logspace(3, -1, 12)
    if kind == "few":
        x = x[:3]
    if kind == "repeated":
        x = np.repeat(np.eye(12), 4, 0) * 50
    x = np.round(x).astype(np.int64) + 1_000_000
    one, other = Spectrum(12), Spectrum(12)
    for row in x[: len(x) // 2]:
        one.add(row)
    for row in x[len(x) // 2 :]:
        other.add(row)
    one.merge(other)
    want = scatter(x)
    assert np.abs(one.vectors * one.values @ one.vectors.T - want).max() < 1e-11 * max(np.abs(want).max(), 1)
    assert np.abs(one.vectors.T @ one.vectors - np.eye(12)).max() < 1e-13


def test_components_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "VECTORS_EACH", 20)  # many spectra, combined in several rounds
    monkeypatch.setattr(whitening, "SPECTRA_EACH", 3)
    draw = np.random.default_rng(2)
    vectors = (draw.normal(0, 1, (300, 20)) * np.linspace(3, 0.5, 20)).astype(np.float32)
    vectors[200:] = vectors[0]  # one vector makes up a third of all rows
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [], 0), (902, [1.0, None] * 10, 0), (903, [float("nan")] * 20, 0), (904, [float("inf")] * 20, 0)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows + odd, SCHEMA)).orderBy("vec_id", "component").toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(scatter(distinct) / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
    assert found.vec_id.tolist() == np.repeat(np.arange(300), 16).tolist() and set(found.n) == {n}
    got = found.whitened.to_numpy().reshape(-1, 16)
    assert np.abs(got * np.sign(got[1]) - want * np.sign(want[1])).max() < 1e-8
    assert found.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(1), 16).tolist()
    assert np.allclose(found.explained.to_numpy()[:16], values[:16] / values.sum(), rtol=1e-9)
    assert found.identity_error.max() < 1e-9


def test_lengths_apart_and_nothing_that_varies(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [3.0, 1.0], 0), (3, [1.0, 2.0, 3.0], 0), (4, [2.0, 2.0, 5.0], 0), (5, [7.0], 0), (5, [7.0], 0)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, r.n, round(abs(r.whitened), 9)) for r in found) == [(i, 1, 2, 1.0) for i in (1, 2, 3, 4)]
    assert whitening.whitened_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
