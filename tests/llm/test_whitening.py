"""Whitened embeddings against an eigenvalue decomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from sensorlake.llm import jobs
from sensorlake.llm.whitening import whitened


def _plain(vectors, components):
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = (n * fit - total) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1], directions[:, ::-1][:, :components]
    return n, ((n * x - total) ** 2).sum(axis=1), (n * x - total) / n @ directions / np.sqrt(variances[:components]), variances[:components] / variances.sum()


def _compare(rows, ids, vectors, components):
    n, deviation, values, explained = _plain(vectors, components)
    assert len(rows) == len(ids) * components and {r["n"] for r in rows} == {n}
    found = {(r["vec_id"], r["component"]): r for r in rows}
    got = np.array([[found[k, c + 1]["whitened"] for c in range(components)] for k in ids])
    assert np.abs(got * np.sign((got * values).sum(axis=0)) - values).max() < 1e-8
    assert [int(found[k, 1]["deviation"]) for k in ids] == deviation.tolist()
    assert [found[ids[0], c + 1]["explained"] for c in range(components)] == pytest.approx(explained, rel=1e-9)
    assert len({r["identity_error"] for r in rows}) == 1 and rows[0]["identity_error"] < 1e-9


def test_whole_table(spark, sf001):
    table = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    _compare(jobs.whitened_embeddings(spark, sf001).collect(), list(table), list(table.values()), 16)


def test_odd_vectors(spark):
    """Nulls, non-finite entries, another length and copies; ill-conditioned columns of which one never varies."""
    rng = np.random.default_rng(2)
    usable = (rng.normal(size=(60, 5)) * [1000, 10, 1, 0.1, 0] + [0, 5, -7, 1, 3]).tolist()
    usable += usable[:7]
    bad = [None, [], [None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf"), 1.0, 1.0, 1.0, 1.0], [1.0, 2.0]]
    rows = [(k, v, "x") for k, v in enumerate(usable + bad)]
    found = whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(5)).collect()
    _compare(found, list(range(len(usable))), usable, 4)


def test_exact_deviation_beyond_64_bits(spark):
    vectors = [[3e9, 1.0], [-5e9, 0.0], [0.5, 2.0]]
    found = whitened(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    x = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in vectors]
    total = [sum(c) for c in zip(*x)]
    assert {r["vec_id"]: int(r["deviation"]) for r in found} == {k: sum((3 * c - t) ** 2 for c, t in zip(v, total)) for k, v in enumerate(x)}


def test_nothing_that_differs(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitened(rows).count() == 0 and whitened(rows.limit(0)).count() == 0
