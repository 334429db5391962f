"""Whitening against an eigenvalue decomposition of the whole matrix."""

from __future__ import annotations

import numpy as np

from saleslake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, _part int"


def table(spark, folder, vectors):
    rows = [(i, v, "w", 1) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_equals_one_decomposition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 2)
    rng = np.random.default_rng(3)
    points = (rng.standard_normal((700, 12)) * np.linspace(1, 3, 12) @ rng.standard_normal((12, 12))).astype(np.float32)
    points[:200] = points[0]
    odd = [None, [], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.0] * 11, [1.0]]
    got = whitening.whitened_embeddings(spark, table(spark, tmp_path, points.tolist() + odd)).toPandas()

    x = np.floor(1024 * points.astype(float)).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(got) == 8 * n and (got.n == n).all()
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((found * expected).sum(axis=0))
    np.testing.assert_allclose(found, expected * signs, atol=1e-8)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert got.groupby("vec_id").deviation.first().tolist() == deviation.tolist()
    np.testing.assert_allclose(got.groupby("component").explained.first(), values[::-1][:8] / values.sum(), rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-8


def test_without_variance(spark, tmp_path):
    assert whitening.whitened_embeddings(spark, table(spark, tmp_path / "equal", [[1.0, 2.0]] * 3)).collect() == []
    assert whitening.whitened_embeddings(spark, table(spark, tmp_path / "none", [None])).collect() == []
    line = whitening.whitened_embeddings(spark, table(spark, tmp_path / "line", [[0.0, 0.0], [1.0, 1.0]])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in line) == [(0, 1, 1.0), (1, 1, 1.0)]


def test_keeps_other_columns(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0], "a", 7), (2, [2.0, 0.0], "b", 8)], "vec_id long, v array<double>, note string, _row int")
    found = whitening.whiten(rows, "v", 1)
    assert found.rows.columns == ["vec_id", "v", "note", "whitened"]
    assert {r.note: len(r.whitened) for r in found.rows.collect()} == {"a": 1, "b": 1}
