"""Links between near copies of vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from saleslake.llm import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, node string, shards int"


def points(rng: np.random.Generator) -> np.ndarray:
    """Scattered vectors, a large group of near copies, a chain of neighbours, pairs, and one repeated vector."""
    scattered = rng.standard_normal((1400, 24))
    group = scattered[0] + 0.12 * rng.standard_normal((300, 24))
    chain = np.stack([np.cos(np.arange(40) * 0.25), np.sin(np.arange(40) * 0.25)], 1) @ rng.standard_normal((2, 24))
    pairs = scattered[100:300] + 0.1 * rng.standard_normal((200, 24))
    return np.vstack([scattered, group, chain, pairs, np.repeat(scattered[50:51], 60, 0), 7 * scattered[60:61]]).astype(np.float32)


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    near = vectors @ vectors.T >= 0.95
    lowest = np.arange(len(rows))
    while True:
        after = np.where(near, lowest, len(rows)).min(axis=1)
        if (after == lowest).all():
            return {rows[k][0]: (int(near[k].sum()) - 1, rows[lowest[k]][0]) for k in range(len(rows))}
        lowest = after


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(4096, 8192), (600, 700), (4096, 900)])
def test_equals_all_pairs(spark, monkeypatch, shard_rows, block_rows):
    monkeypatch.setattr(similar_vectors, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    vectors = points(rng)
    good = [(int(i), v.tolist()) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    good.sort()
    nan = float("nan")
    bad = [None, [0.0] * 24, [nan] * 24, [None] + [1.0] * 23, []]
    rows = good + good[:3] + [(10_000 + k, v) for k, v in enumerate(bad)]
    found = similar_vectors.link_similar_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert len(found) == len(good) + len(bad)
    true = expected(good) | {10_000 + k: (0, 10_000 + k) for k in range(len(bad))}
    assert all(r.kept == (r.component_id == r.vec_id) and r.n_links <= true[r.vec_id][0] for r in found)
    links, all_links = sum(r.n_links for r in found), sum(n for n, _ in true.values())
    assert links >= 0.98 * all_links and found[0].recall >= 0.98
    assert np.mean([r.component_id == true[r.vec_id][1] for r in found]) > 0.98


def test_few_vectors(spark):
    rows = [(5, [1.0, 0.0], "x", 1), (2, [2.0, 0.1], "x", 1), (3, [0.0, 1.0], "x", 1), (4, [1.0], "x", 1), (6, [3.0], "x", 1), (6, [0.0, 2.0], "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r)[:4] for r in similar_vectors.link_similar_vectors(table).collect())
    # Id 6 has two vectors, which belong to one group.
    assert found == [(2, 1, 2, True), (3, 1, 3, True), (4, 1, 3, False), (5, 1, 2, False), (6, 1, 3, False), (6, 1, 3, False)]
    assert similar_vectors.link_similar_vectors(table.limit(0)).collect() == []
