"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from saleslake.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, vector string, ids int"


def brute_force(rows: list[tuple], query: tuple, most: int) -> list[tuple[float, int]]:
    own = np.array(query[1], np.float32).astype(float)
    pairs = {(-float(np.array(v, np.float32).astype(float) @ own), i) for i, v, *_ in rows if i != query[0]}
    return sorted(pairs)[:most]


def test_recall_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 500)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 60)
    rng = np.random.default_rng(1)
    middles = rng.standard_normal((30, 24))
    points = middles[rng.integers(0, 30, 4000)] + 0.5 * rng.standard_normal((4000, 24))
    points[:300] = points[0]  # one very common vector
    good = [(i, p.tolist(), "v", 1) for i, p in enumerate(points)]
    good.append(good[40])
    nan, inf = float("nan"), float("inf")
    bad = [(10_000, None), (10_020, [0.0] * 24), (10_040, [nan] * 24), (10_060, [inf] + [1.0] * 23), (10_080, [None] + [1.0] * 23)]
    vectors = spark.createDataFrame(good + [(*b, "v", 1) for b in bad], SCHEMA)
    found: dict[int, list] = {}
    for r in nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, []).append(r)
    queries = {g[0]: g for g in good if g[0] % 20 == 0}
    assert found.keys() == queries.keys()
    hits = 0
    for i, rows in found.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 21))
        assert all((-a.score, a.vec_id) < (-b.score, b.vec_id) for a, b in zip(rows, rows[1:]))
        expected = brute_force(good, queries[i], 20)
        hits += len({r.vec_id for r in rows} & {v for _, v in expected})
    assert hits / (20 * len(found)) > 0.95


def test_few_candidates(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0], "v", 1), (1, [0.5, 1.0], "v", 1), (2, [-1.0, 0.0], "v", 1), (3, [1.0], "v", 1)], SCHEMA)
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id = 0")).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 0.5), (2, 2, -1.0)]
    assert nearest.nearest_neighbours(vectors.limit(0), vectors).collect() == []
