"""Targets against a plain water-filling loop, and what the mix takes against the targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from saleslake.llm.mixing import mix_sources, mixing_plan

SCHEMA = "doc_id long, text string, source string, target string, whole int"


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    free, capped, total = set(names), {}, sum(sizes.values())
    while True:
        level = (total - sum(capped.values())) / sum(weight[s] for s in free) if free else 0
        over = {s for s in free if weight[s] * level > 3 * sizes[s]}
        if not over:
            return capped | {s: weight[s] * level for s in free}
        capped |= {s: 3.0 * sizes[s] for s in over}
        free -= over


def made_up_documents(n: int) -> list[tuple]:
    rng = random.Random(11)
    names = ["a", "b", "B", "é", None, "tiny", "z"]
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), rng.choices(names, [9, 30, 2, 10, 5, 0.2, 4])[0], "t", 1) for i in range(n)]
    return rows + [(n, None, "a", "t", 1), (n + 1, "", "only empty", "t", 1), (n + 2, "x " * 20_000, "b", "t", 1), rows[3]]


def test_plan_meets_the_targets(spark):
    rows = made_up_documents(3000)
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing_plan(docs).collect()
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    targets, taken = expected_targets(sizes), Counter()
    assert len(plan) == len(rows)
    for r in plan:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken in {r.size * k for k in range(4)}
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(2, 0.01 * target), (source, taken[source], target)
    again = mixing_plan(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in plan)

    mixed = Counter(r.doc_id for r in mix_sources(docs).collect())
    copies = defaultdict(int)
    for r in plan:
        copies[r.doc_id] += r.taken // r.size if r.size else 0
    assert {k: v for k, v in copies.items() if v} == {k: v for k, v in mixed.items() if k in copies and copies[k]}


def test_sources_with_one_long_text(spark):
    """One text holds most words of each source, and may be longer than what its source has to give."""
    rows = [(s * 1000 + k, "w " * (10 if k else 10_000), f"s{s:02}", "t", 1) for s in range(60) for k in range(301)]
    taken, target = Counter(), {}
    for r in mixing_plan(spark.createDataFrame(rows, SCHEMA)).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert {s: taken[s] for s in target if abs(taken[s] - target[s]) > max(10, 0.05 * target[s])} == {}


def test_longer_texts_do_not_crowd_out_others(spark):
    """Within a source, texts of every size are taken about as often as the source's target asks for."""
    rng = random.Random(5)
    rows = [(i, "w " * rng.choice([3, 40, 700]), "ab"[i % 2], "t", 1) for i in range(4000)]
    copies = defaultdict(list)
    for r in mixing_plan(spark.createDataFrame(rows, SCHEMA)).collect():
        copies[r.source, r.size].append((r.taken / r.size, r.target / r.source_size))
    for found in copies.values():
        assert sum(c for c, _ in found) / len(found) == pytest.approx(found[0][1], abs=0.06)


def test_columns_stay_and_empty_table(spark):
    docs = spark.createDataFrame(made_up_documents(30), SCHEMA)
    assert mix_sources(docs).columns == docs.columns
    clashing = docs.withColumnsRenamed({"target": "_copy", "whole": "cut"})
    assert mix_sources(clashing).count() == mix_sources(docs).count()
    assert mix_sources(docs.limit(0)).collect() == [] == mixing_plan(docs.limit(0)).collect()
