"""Patterns in silver, peaks of load runs and value repairs compared with reference SQL and hand-written values."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from saleslake.operators import line_moves, quality, sales_patterns
from saleslake.plans import quality_jobs, report_jobs
from saleslake.schemas import ORDER_ROWS_SCHEMA
from .conftest import data_dir


def test_repairs_of_misspelt_values(spark):
    values = [("Region", " NORTH ", 0, "North"), ("Region", "Nort", 1, "North"), ("Region", "Еast", 1, "East"), ("Region", "est", 1, None),
              ("Region", "Nowhere", 5, None), ("Region", None, None, None)]
    counts = spark.createDataFrame([(c, v, 2) for c, v, *_ in values], "column string, value string, rows long")
    found = {r.value: (r.distance, r.suggestion) for r in quality.value_repairs(counts).collect()}
    assert found == {v: (d, s) for _, v, d, s in values if v is not None}


def test_repairs_cover_all_failing_values(spark):
    repairs = quality_jobs.value_repairs_job(spark, data_dir("odd")).collect()
    counts = quality_jobs.invalid_value_counts_job(spark, data_dir("odd")).where("value is not null").collect()
    assert {(r.column, r.value, r.rows) for r in repairs} == {(r.column, r.value, r.rows) for r in counts}


def slow_common_order(one: list, other: list) -> int:
    lengths = [0] * (len(other) + 1)
    for x in one:
        before = 0
        for k, y in enumerate(other, 1):
            before, lengths[k] = lengths[k], before + 1 if x == y else max(lengths[k], lengths[k - 1])
    return lengths[-1]


def test_row_moves_equal_a_slow_alignment(spark):
    rng, rows, expected = random.Random(4), [], {}
    for k in range(12):
        old = [str(rng.randrange(12 if k % 2 else 400)) for _ in range(40)]
        new = old[:]
        if k == 0:
            new.insert(7, "new")
        for _ in range(k):
            new.insert(rng.randrange(len(new)), new.pop(rng.randrange(len(new))) if rng.random() < 0.6 else rng.choice(["x", None, ""]))
        both = sum(min(old.count(x), new.count(x)) for x in set(old))
        kept = slow_common_order(old, new)
        expected[f"f{k}"] = (kept, both - kept, len(new) - both, len(old) - both)
        for day, ids in ((1, ["gone"] * 5), (2, old), (3, new)):
            rows += [(x, None, "North", "1", "Tablet", "1", "1", f"f{k}", 2 + n, dt.datetime(2025, 1, day)) for n, x in enumerate(ids)]
    rows += rows[:50] + [("1", None, None, None, None, None, None, "once", 2, dt.datetime(2025, 1, 1))]
    found = line_moves.redelivery_row_moves(spark.createDataFrame(rows, ORDER_ROWS_SCHEMA).repartition(5)).collect()
    assert {r.source_file: (r.kept, r.moved, r.added, r.removed) for r in found} == expected
    assert expected["f0"] == (40, 0, 1, 0)
    assert all(r.previous_delivered_at.day == 2 and r.latest_delivered_at.day == 3 for r in found)


def test_no_baskets_and_no_orders(spark):
    silver = report_jobs._silver(spark, data_dir("odd")).limit(0)
    for report in (sales_patterns.products_bought_together, sales_patterns.store_outage_spells, sales_patterns.revenue_cube):
        assert report(silver).collect() == []
