"""Audit edge cases: missing columns, empty input and clean data."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from saleslake.config import materialize, stage
from saleslake.operators import quality
from saleslake.schemas import ORDER_COLUMNS, ORDER_ROWS_SCHEMA
from saleslake.sources import feed

from .conftest import data_dir

T0 = dt.datetime(2025, 2, 1, 8, 0)
F1 = "raw/sales/year=2025/month=01/pos_export_t.csv"


def _audit(spark, rows, present):
    cells = feed.typed_rows(rows)
    return quality.quality_audit(cells, present, "order_rows", T0).collect()[0]


def test_missing_column_is_critical_and_skips_its_checks(spark):
    # Rows made up for the test; the Quantity column is absent from the feed.
    rows = spark.createDataFrame(
        [("1", "2025-01-02", "North", "3", "Laptop", "", "0", F1, 2, T0)], ORDER_ROWS_SCHEMA
    )
    present = [c for c in ORDER_COLUMNS if c != "Quantity"]
    row = _audit(spark, rows.withColumn("Quantity", F.lit(None).cast("string")), present)
    checks = {(i["check"], i["column"]) for i in row["issues"]}
    assert ("MISSING_COLUMNS", "Quantity") in checks
    assert not any(c in ("INVALID_QUANTITY", "NON_POSITIVE_REVENUE") for c, _ in checks)
    assert ("INVALID_UNIT_PRICE", "UnitPrice") in checks
    assert row["data_quality_score"] is None and row["valid_records"] is None
    assert row["checks_failed"] + row["checks_passed"] == 9


def test_empty_input_has_no_score(spark):
    rows = spark.createDataFrame([], ORDER_ROWS_SCHEMA)
    row = _audit(spark, rows, list(ORDER_COLUMNS))
    assert row["total_records"] == 0 and row["data_quality_score"] is None
    assert row["issues"] == [] and row["checks_passed"] == 9


def test_clean_rows_score_one_hundred(spark):
    # Rows made up for the test: three clean orders.
    rows = spark.createDataFrame(
        [(str(i), "2025-01-0%d" % i, "North", "3", "Laptop", "1", "10.00", F1, i + 1, T0) for i in (1, 2, 3)],
        ORDER_ROWS_SCHEMA,
    )
    row = _audit(spark, rows, list(ORDER_COLUMNS))
    assert row["data_quality_score"] == "100.0%" and row["issues"] == [] and row["checks_failed"] == 0
    card = {r["metric"]: (r["value"], r["status"]) for r in quality.quality_scorecard(feed.typed_rows(rows)).collect()}
    assert card["Quality Score"] == ("100.0%", "PASS") and card["Null Values"] == ("0", "PASS")
    assert len(card) == 11


def test_first_row_of_a_repeated_id_decides_even_when_invalid(spark):
    # Rows made up for the test: order 7 first lands with a zero quantity,
    # then valid; neither counts as valid, and both count as duplicates.
    rows = spark.createDataFrame(
        [
            ("7", "2025-01-02", "North", "3", "Laptop", "0", "10.00", F1, 2, T0),
            ("7", "2025-01-02", "North", "3", "Laptop", "1", "10.00", F1, 3, T0),
            ("8", "2025-01-02", " \tsouth ", "3", "Laptop", "1", "10.00", F1, 4, T0),
        ],
        ORDER_ROWS_SCHEMA,
    )
    score = quality.quality_score(feed.typed_rows(rows)).collect()[0]
    assert (score["total_records"], score["valid_records"], score["score"]) == (3, 1, 33.33)
    dup = quality.check_duplicates(feed.typed_rows(rows)).collect()[0]
    assert dup["count"] == 2 and dup["sample_ids"] == [7]


def test_reduced_cells_give_the_same_audit(spark):
    rows = spark.read.parquet(os.path.join(data_dir("odd"), "order_rows.parquet"))
    cells = materialize(feed.typed_rows(rows))
    reduced = stage(quality.audit_cells(cells), "audit_cells")
    assert "source_file" not in reduced.columns
    audit = lambda c: quality.quality_audit(c, list(ORDER_COLUMNS), "order_rows", T0).collect()
    assert audit(reduced) == audit(cells)
    assert quality.quality_scorecard(reduced).collect() == quality.quality_scorecard(cells).collect()
