"""Stored layers: reconciliation, catalog tables, period slices, saved reports and plan shapes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from saleslake.operators import metrics_sql
from saleslake.plans import medallion, quality_jobs, report_jobs
from saleslake.sources import feed_sql, layers

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_dir, duck, run_lake

SCALE = "sf0.01"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciliation_checks_all_hold(spark, lake_dir):
    rows = report_jobs.revenue_reconciliation_job(spark, data_dir(SCALE)).collect()
    assert {r["check"] for r in rows} == {
        "rows_valid_plus_invalid", "bronze_equals_valid", "silver_ids_unique", "product_revenue",
        "store_revenue", "product_orders", "store_orders", "store_units",
    }
    assert all(r["ok"] for r in rows), rows


def test_register_gold_tables_survives_reregistering(spark, lake_dir):
    first = {r["table_name"]: r["rows"] for r in medallion.register_gold_tables_job(spark, data_dir(SCALE)).collect()}
    expected = dict(duck_rows(duck(SCALE), metrics_sql.BUILD_GOLD_SQL))
    assert first == expected
    lake = run_lake(lake_dir)
    again = {r["table_name"]: r["rows"] for r in medallion.register_gold_tables(spark, lake).collect()}
    assert again == expected
    assert os.path.isdir(lake.gold("store_performance"))
    parts = spark.sql("SHOW PARTITIONS store_performance").count()
    assert parts == spark.table("store_performance").select("Region").distinct().count()


def test_period_slice_reads_only_its_partition(spark, lake_dir):
    df = report_jobs.period_slice_job(spark, data_dir(SCALE), "2025", "03")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters: [" in plan
    assert "year#" in plan and "= 2025" in plan
    cols = [c for c in layers.SILVER_SCHEMA.fieldNames() if c != "ingestion_timestamp"]
    sql = feed_sql.BUILD_SILVER_SQL + " WHERE year = '2025' AND month = '03'"
    assert_same_rows(spark_rows(df, cols), duck_rows(duck(SCALE), sql, cols))
    assert dict(df.dtypes)["month"] == "string"
    none = medallion.period_slice(spark, run_lake(lake_dir), "1999", "01")
    assert none.count() == 0


def test_quality_report_saved_as_json(spark, lake_dir):
    row = quality_jobs.quality_audit_job(spark, data_dir(SCALE)).collect()[0]
    lake = run_lake(lake_dir)
    files = [f for f in os.listdir(lake.quality) if f.endswith(".json")]
    assert files
    saved = spark.read.json(lake.quality).collect()
    assert len(saved) == 1 and saved[0]["dataset"] == "order_rows"
    assert saved[0]["total_records"] == row["total_records"]


def test_quarantine_is_written_and_complements_bronze(spark, lake_dir):
    bronze = medallion.build_bronze_job(spark, data_dir(SCALE))
    quarantine = spark.read.parquet(run_lake(lake_dir).quarantine)
    raw = duck(SCALE).execute("WITH " + feed_sql.TYPED_ROWS_CTE + " SELECT count(*) FROM typed").fetchall()[0][0]
    assert bronze.count() + quarantine.count() == raw
    assert quarantine.filter(F.size("reasons") == 0).count() == 0


def test_hot_keys_are_combined_before_the_shuffle(spark):
    rows = spark.read.parquet(os.path.join(data_dir(SCALE), "order_rows.parquet"))
    from saleslake.operators import quality
    from saleslake.sources import feed

    score_plan = quality.quality_score(feed.typed_rows(rows))._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in score_plan and "SortAggregate(key=[OrderID" not in score_plan
    silver_plan = _plan(medallion.lazy_silver(rows))
    assert silver_plan.count("WindowGroupLimit") >= 2
