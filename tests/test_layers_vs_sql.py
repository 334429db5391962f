"""Layer builds, gold tables and reports compared with their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from saleslake.operators import metrics_sql, reports_sql
from saleslake.plans import medallion, report_jobs
from saleslake.sources import feed, feed_sql

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_dir, duck

SCALE = "sf0.01"

CASES = [
    ("typed_order_rows", feed.typed_order_rows_job, feed_sql.TYPED_ORDER_ROWS_SQL, None),
    ("valid_order_rows", medallion.valid_order_rows_job, feed_sql.VALID_ORDER_ROWS_SQL, None),
    ("quarantine_invalid_rows", medallion.quarantine_invalid_rows_job, feed_sql.QUARANTINE_INVALID_ROWS_SQL, None),
    ("build_silver", medallion.build_silver_job, feed_sql.BUILD_SILVER_SQL, "ingestion_timestamp"),
    ("product_summary", medallion.product_summary_job, metrics_sql.PRODUCT_SUMMARY_SQL, None),
    ("region_summary", medallion.region_summary_job, metrics_sql.REGION_SUMMARY_SQL, None),
    ("region_kpi", medallion.region_kpi_job, metrics_sql.REGION_KPI_SQL, None),
    ("store_performance", medallion.store_performance_job, metrics_sql.STORE_PERFORMANCE_SQL, None),
    ("top_products", medallion.top_products_job, metrics_sql.TOP_PRODUCTS_SQL, None),
    ("build_gold", medallion.build_gold_job, metrics_sql.BUILD_GOLD_SQL, None),
    ("partition_counts", medallion.partition_counts_job, metrics_sql.PARTITION_COUNTS_SQL, None),
    ("revenue_share", medallion.revenue_share_job, reports_sql.REVENUE_SHARE_SQL, None),
    ("ranked_products_report", medallion.ranked_products_report_job, reports_sql.RANKED_PRODUCTS_REPORT_SQL, None),
    ("top_stores", medallion.top_stores_job, reports_sql.TOP_STORES_SQL, None),
    ("top_kpi_rows_from_files", medallion.top_kpi_rows_from_files_job, reports_sql.TOP_KPI_ROWS_FROM_FILES_SQL, None),
    ("grand_totals", report_jobs.grand_totals_job, metrics_sql.GRAND_TOTALS_SQL, None),
    ("top_store_per_region", report_jobs.top_store_per_region_job, reports_sql.TOP_STORE_PER_REGION_SQL, None),
    ("store_revenue_share", report_jobs.store_revenue_share_job, reports_sql.STORE_REVENUE_SHARE_SQL, None),
    ("product_revenue_share", report_jobs.product_revenue_share_job, reports_sql.PRODUCT_REVENUE_SHARE_SQL, None),
    ("monthly_region_revenue", report_jobs.monthly_region_revenue_job, reports_sql.MONTHLY_REGION_REVENUE_SQL, None),
    ("top_products_per_region", report_jobs.top_products_per_region_job, reports_sql.TOP_PRODUCTS_PER_REGION_SQL, None),
    ("store_region_conflicts", report_jobs.store_region_conflicts_job, reports_sql.STORE_REGION_CONFLICTS_SQL, None),
    ("layer_counts", report_jobs.layer_counts_job, metrics_sql.LAYER_COUNTS_SQL, None),
    ("revenue_reconciliation", report_jobs.revenue_reconciliation_job, metrics_sql.REVENUE_RECONCILIATION_SQL, None),
    ("register_gold_tables", medallion.register_gold_tables_job, metrics_sql.REGISTER_GOLD_TABLES_SQL, None),
    ("store_daily_revenue", report_jobs.store_daily_revenue_job, reports_sql.STORE_DAILY_REVENUE_SQL, None),
    ("quarantine_reasons_by_file", report_jobs.quarantine_reasons_by_file_job, feed_sql.QUARANTINE_REASONS_BY_FILE_SQL, None),
]

# Queries that write nothing, also checked on the small table with nulls,
# repeated rows and repeated keys.
LAZY = [c for c in CASES if c[1].__module__.endswith("report_jobs") and c[0] not in ("layer_counts", "revenue_reconciliation")] + [
    ("typed_order_rows", feed.typed_order_rows_job, feed_sql.TYPED_ORDER_ROWS_SQL, None),
    ("valid_order_rows", medallion.valid_order_rows_job, feed_sql.VALID_ORDER_ROWS_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,skip", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, lake_dir, name, job, sql, skip):
    df = job(spark, data_dir(SCALE))
    cols = [c for c in df.columns if c != skip]
    expected = duck_rows(duck(SCALE), sql, cols)
    assert_same_rows(spark_rows(df, cols), expected)


@pytest.mark.parametrize("name,job,sql,skip", LAZY, ids=[c[0] for c in LAZY])
def test_query_matches_reference_sql_on_odd_rows(spark, name, job, sql, skip):
    df = job(spark, data_dir("odd"))
    expected = duck_rows(duck("odd"), sql, df.columns)
    assert_same_rows(spark_rows(df), expected)
