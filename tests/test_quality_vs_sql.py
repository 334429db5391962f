"""Data-quality checks and scores compared with their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from saleslake.operators import quality_sql
from saleslake.plans import quality_jobs

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_dir, duck

SCALE = "sf0.01"

CASES = [
    ("check_nulls", quality_jobs.check_nulls_job, quality_sql.CHECK_NULLS_SQL),
    ("check_quantity", quality_jobs.check_quantity_job, quality_sql.CHECK_QUANTITY_SQL),
    ("check_price", quality_jobs.check_price_job, quality_sql.CHECK_PRICE_SQL),
    ("check_region", quality_jobs.check_region_job, quality_sql.CHECK_REGION_SQL),
    ("check_duplicates", quality_jobs.check_duplicates_job, quality_sql.CHECK_DUPLICATES_SQL),
    ("check_dates", quality_jobs.check_dates_job, quality_sql.CHECK_DATES_SQL),
    ("check_products", quality_jobs.check_products_job, quality_sql.CHECK_PRODUCTS_SQL),
    ("check_revenue", quality_jobs.check_revenue_job, quality_sql.CHECK_REVENUE_SQL),
    ("check_columns", quality_jobs.check_columns_job, quality_sql.CHECK_COLUMNS_SQL),
    ("quality_score", quality_jobs.quality_score_job, quality_sql.QUALITY_SCORE_SQL),
    ("quality_by_period", quality_jobs.quality_by_period_job, quality_sql.QUALITY_BY_PERIOD_SQL),
    ("quality_by_file", quality_jobs.quality_by_file_job, quality_sql.QUALITY_BY_FILE_SQL),
    ("quality_scorecard", quality_jobs.quality_scorecard_job, quality_sql.QUALITY_SCORECARD_SQL),
    ("invalid_value_counts", quality_jobs.invalid_value_counts_job, quality_sql.INVALID_VALUE_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", [SCALE, "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_reference_sql(spark, name, job, sql, scale):
    df = job(spark, data_dir(scale))
    expected = duck_rows(duck(scale), sql, df.columns)
    assert_same_rows(spark_rows(df), expected)


def test_audit_report_gathers_every_check(spark, lake_dir):
    tables = data_dir(SCALE)
    report = quality_jobs.quality_audit_job(spark, tables).collect()
    assert len(report) == 1
    row = report[0]
    expected_issues = []
    for name, job, _ in CASES:
        if name.startswith("check_") and name != "check_columns":
            expected_issues += [tuple(r) for r in job(spark, tables).collect()]
    got = [tuple(i) for i in row["issues"]]
    assert got == sorted(expected_issues, key=lambda t: (t[0], t[1]))
    score = quality_jobs.quality_score_job(spark, tables).collect()[0]
    assert (row["total_records"], row["valid_records"], row["invalid_records"]) == tuple(score)[:3]
    assert row["checks_passed"] + row["checks_failed"] == 9
    assert row["checks_failed"] == len({i[0] for i in got})
    assert row["data_quality_score"].endswith("%")
    assert float(row["data_quality_score"][:-1]) == score["score"]
