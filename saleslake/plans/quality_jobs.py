"""Entry points of the data-quality audit, reading the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import materialize, stage
from ..operators import cleaning, quality
from ..schemas import ORDER_COLUMNS
from ..sources import csv_text, feed
from ..sources.layers import LakeLayout


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.typed_rows(feed.read_table(spark, tables_dir, "order_rows"))


def check_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per data column of the current rows."""
    return quality.check_nulls(_cells(spark, tables_dir))


def check_quantity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity cells that are not whole numbers from 1 to 1000."""
    return quality.check_quantity(_cells(spark, tables_dir))


def check_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UnitPrice cells that are not positive decimals."""
    return quality.check_price(_cells(spark, tables_dir))


def check_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region values outside the four regions."""
    return quality.check_region(_cells(spark, tables_dir))


def check_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose order id repeats among the current rows."""
    return quality.check_duplicates(_cells(spark, tables_dir))


def check_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose order date is missing or not a real date."""
    return quality.check_dates(_cells(spark, tables_dir))


def check_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product values that are not catalogue names."""
    return quality.check_products(_cells(spark, tables_dir))


def check_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose quantity times price is zero or negative."""
    return quality.check_revenue(_cells(spark, tables_dir))


def check_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner-feed files whose header misses any of the seven order columns."""
    lines = feed.read_table(spark, tables_dir, "csv_lines")
    return quality.check_columns(csv_text.header_check_input(lines))


def quality_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, invalid and total current rows with the valid percentage."""
    return quality.quality_score(_cells(spark, tables_dir))


def quality_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven audit metrics with PASS or WARN, computed once and returned from the checkpoint folder."""
    return materialize(quality.quality_scorecard(stage(quality.audit_cells(_cells(spark, tables_dir)), "audit_cells")))


def quality_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score per folder period."""
    return quality.quality_by_period(_cells(spark, tables_dir))


def quality_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score per landed file."""
    return quality.quality_by_file(_cells(spark, tables_dir))


def invalid_value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each failing raw Region and Product value."""
    return quality.invalid_value_counts(_cells(spark, tables_dir))


def value_repairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known region or product nearest to each failing value."""
    return quality.value_repairs(quality.invalid_value_counts(_cells(spark, tables_dir)))


def quality_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the current rows, save the report as JSON under gold/quality and return it as saved."""
    rows = feed.read_table(spark, tables_dir, "order_rows")
    stored = spark.read.parquet(f"{tables_dir.rstrip('/')}/order_rows.parquet").columns
    present = [c for c in ORDER_COLUMNS if c in stored]
    for c in ORDER_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    # Nine checks and the score read the same typed rows; write the columns they
    # use once rather than scanning and de-duplicating the feed per check.
    cells = stage(quality.audit_cells(feed.typed_rows(rows)), "audit_cells")
    report = quality.quality_audit(cells, present, "order_rows", cleaning.run_timestamp())
    lake = LakeLayout.for_run(spark, "quality")
    report.coalesce(1).write.mode("overwrite").json(lake.quality)
    return spark.read.schema(report.schema).json(lake.quality)

