"""Layer builds: landed rows -> bronze -> silver -> gold, with their writes.

Each build reads its input layer back from storage, so a build's lineage is
cut at the layer boundary and a lost executor only recomputes one layer.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import materialize, run_together
from ..operators import cleaning, dealing, metrics
from ..sources import feed, layers, swaps
from ..sources.deliveries import without_undone
from ..sources.layers import GOLD_PARTITIONS, LakeLayout


def lazy_silver(rows: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver computed straight from landed rows, without writing any layer.

    Copies of a landed line are equal in every column and silver keeps one row per
    order, so they need no step of their own.
    """
    ts = run_ts or cleaning.run_timestamp()
    return cleaning.silver_rows(cleaning.bronze_rows(feed.typed_latest_rows(rows), ts))


def write_bronze(
    spark: SparkSession, rows: DataFrame, lake: LakeLayout, run_ts: dt.datetime | None = None, fmt: str = "parquet"
) -> None:
    """Validate current rows, write bronze by order year/month and the quarantine table.

    Invalid rows never reach bronze; bronze's earlier content and schema are replaced.
    Rows are told apart before copies are removed, so each write moves only its own
    rows and columns.
    """
    ts = run_ts or cleaning.run_timestamp()
    swaps.abandon_swaps(spark, lake.bronze)
    typed = feed.typed_latest_rows(without_undone(spark, lake, rows))
    write_bronze_rows(lake, cleaning.valid_rows(typed), rows.count(), ts, fmt)
    layers.write_snapshot(feed.distinct_lines(cleaning.quarantine_rows(typed)), lake.quarantine, fmt)


def write_bronze_rows(lake: LakeLayout, valid: DataFrame, count: int, run_ts: dt.datetime, fmt: str = "parquet") -> None:
    """Replace bronze by valid typed rows, each landed line once; ``count`` is about their number."""
    bronze = layers.bronze_storage(cleaning.bronze_rows(dealing.distinct_lines(valid, count), run_ts))
    layers.write_partitioned(bronze, lake.bronze, layers.BRONZE_PARTITIONS, fmt, dealt=True)


def write_silver(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """Build silver from stored bronze and write it with its two summaries; return its sales totals."""
    write_silver_rows(spark, lake, layers.read_bronze(spark, lake))
    return write_summaries(spark, lake)


def write_silver_rows(
    spark: SparkSession, lake: LakeLayout, bronze: DataFrame, order: tuple[str, ...] = cleaning.SILVER_ORDER
) -> None:
    """Replace silver by the first of the given bronze rows per order id, in the given order.

    The rows move once, without columns that follow from others.
    """
    swaps.abandon_swaps(spark, lake.silver)
    first = cleaning.add_period_columns(dealing.first_per_order(bronze.drop("year", "month"), order))
    silver = layers.silver_storage(cleaning.silver_shape(first))
    layers.write_partitioned(silver, lake.silver, layers.SILVER_PARTITIONS, dealt=True)


def write_summaries(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """Write the two summaries of stored silver; return its sales totals."""
    totals = materialize(metrics.sales_totals(layers.read_silver(spark, lake)))
    run_together(
        lambda: layers.write_snapshot(metrics.product_summary(totals), lake.product_summary),
        lambda: layers.write_snapshot(metrics.region_summary(totals), lake.region_summary),
    )
    return totals


def gold_tables(totals: DataFrame) -> dict[str, DataFrame]:
    """The three gold tables computed from silver's sales totals."""
    return {
        "region_kpi": metrics.region_kpi(totals),
        "top5_products": metrics.top_products(totals, 5),
        "store_performance": metrics.store_performance(totals),
    }


def write_gold(spark: SparkSession, lake: LakeLayout, totals: DataFrame) -> DataFrame:
    """Build and write the gold tables from silver's sales totals; return rows written per table."""
    def write(name: str, df: DataFrame) -> None:
        by = GOLD_PARTITIONS[name]
        if by:
            layers.write_partitioned(df, lake.gold(name), by)
        else:
            layers.write_snapshot(df, lake.gold(name))

    run_together(*(partial(write, name, df) for name, df in gold_tables(totals).items()))
    counts = metrics.layer_counts({name: layers.read_gold(spark, lake, name) for name in metrics.GOLD_TABLES})
    return counts.withColumnRenamed("layer", "table_name")


def build_all(spark: SparkSession, tables_dir: str, lake: LakeLayout | None = None) -> LakeLayout:
    """Full load of every current row: bronze, silver and gold written under the lake."""
    lake = lake or LakeLayout.for_session(spark)
    rows = feed.read_table(spark, tables_dir, "order_rows")
    write_bronze(spark, rows, lake)
    write_gold(spark, lake, write_silver(spark, lake))
    return lake


def register_gold_tables(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """Register the gold tables in the catalog; report the rows each table shows."""
    for name in metrics.GOLD_TABLES:
        layers.register_external_table(spark, name, lake.gold(name), layers.GOLD_SCHEMAS[name], GOLD_PARTITIONS[name])
    counts = metrics.layer_counts({name: spark.table(name) for name in metrics.GOLD_TABLES})
    return counts.withColumnRenamed("layer", "table_name")


# ---------------------------------------------------------------------------
# Entry points taking (spark, tables_dir)
# ---------------------------------------------------------------------------

def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.read_table(spark, tables_dir, "order_rows")


def valid_order_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current typed rows that pass the bronze rule."""
    return cleaning.valid_rows(feed.typed_order_rows(_rows(spark, tables_dir)))


def quarantine_invalid_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of invalid current rows and return it as stored."""
    lake = LakeLayout.for_run(spark)
    invalid = cleaning.quarantine_rows(feed.typed_latest_rows(_rows(spark, tables_dir)))
    layers.write_snapshot(feed.distinct_lines(invalid), lake.quarantine)
    return spark.read.parquet(lake.quarantine)


def build_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze from all current rows and return it read back from storage."""
    lake = LakeLayout.for_run(spark)
    write_bronze(spark, _rows(spark, tables_dir), lake)
    return layers.read_bronze(spark, lake)


def build_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze and silver (with its summaries) and return silver as stored."""
    lake = LakeLayout.for_run(spark)
    write_bronze(spark, _rows(spark, tables_dir), lake)
    write_silver(spark, lake)
    return layers.read_silver(spark, lake)


def build_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load through gold; one row per gold table with the rows written."""
    lake = LakeLayout.for_run(spark)
    write_bronze(spark, _rows(spark, tables_dir), lake)
    return write_gold(spark, lake, write_silver(spark, lake))


def product_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product summary written next to silver, read back."""
    lake = build_silver_lake(spark, tables_dir)
    return layers.read_product_summary(spark, lake)


def region_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region summary written next to silver, read back."""
    lake = build_silver_lake(spark, tables_dir)
    return layers.read_region_summary(spark, lake)


def build_silver_lake(spark: SparkSession, tables_dir: str) -> LakeLayout:
    lake = LakeLayout.for_run(spark)
    write_bronze(spark, _rows(spark, tables_dir), lake)
    write_silver(spark, lake)
    return lake


def _gold_job(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    lake = build_all(spark, tables_dir, LakeLayout.for_run(spark))
    return layers.read_gold(spark, lake, table)


def region_kpi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold region KPIs, written and read back."""
    return _gold_job(spark, tables_dir, "region_kpi")


def store_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold store performance, written partitioned by region and read back."""
    return _gold_job(spark, tables_dir, "store_performance")


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold top five products, written and read back."""
    return _gold_job(spark, tables_dir, "top5_products")


def register_gold_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load, then (re)register the gold catalog tables and count their rows."""
    lake = build_all(spark, tables_dir, LakeLayout.for_run(spark))
    return register_gold_tables(spark, lake)


def _catalog_gold(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    lake = build_all(spark, tables_dir, LakeLayout.for_run(spark))
    register_gold_tables(spark, lake)
    return layers.read_catalog_gold(spark, table)


def revenue_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional revenue shares from the gold region KPIs, read through the catalog."""
    from ..operators.reports import revenue_share

    return revenue_share(_catalog_gold(spark, tables_dir, "region_kpi"))


def ranked_products_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored top products in rank order, read through the catalog."""
    from ..operators.reports import ranked_products_report

    return ranked_products_report(_catalog_gold(spark, tables_dir, "top5_products"))


def top_stores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-revenue store and region pairs, read through the catalog."""
    from ..operators.reports import top_stores

    return top_stores(_catalog_gold(spark, tables_dir, "store_performance"))


def top_kpi_rows_from_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five region KPI rows read straight from the gold files, with no catalog table."""
    lake = build_all(spark, tables_dir, LakeLayout.for_run(spark))
    return layers.query_files(
        spark,
        lake.gold("region_kpi"),
        layers.GOLD_SCHEMAS["region_kpi"],
        [F.col("TotalRevenue").desc(), F.col("Region").asc()],
        5,
    )


def partition_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (year, month) partition of bronze, read back from storage."""
    lake = LakeLayout.for_run(spark)
    write_bronze(spark, _rows(spark, tables_dir), lake)
    return metrics.partition_counts(layers.read_bronze(spark, lake))


def period_slice(spark: SparkSession, lake: LakeLayout, year: str, month: str) -> DataFrame:
    """One stored silver period; the partition filter prunes every other period's files."""
    silver = layers.read_silver(spark, lake)
    return silver.filter((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))
