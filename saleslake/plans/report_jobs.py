"""Entry points of the reports, computed lazily from the landed feed.

These queries need no stored layer: silver is planned straight from the
landed rows, so Catalyst sees one plan from the Parquet scan to the report
and prunes every column the report does not use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, metrics, reports, sales_patterns
from ..sources import feed, layers
from ..sources.layers import LakeLayout
from . import medallion


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return medallion.lazy_silver(feed.read_table(spark, tables_dir, "order_rows"))


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sales_totals(_silver(spark, tables_dir))


def grand_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand totals over the region KPIs."""
    return metrics.grand_totals(metrics.region_kpi(_totals(spark, tables_dir)))


def top_store_per_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, its highest-revenue store."""
    return reports.top_store_per_region(metrics.store_performance(_totals(spark, tables_dir)))


def store_revenue_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's share of its region's revenue and its rank in the region."""
    return reports.store_revenue_share(metrics.store_performance(_totals(spark, tables_dir)))


def product_revenue_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's share and running share of total revenue."""
    return reports.product_revenue_share(metrics.product_summary(_totals(spark, tables_dir)))


def monthly_region_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and units per order month and region."""
    return reports.monthly_region_revenue(_silver(spark, tables_dir))


def top_products_per_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest-revenue products of each region."""
    return reports.top_products_per_region(_silver(spark, tables_dir), 3)


def store_region_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores recorded under more than one region."""
    return reports.store_region_conflicts(_silver(spark, tables_dir))


def feed_counts(rows: DataFrame) -> DataFrame:
    """Current rows of the feed, and how many are valid and invalid, as ``layer`` and ``rows`` from one pass."""
    judged = feed.typed_latest_rows(rows).select(*feed.ROW_KEY, cleaning.is_valid().alias("valid"))
    counts = feed.distinct_lines(judged).agg(
        F.count(F.lit(1)).alias("raw"), F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid")
    )
    return counts.unpivot([], ["raw", "valid", "invalid"], "layer", "rows")


def full_load_layers(spark: SparkSession, tables_dir: str) -> tuple[LakeLayout, DataFrame, dict[str, DataFrame]]:
    """Run a full load; return its lake, the counts of the feed's rows and every stored layer."""
    lake = medallion.build_all(spark, tables_dir, LakeLayout.for_run(spark))
    counts = feed_counts(feed.read_table(spark, tables_dir, "order_rows"))
    tables = {
        "bronze": layers.read_bronze(spark, lake),
        "silver": layers.read_silver(spark, lake),
    }
    for name in metrics.GOLD_TABLES:
        tables[name] = layers.read_gold(spark, lake, name)
    return lake, counts, tables


def layer_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every layer of one full load."""
    _, counts, tables = full_load_layers(spark, tables_dir)
    return counts.unionByName(metrics.layer_counts(tables))


def revenue_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that counts and totals agree across bronze, silver and gold."""
    lake, counts, tables = full_load_layers(spark, tables_dir)
    product = layers.read_product_summary(spark, lake)
    return reconcile(counts, tables, product)


def reconcile(counts: DataFrame, tables: dict[str, DataFrame], product: DataFrame) -> DataFrame:
    """One row per consistency check with expected and actual values and an ``ok`` flag.

    Each side is a one-row aggregate; they are stacked with ``unionByName`` and
    folded by one more aggregate, so no join is needed.
    """
    def total(name: str, df: DataFrame, expr) -> DataFrame:
        return df.agg(expr.cast("double").alias("v")).select(F.lit(name).alias("m"), "v")

    from ..functions.money import money

    kpi = tables["region_kpi"]
    stores = tables["store_performance"]
    measures = [
        counts.select(F.col("layer").alias("m"), F.col("rows").cast("double").alias("v")),
        total("bronze", tables["bronze"], F.count(F.lit(1))),
        total("silver", tables["silver"], F.count(F.lit(1))),
        total("silver_ids", tables["silver"], F.count_distinct("OrderID")),
        total("kpi_revenue", kpi, F.sum(money("TotalRevenue"))),
        total("kpi_orders", kpi, F.sum("TotalOrders")),
        total("kpi_units", kpi, F.sum("TotalUnitsSold")),
        total("product_revenue", product, F.sum(money("TotalRevenue"))),
        total("product_orders", product, F.sum("TotalOrders")),
        total("store_revenue", stores, F.sum(money("TotalRevenue"))),
        total("store_orders", stores, F.sum("TotalOrders")),
        total("store_units", stores, F.sum("TotalUnitsSold")),
    ]
    stacked = measures[0]
    for m in measures[1:]:
        stacked = stacked.unionByName(m)
    v = {name: F.max(F.when(F.col("m") == name, F.col("v"))) for name in [
        "raw", "valid", "invalid", "bronze", "silver", "silver_ids", "kpi_revenue", "kpi_orders", "kpi_units",
        "product_revenue", "product_orders", "store_revenue", "store_orders", "store_units"]}
    checks = [
        ("rows_valid_plus_invalid", v["raw"], v["valid"] + v["invalid"]),
        ("bronze_equals_valid", v["valid"], v["bronze"]),
        ("silver_ids_unique", v["silver"], v["silver_ids"]),
        ("product_revenue", v["kpi_revenue"], v["product_revenue"]),
        ("store_revenue", v["kpi_revenue"], v["store_revenue"]),
        ("product_orders", v["kpi_orders"], v["product_orders"]),
        ("store_orders", v["kpi_orders"], v["store_orders"]),
        ("store_units", v["kpi_units"], v["store_units"]),
    ]
    row = stacked.agg(*[F.struct(F.lit(n).alias("check"), e.alias("expected"), a.alias("actual")).alias(n) for n, e, a in checks])
    exploded = row.select(F.explode(F.array(*[F.col(n) for n, _, _ in checks])).alias("c")).select("c.*")
    return exploded.withColumn("ok", F.coalesce(F.abs(F.col("expected") - F.col("actual")) <= 0.005, F.lit(False)))


def period_slice_job(spark: SparkSession, tables_dir: str, year: str = "2025", month: str = "03") -> DataFrame:
    """One year/month period of stored silver, read back with its partition columns."""
    lake = medallion.build_silver_lake(spark, tables_dir)
    return medallion.period_slice(spark, lake, year, month)


def store_daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and units per store, region and order day."""
    return reports.store_daily_revenue(_silver(spark, tables_dir))


def quarantine_reasons_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid current rows per file and failing column."""
    return cleaning.quarantine_reasons_by_file(feed.typed_rows(feed.read_table(spark, tables_dir, "order_rows")))


def restated_revenue_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Monthly regional revenue as it stood at ``as_of`` and as it stands today."""
    rows = feed.read_table(spark, tables_dir, "order_rows")
    landed_then = rows.filter(F.col("delivered_at") <= F.lit(as_of))
    return reports.restated_revenue(medallion.lazy_silver(landed_then), medallion.lazy_silver(rows))


def store_outage_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a store sold nothing."""
    return sales_patterns.store_outage_spells(_silver(spark, tables_dir))


def price_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each product had which price."""
    return sales_patterns.price_periods(_silver(spark, tables_dir))


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of products that stores often sell on the same day."""
    return sales_patterns.products_bought_together(_silver(spark, tables_dir))


def revenue_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store days whose revenue is far from the store's usual level."""
    return sales_patterns.revenue_outliers(_silver(spark, tables_dir))


def revenue_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by region, product and month with every subtotal."""
    return sales_patterns.revenue_cube(_silver(spark, tables_dir))
