"""Approximate aggregates with bounded error, for fast dashboards.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
Greenwald-Khanna sketch; both merge partial sketches map-side, so memory per
group is fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import folder_month, folder_year

# Relative standard deviation of the distinct-count sketches: 1%, so the
# 5% error bound is five standard deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_orders_by_period(typed: DataFrame) -> DataFrame:
    """Estimated distinct order ids per folder period, never above the row count."""
    with_id = typed.filter(F.col("OrderID").isNotNull())
    agg = with_id.groupBy(folder_year("source_file").alias("folder_year"), folder_month("source_file").alias("folder_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("OrderID", DISTINCT_RSD).alias("_est"),
    )
    return agg.select("folder_year", "folder_month", "rows", F.least(F.col("_est"), F.col("rows")).cast("bigint").alias("approx_orders"))


def approx_order_value_quantiles(silver: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile revenue per region."""
    agg = silver.groupBy("Region").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("Revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("Region", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_unique_products_per_store(silver: DataFrame) -> DataFrame:
    """Estimated distinct products per (store, region), at least 1 and at most the row count."""
    agg = silver.groupBy("StoreID", "Region").agg(
        F.count(F.lit(1)).cast("bigint").alias("TotalOrders"),
        F.approx_count_distinct("Product", DISTINCT_RSD).alias("_est"),
    )
    est = F.greatest(F.lit(1), F.least(F.col("_est"), F.col("TotalOrders")))
    return agg.select("StoreID", "Region", "TotalOrders", est.cast("bigint").alias("ApproxUniqueProducts"))
