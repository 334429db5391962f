"""Aggregates over silver: product and region summaries and the gold KPI tables.

Money is aggregated as exact decimals (see :mod:`saleslake.functions.money`).
Silver is reduced once to totals per store, region and product, with a map-side
partial step, so a hot store or region is combined before the shuffle; all tables
are computed from those totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import exact_sums, mean_money, money, price, summed_again, total_money

# Gold table names, as stored and registered in the catalog.
GOLD_TABLES = ("region_kpi", "top5_products", "store_performance")


def sales_totals(silver: DataFrame) -> DataFrame:
    """Exact totals per store, region and product, from which every summary and gold table follows.

    The table grows with stores and products, not with orders, so one pass over
    silver serves all of them.
    """
    return silver.groupBy("StoreID", "Region", "Product").agg(
        *exact_sums("Revenue", "revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("Quantity").alias("units"),
        *exact_sums("UnitPrice", "price"),
        F.max("Revenue").alias("largest"),
        F.min("Revenue").alias("smallest"),
    )


def product_summary(totals: DataFrame) -> DataFrame:
    """Per product: revenue, units, orders and the plain mean unit price."""
    agg = totals.groupBy("Product").agg(
        *summed_again("revenue"), *summed_again("price"), F.sum("units").alias("units"), F.sum("orders").alias("orders")
    )
    return agg.select(
        "Product",
        total_money("revenue").alias("TotalRevenue"),
        F.col("units").alias("TotalQuantity"),
        F.col("orders").alias("TotalOrders"),
        mean_money("price", F.col("orders")).alias("AvgUnitPrice"),
    )


def region_summary(totals: DataFrame) -> DataFrame:
    """Per standardised region: revenue, units, orders and mean order value."""
    return region_kpi(totals).select(
        "Region", "TotalRevenue", F.col("TotalUnitsSold").alias("TotalQuantity"), "TotalOrders", "AvgOrderValue"
    )


def region_kpi(totals: DataFrame) -> DataFrame:
    """Gold region KPIs: revenue, orders, units and mean, largest and smallest order value."""
    agg = totals.groupBy("Region").agg(
        *summed_again("revenue"), F.sum("orders").alias("orders"), F.sum("units").alias("units"),
        F.max("largest").alias("largest"), F.min("smallest").alias("smallest"),
    )
    return agg.select(
        "Region",
        total_money("revenue").alias("TotalRevenue"),
        F.col("orders").alias("TotalOrders"),
        F.col("units").alias("TotalUnitsSold"),
        mean_money("revenue", F.col("orders")).alias("AvgOrderValue"),
        F.col("largest").alias("MaxOrderValue"),
        F.col("smallest").alias("MinOrderValue"),
    )


def store_performance(totals: DataFrame) -> DataFrame:
    """Gold store performance per (StoreID, Region); a null store is a group of its own."""
    agg = totals.groupBy("StoreID", "Region").agg(
        *summed_again("revenue"), F.sum("orders").alias("orders"), F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("products"),
    )
    return agg.select(
        "StoreID",
        "Region",
        total_money("revenue").alias("TotalRevenue"),
        F.col("orders").alias("TotalOrders"),
        F.col("units").alias("TotalUnitsSold"),
        mean_money("revenue", F.col("orders")).alias("AvgOrderValue"),
        F.col("products").alias("UniqueProducts"),
    )


def top_products(totals: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest rounded revenue, ties by product, ranked from 1.

    The limit is planned as a top-k (``TakeOrderedAndProject``), never a full sort.
    """
    summary = product_summary(totals).withColumnRenamed("TotalQuantity", "TotalUnitsSold")
    order = [F.col("TotalRevenue").desc(), F.col("Product").asc()]
    top = summary.orderBy(*order).limit(n)
    ranked = top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("Product", "TotalRevenue", "TotalUnitsSold", "TotalOrders", "AvgUnitPrice", "Rank")


def grand_totals(kpi: DataFrame) -> DataFrame:
    """Grand totals of the region KPIs and the unweighted mean of regional mean order values."""
    return kpi.agg(
        F.sum(money("TotalRevenue")).cast("double").alias("GrandTotalRevenue"),
        F.sum("TotalOrders").cast("bigint").alias("GrandTotalOrders"),
        F.sum("TotalUnitsSold").cast("bigint").alias("GrandTotalUnits"),
        F.avg(price("AvgOrderValue")).cast("double").alias("OverallAvgOrderValue"),
    )


def partition_counts(df: DataFrame, by: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Rows per stored partition."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def layer_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named layer, one row per layer."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
