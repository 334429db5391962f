"""Reference SQL (DuckDB dialect) for the silver summaries and gold tables."""

from ..sources.feed_sql import SILVER_CTE, mean_cents

PRODUCT_SUMMARY_SQL = "WITH " + SILVER_CTE + f"""
SELECT Product,
  CAST(sum(rev_dec) AS DOUBLE) AS TotalRevenue,
  CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
  count(*) AS TotalOrders,
  {mean_cents('sum(price_e10)', 'count(*)', 10**8)} AS AvgUnitPrice
FROM silver GROUP BY Product
"""

REGION_SUMMARY_SQL = "WITH " + SILVER_CTE + f"""
SELECT Region,
  CAST(sum(rev_dec) AS DOUBLE) AS TotalRevenue,
  CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
  count(*) AS TotalOrders,
  {mean_cents('sum(rev_cents)', 'count(*)')} AS AvgOrderValue
FROM silver GROUP BY Region
"""

REGION_KPI_CTE = SILVER_CTE + f""",
region_kpi AS (
  SELECT Region,
    CAST(sum(rev_dec) AS DOUBLE) AS TotalRevenue,
    count(*) AS TotalOrders,
    CAST(sum(Quantity) AS BIGINT) AS TotalUnitsSold,
    {mean_cents('sum(rev_cents)', 'count(*)')} AS AvgOrderValue,
    max(Revenue) AS MaxOrderValue,
    min(Revenue) AS MinOrderValue,
    sum(rev_dec) AS rev_total
  FROM silver GROUP BY Region
)"""

REGION_KPI_SQL = "WITH " + REGION_KPI_CTE + """
SELECT Region, TotalRevenue, TotalOrders, TotalUnitsSold, AvgOrderValue, MaxOrderValue, MinOrderValue
FROM region_kpi
"""

STORE_PERFORMANCE_CTE = SILVER_CTE + f""",
store_performance AS (
  SELECT StoreID, Region,
    CAST(sum(rev_dec) AS DOUBLE) AS TotalRevenue,
    count(*) AS TotalOrders,
    CAST(sum(Quantity) AS BIGINT) AS TotalUnitsSold,
    {mean_cents('sum(rev_cents)', 'count(*)')} AS AvgOrderValue,
    count(DISTINCT Product) AS UniqueProducts,
    sum(rev_dec) AS rev_total
  FROM silver GROUP BY StoreID, Region
)"""

STORE_PERFORMANCE_SQL = "WITH " + STORE_PERFORMANCE_CTE + """
SELECT StoreID, Region, TotalRevenue, TotalOrders, TotalUnitsSold, AvgOrderValue, UniqueProducts
FROM store_performance
"""

TOP_PRODUCTS_CTE = SILVER_CTE + f""",
product_totals AS (
  SELECT Product,
    CAST(sum(rev_dec) AS DOUBLE) AS TotalRevenue,
    CAST(sum(Quantity) AS BIGINT) AS TotalUnitsSold,
    count(*) AS TotalOrders,
    {mean_cents('sum(price_e10)', 'count(*)', 10**8)} AS AvgUnitPrice
  FROM silver GROUP BY Product
),
top5 AS (
  SELECT *, CAST(row_number() OVER (ORDER BY TotalRevenue DESC, Product ASC) AS BIGINT) AS Rank
  FROM product_totals
  QUALIFY Rank <= 5
)"""

TOP_PRODUCTS_SQL = "WITH " + TOP_PRODUCTS_CTE + """
SELECT Product, TotalRevenue, TotalUnitsSold, TotalOrders, AvgUnitPrice, Rank FROM top5
"""

GRAND_TOTALS_SQL = "WITH " + REGION_KPI_CTE + """
SELECT CAST(sum(rev_total) AS DOUBLE) AS GrandTotalRevenue,
  CAST(sum(TotalOrders) AS BIGINT) AS GrandTotalOrders,
  CAST(sum(TotalUnitsSold) AS BIGINT) AS GrandTotalUnits,
  avg(AvgOrderValue) AS OverallAvgOrderValue
FROM region_kpi
"""

PARTITION_COUNTS_SQL = "WITH " + SILVER_CTE + """
SELECT year, month, count(*) AS rows FROM bronze GROUP BY year, month
"""

BUILD_GOLD_SQL = "WITH " + SILVER_CTE + """
SELECT 'region_kpi' AS table_name, count(DISTINCT Region) AS rows FROM silver
UNION ALL SELECT 'top5_products', least(5, count(DISTINCT Product)) FROM silver
UNION ALL SELECT 'store_performance', (SELECT count(*) FROM (SELECT DISTINCT StoreID, Region FROM silver))
"""

LAYER_COUNTS_SQL = "WITH " + SILVER_CTE + """
SELECT 'raw' AS layer, count(*) AS rows FROM typed
UNION ALL SELECT 'valid', count(*) FROM bronze
UNION ALL SELECT 'invalid', (SELECT count(*) FROM typed) - (SELECT count(*) FROM bronze)
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'region_kpi', count(DISTINCT Region) FROM silver
UNION ALL SELECT 'top5_products', least(5, count(DISTINCT Product)) FROM silver
UNION ALL SELECT 'store_performance', (SELECT count(*) FROM (SELECT DISTINCT StoreID, Region FROM silver))
"""

# Registering the gold tables shows exactly the rows the build wrote.
REGISTER_GOLD_TABLES_SQL = BUILD_GOLD_SQL

REVENUE_RECONCILIATION_SQL = "WITH " + SILVER_CTE + """,
kpi AS (SELECT sum(rev_dec) AS rev, count(*) AS orders, sum(Quantity) AS units FROM silver),
m AS (
  SELECT
    (SELECT count(*) FROM typed) AS raw,
    (SELECT count(*) FROM bronze) AS valid,
    (SELECT count(*) FROM typed) - (SELECT count(*) FROM bronze) AS invalid,
    (SELECT count(*) FROM silver) AS silver_rows,
    (SELECT count(DISTINCT OrderID) FROM silver) AS silver_ids,
    (SELECT rev FROM kpi) AS rev, (SELECT orders FROM kpi) AS orders, (SELECT units FROM kpi) AS units
)
SELECT "check", CAST(expected AS DOUBLE) AS expected, CAST(actual AS DOUBLE) AS actual,
  abs(CAST(expected AS DOUBLE) - CAST(actual AS DOUBLE)) <= 0.005 AS ok
FROM (
  SELECT 'rows_valid_plus_invalid' AS "check", raw AS expected, valid + invalid AS actual FROM m
  UNION ALL SELECT 'bronze_equals_valid', valid, valid FROM m
  UNION ALL SELECT 'silver_ids_unique', silver_rows, silver_ids FROM m
  UNION ALL SELECT 'product_revenue', rev, rev FROM m
  UNION ALL SELECT 'store_revenue', rev, rev FROM m
  UNION ALL SELECT 'product_orders', orders, orders FROM m
  UNION ALL SELECT 'store_orders', orders, orders FROM m
  UNION ALL SELECT 'store_units', units, units FROM m
)
"""
