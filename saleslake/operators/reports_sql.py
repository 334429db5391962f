"""Reference SQL (DuckDB dialect) for the reports over gold and silver."""

from ..sources.feed_sql import SILVER_CTE
from .metrics_sql import REGION_KPI_CTE, STORE_PERFORMANCE_CTE, TOP_PRODUCTS_CTE


# Money sums are carried in cents (HUGEINT) so shares divide exact integers.
REVENUE_SHARE_SQL = "WITH " + REGION_KPI_CTE + """
SELECT Region, TotalRevenue, TotalOrders, TotalUnitsSold,
  CASE WHEN sum(rev_total) OVER () <> 0 THEN
    CAST((CAST(rev_total * 100 AS HUGEINT) * 20000 + CAST(sum(rev_total) OVER () * 100 AS HUGEINT))
      // (2 * CAST(sum(rev_total) OVER () * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS RevenueSharePct
FROM region_kpi
"""

RANKED_PRODUCTS_REPORT_SQL = "WITH " + TOP_PRODUCTS_CTE + """
SELECT Rank, Product, TotalRevenue, TotalUnitsSold, AvgUnitPrice FROM top5
"""

TOP_STORES_SQL = "WITH " + STORE_PERFORMANCE_CTE + """
SELECT StoreID, Region, TotalRevenue, TotalOrders, AvgOrderValue FROM store_performance
ORDER BY TotalRevenue DESC, StoreID ASC NULLS LAST, Region ASC LIMIT 10
"""

TOP_STORE_PER_REGION_SQL = "WITH " + STORE_PERFORMANCE_CTE + """
SELECT Region, StoreID AS TopStoreID, TotalRevenue AS TopStoreRevenue, TotalOrders AS TopStoreOrders
FROM store_performance
QUALIFY row_number() OVER (PARTITION BY Region ORDER BY TotalRevenue DESC, StoreID ASC NULLS LAST) = 1
"""

TOP_KPI_ROWS_FROM_FILES_SQL = "WITH " + REGION_KPI_CTE + """
SELECT Region, TotalRevenue, TotalOrders, TotalUnitsSold, AvgOrderValue, MaxOrderValue, MinOrderValue
FROM region_kpi ORDER BY TotalRevenue DESC, Region ASC LIMIT 5
"""

STORE_REVENUE_SHARE_SQL = "WITH " + STORE_PERFORMANCE_CTE + """
SELECT StoreID, Region, TotalRevenue,
  CAST(sum(rev_total) OVER (PARTITION BY Region) AS DOUBLE) AS RegionRevenue,
  CASE WHEN sum(rev_total) OVER (PARTITION BY Region) <> 0 THEN
    CAST((CAST(rev_total * 100 AS HUGEINT) * 20000 + CAST(sum(rev_total) OVER (PARTITION BY Region) * 100 AS HUGEINT))
      // (2 * CAST(sum(rev_total) OVER (PARTITION BY Region) * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS RegionSharePct,
  CAST(row_number() OVER (PARTITION BY Region ORDER BY TotalRevenue DESC, StoreID ASC NULLS LAST) AS INTEGER) AS RankInRegion
FROM store_performance
"""

PRODUCT_REVENUE_SHARE_SQL = "WITH " + SILVER_CTE + """,
p AS (
  SELECT Product, CAST(sum(rev_dec) AS DOUBLE) AS TotalRevenue, CAST(sum(rev_dec) * 100 AS HUGEINT) AS cents
  FROM silver GROUP BY Product
),
o AS (
  SELECT *, sum(cents) OVER () AS total,
    sum(cents) OVER (ORDER BY TotalRevenue DESC, Product ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
    CAST(row_number() OVER (ORDER BY TotalRevenue DESC, Product ASC) AS INTEGER) AS Position
  FROM p
)
SELECT Position, Product, TotalRevenue,
  CASE WHEN total <> 0 THEN CAST((cents * 20000 + total) // (2 * total) AS DOUBLE) / 100 END AS RevenueSharePct,
  CASE WHEN total <> 0 THEN CAST((running * 20000 + total) // (2 * total) AS DOUBLE) / 100 END AS CumulativeSharePct
FROM o
"""

MONTHLY_REGION_REVENUE_SQL = "WITH " + SILVER_CTE + """
SELECT year, month, Region, CAST(sum(rev_dec) AS DOUBLE) AS TotalRevenue, count(*) AS TotalOrders,
  CAST(sum(Quantity) AS BIGINT) AS TotalUnitsSold
FROM silver GROUP BY year, month, Region
"""

TOP_PRODUCTS_PER_REGION_SQL = "WITH " + SILVER_CTE + """
SELECT Region, CAST(row_number() OVER (PARTITION BY Region ORDER BY sum(rev_dec) DESC, Product ASC) AS INTEGER) AS Rank,
  Product, CAST(sum(rev_dec) AS DOUBLE) AS TotalRevenue, CAST(sum(Quantity) AS BIGINT) AS TotalUnitsSold,
  count(*) AS TotalOrders
FROM silver GROUP BY Region, Product
QUALIFY Rank <= 3
"""

STORE_REGION_CONFLICTS_SQL = "WITH " + SILVER_CTE + """,
sr AS (SELECT StoreID, Region, count(*) AS n FROM silver WHERE StoreID IS NOT NULL GROUP BY StoreID, Region),
s AS (
  SELECT StoreID, list_sort(list(Region)) AS regions, CAST(sum(n) AS BIGINT) AS rows,
    arg_min(Region, (-n, Region)) AS main_region, max(n) AS main_n
  FROM sr GROUP BY StoreID
)
SELECT StoreID, regions, rows, main_region,
  CAST((CAST(main_n AS HUGEINT) * 20000 + rows) // (2 * rows) AS DOUBLE) / 10000 AS main_share
FROM s WHERE len(regions) >= 2
"""

STORE_DAILY_REVENUE_SQL = "WITH " + SILVER_CTE + """
SELECT StoreID, Region, OrderDate, CAST(sum(rev_dec) AS DOUBLE) AS TotalRevenue, count(*) AS TotalOrders,
  CAST(sum(Quantity) AS BIGINT) AS TotalUnitsSold
FROM silver GROUP BY StoreID, Region, OrderDate
"""
