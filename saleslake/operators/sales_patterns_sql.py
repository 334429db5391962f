"""Reference SQL (DuckDB dialect) for the patterns in silver and the peaks of load runs."""

from ..schemas import VALID_PRODUCTS
from ..sources.feed_sql import SILVER_CTE

STORE_OUTAGE_SPELLS_SQL = "WITH " + SILVER_CTE + """,
s AS (SELECT StoreID, OrderDate FROM silver WHERE StoreID IS NOT NULL),
stores AS (
  SELECT StoreID, count(*) AS n, min(OrderDate) AS first, (SELECT max(OrderDate) FROM s) AS last FROM s GROUP BY StoreID
),
quiet AS (
  SELECT StoreID, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM stores
  EXCEPT SELECT StoreID, OrderDate FROM s
),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY StoreID ORDER BY day) AS INTEGER) AS run FROM quiet)
SELECT StoreID, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
  count(*) * any_value(n) / (any_value(last) - any_value(first) + 1) AS missed_orders
FROM runs JOIN stores USING (StoreID) GROUP BY StoreID, run
"""

PRICE_PERIODS_SQL = "WITH " + SILVER_CTE + """,
p AS (SELECT Product, OrderDate, UnitPrice, count(*) AS n FROM silver GROUP BY ALL),
days AS (
  SELECT Product, OrderDate, UnitPrice AS price FROM p
  QUALIFY row_number() OVER (PARTITION BY Product, OrderDate ORDER BY n DESC, UnitPrice) = 1
),
starts AS (
  SELECT Product, OrderDate AS valid_from, price FROM days
  QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY Product ORDER BY OrderDate)
),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY Product ORDER BY valid_from) AS following FROM starts)
SELECT q.Product, valid_from, following - 1 AS valid_to, price AS UnitPrice, count(*) AS orders,
  count(*) FILTER (WHERE s.UnitPrice < price) AS orders_below
FROM periods q JOIN silver s
  ON s.Product = q.Product AND s.OrderDate >= valid_from AND (following IS NULL OR s.OrderDate < following)
GROUP BY ALL
"""

REVENUE_OUTLIERS_SQL = "WITH " + SILVER_CTE + """,
d AS (SELECT StoreID, OrderDate, CAST(sum(rev_dec) AS DECIMAL(30,4)) AS revenue FROM silver WHERE StoreID IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT a.StoreID, a.OrderDate, a.revenue, b.revenue AS earlier,
    row_number() OVER w AS k, count(*) OVER (PARTITION BY a.StoreID, a.OrderDate) AS n
  FROM d a JOIN d b ON b.StoreID = a.StoreID AND b.OrderDate BETWEEN a.OrderDate - 28 AND a.OrderDate - 1
  WINDOW w AS (PARTITION BY a.StoreID, a.OrderDate ORDER BY b.revenue)
),
u AS (
  SELECT StoreID, OrderDate, CAST(sum(earlier) * CASE WHEN count(*) = 1 THEN 1 ELSE 0.5 END AS DECIMAL(30,4)) AS usual
  FROM pairs WHERE n >= 7 AND k IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL
),
away AS (
  SELECT StoreID, OrderDate, revenue, usual, abs(earlier - usual) AS distance, n,
    row_number() OVER (PARTITION BY StoreID, OrderDate ORDER BY abs(earlier - usual)) AS k
  FROM pairs JOIN u USING (StoreID, OrderDate)
),
s AS (
  SELECT StoreID, OrderDate, revenue, usual, CAST(sum(distance) * CASE WHEN count(*) = 1 THEN 1 ELSE 0.5 END AS DECIMAL(30,4)) AS spread
  FROM away WHERE k IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL
)
SELECT StoreID, OrderDate, CAST(revenue AS DOUBLE) AS revenue, CAST(usual AS DOUBLE) AS usual, CAST(spread AS DOUBLE) AS spread
FROM s WHERE abs(revenue - usual) > 10 * spread
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH RECURSIVE " + SILVER_CTE + f""",
items AS (SELECT DISTINCT StoreID, OrderDate, Product FROM silver WHERE StoreID IS NOT NULL AND list_contains({list(VALID_PRODUCTS)}, Product)),
baskets AS (SELECT list_sort(list(Product)) AS held FROM items GROUP BY StoreID, OrderDate),
sets(products, last) AS (
  SELECT [name], name FROM (SELECT unnest({list(VALID_PRODUCTS)}) AS name)
  UNION ALL
  SELECT list_append(products, name), name FROM sets, (SELECT unnest({list(VALID_PRODUCTS)}) AS name) WHERE name > last
),
counted AS (SELECT products, count(*) AS baskets FROM sets JOIN baskets ON list_has_all(held, products) GROUP BY products),
total AS (SELECT count(*) AS n FROM baskets),
single AS (SELECT Product, count(*) AS own FROM items GROUP BY Product)
SELECT products, any_value(baskets) AS baskets, any_value(baskets / n) AS support, any_value(baskets / n) / product(own / n) AS lift
FROM (SELECT *, unnest(products) AS Product FROM counted, total WHERE len(products) > 1 AND baskets >= 0.01 * n) JOIN single USING (Product)
GROUP BY products
"""

REVENUE_CUBE_SQL = "WITH " + SILVER_CTE + """,
s AS (SELECT Region, Product, year || '-' || month AS month, rev_dec, Quantity FROM silver)
SELECT Region, Product, month, CAST(sum(rev_dec) AS DOUBLE) AS TotalRevenue, count(*) AS TotalOrders, CAST(sum(Quantity) AS BIGINT) AS TotalUnitsSold
FROM s GROUP BY CUBE (Region, Product, month)
"""

CONCURRENT_RUNS_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS k, started_at AS a,
    coalesce(ended_at, date_trunc('day', (SELECT max(started_at) FROM pipeline_runs)) + INTERVAL 1 DAY) AS b
  FROM pipeline_runs
),
days AS (
  SELECT k, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS midnight, a, b FROM r WHERE b > a
),
clipped AS (SELECT k, midnight, greatest(a, midnight) AS a, b FROM days),
instants AS (
  SELECT x.midnight, x.a, count(DISTINCT y.k) AS n FROM clipped x JOIN clipped y ON y.midnight = x.midnight AND y.a <= x.a AND y.b > x.a GROUP BY ALL
)
SELECT CAST(midnight AS DATE) AS day, (SELECT count(*) FROM clipped c WHERE c.midnight = i.midnight) AS runs,
  max(n) AS peak_runs, arg_min(a, (-n, a)) AS peak_at
FROM instants i GROUP BY midnight
"""
