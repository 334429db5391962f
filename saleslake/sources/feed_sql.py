"""Reference SQL (DuckDB dialect) for current and typed feed rows.

These common table expressions restate the typing and current-row rules in
plain SQL over a view named ``order_rows``; queries' reference SQL builds on
them, and the tests compare each Spark query with its reference.
"""


def current_cte(table: str) -> str:
    """CTEs ``latest`` and ``cur``: each file's latest delivery of ``table``, each landed line once."""
    return f"""
latest AS (
  SELECT source_file, max(delivered_at) AS delivered_at FROM {table} GROUP BY source_file
),
cur AS (
  SELECT DISTINCT ON (r.source_file, r.line_no, r.delivered_at) r.*
  FROM {table} r JOIN latest l ON r.source_file = l.source_file AND r.delivered_at = l.delivered_at
)"""


# Current rows of the main feed.
CURRENT_ROWS_CTE = current_cte("order_rows")

# Typed current rows, with the raw cells kept as raw_<column>.
TYPED_ROWS_CTE = CURRENT_ROWS_CTE + """,
typed AS (
  SELECT
    CASE WHEN regexp_full_match(OrderID, '-?[0-9]+') THEN TRY_CAST(OrderID AS INTEGER) END AS OrderID,
    CASE WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(OrderDate AS DATE) END AS OrderDate,
    NULLIF(Region, '') AS Region,
    CASE WHEN regexp_full_match(StoreID, '-?[0-9]+') THEN TRY_CAST(StoreID AS INTEGER) END AS StoreID,
    NULLIF(Product, '') AS Product,
    CASE WHEN regexp_full_match(Quantity, '-?[0-9]+') THEN TRY_CAST(Quantity AS INTEGER) END AS Quantity,
    CASE WHEN regexp_full_match(UnitPrice, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(UnitPrice AS DOUBLE) END AS UnitPrice,
    source_file, line_no, delivered_at,
    OrderID AS raw_OrderID, OrderDate AS raw_OrderDate, Region AS raw_Region, StoreID AS raw_StoreID,
    Product AS raw_Product, Quantity AS raw_Quantity, UnitPrice AS raw_UnitPrice
  FROM cur
)"""

TYPED_ORDER_ROWS_SQL = "WITH " + TYPED_ROWS_CTE + """
SELECT OrderID, OrderDate, Region, StoreID, Product, Quantity, UnitPrice, source_file, line_no, delivered_at
FROM typed
"""

# The bronze validity rule as a predicate over typed columns.
BRONZE_RULE = """(OrderID IS NOT NULL AND OrderDate IS NOT NULL AND Region IS NOT NULL AND Product IS NOT NULL
   AND Quantity IS NOT NULL AND Quantity > 0 AND UnitPrice IS NOT NULL AND UnitPrice > 0)"""

VALID_ORDER_ROWS_SQL = "WITH " + TYPED_ROWS_CTE + f"""
SELECT OrderID, OrderDate, Region, StoreID, Product, Quantity, UnitPrice, source_file, line_no, delivered_at
FROM typed WHERE {BRONZE_RULE}
"""

QUARANTINE_INVALID_ROWS_SQL = "WITH " + TYPED_ROWS_CTE + f"""
SELECT source_file, line_no, delivered_at,
  raw_OrderID AS OrderID, raw_OrderDate AS OrderDate, raw_Region AS Region, raw_StoreID AS StoreID,
  raw_Product AS Product, raw_Quantity AS Quantity, raw_UnitPrice AS UnitPrice,
  list_filter([
    CASE WHEN OrderID IS NULL THEN 'OrderID' END,
    CASE WHEN OrderDate IS NULL THEN 'OrderDate' END,
    CASE WHEN Region IS NULL THEN 'Region' END,
    CASE WHEN Product IS NULL THEN 'Product' END,
    CASE WHEN Quantity IS NULL OR Quantity <= 0 THEN 'Quantity' END,
    CASE WHEN UnitPrice IS NULL OR UnitPrice <= 0 THEN 'UnitPrice' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM typed WHERE NOT {BRONZE_RULE}
"""

QUARANTINE_REASONS_BY_FILE_SQL = "WITH " + TYPED_ROWS_CTE + f""",
q AS (
  SELECT source_file, unnest(list_filter([
    CASE WHEN OrderID IS NULL THEN 'OrderID' END,
    CASE WHEN OrderDate IS NULL THEN 'OrderDate' END,
    CASE WHEN Region IS NULL THEN 'Region' END,
    CASE WHEN Product IS NULL THEN 'Product' END,
    CASE WHEN Quantity IS NULL OR Quantity <= 0 THEN 'Quantity' END,
    CASE WHEN UnitPrice IS NULL OR UnitPrice <= 0 THEN 'UnitPrice' END
  ], lambda x: x IS NOT NULL)) AS reason
  FROM typed WHERE NOT {BRONZE_RULE}
),
f AS (SELECT source_file, count(*) AS file_rows FROM typed GROUP BY source_file)
SELECT q.source_file, reason, count(*) AS rows, any_value(f.file_rows) AS file_rows
FROM q JOIN f USING (source_file) GROUP BY q.source_file, reason
"""

# Silver's region standardisation: trim spaces, lower-case, capitalise after each space.
STANDARD_REGION = (
    "array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), "
    "lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"
)

# Bronze and silver, with exact decimal money kept alongside:
# rev_dec and price_dec are exact decimals, rev_cents and price_e10 integers.
SILVER_CTE = TYPED_ROWS_CTE + f""",
bronze AS (
  SELECT OrderID, OrderDate, Region, StoreID, Product, Quantity, UnitPrice,
    source_file AS ingestion_source, line_no, delivered_at,
    lpad(CAST(year(OrderDate) AS VARCHAR), 4, '0') AS year,
    lpad(CAST(month(OrderDate) AS VARCHAR), 2, '0') AS month,
    'VALID' AS record_status,
    CAST(raw_UnitPrice AS DECIMAL(27,10)) AS price_dec
  FROM typed WHERE {BRONZE_RULE}
),
silver AS (
  SELECT * EXCLUDE (_rn),
    CAST(rev_dec AS DOUBLE) AS Revenue,
    CAST(rev_dec * 100 AS HUGEINT) AS rev_cents,
    CAST(price_dec * 10000000000 AS HUGEINT) AS price_e10
  FROM (
    SELECT b.* REPLACE ({STANDARD_REGION} AS Region),
      round(Quantity * price_dec, 2) AS rev_dec,
      row_number() OVER (PARTITION BY OrderID ORDER BY delivered_at, ingestion_source, line_no) AS _rn
    FROM bronze b
  ) WHERE _rn = 1
)"""

BUILD_BRONZE_SQL = "WITH " + SILVER_CTE + """
SELECT OrderID, OrderDate, Region, StoreID, Product, Quantity, UnitPrice, ingestion_source, line_no,
  delivered_at, year, month, record_status
FROM bronze
"""

BUILD_SILVER_SQL = "WITH " + SILVER_CTE + """
SELECT OrderID, OrderDate, Region, StoreID, Product, Quantity, UnitPrice, ingestion_source, line_no,
  delivered_at, year, month, record_status, Revenue
FROM silver
"""


def mean_cents(units: str, count: str, per_cent: int = 1) -> str:
    """SQL for a non-negative mean, rounded half up to cents, from an integer sum of units.

    ``per_cent`` is how many units make a cent (1 for cents, 10**8 for 1e-10 units).
    """
    return f"CAST((2 * ({units}) + ({count}) * {per_cent}) // (2 * ({count}) * {per_cent}) AS DOUBLE) / 100"
