"""Reference SQL (DuckDB dialect) for the data-quality checks and scores."""

from ..sources.feed_sql import TYPED_ROWS_CTE, current_cte


def _missing(col: str) -> str:
    return f"(raw_{col} IS NULL OR raw_{col} = '' OR lower(raw_{col}) = 'nan')"


REGION_OK = (
    "coalesce(lower(regexp_replace(raw_Region, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) "
    "IN ('north', 'south', 'east', 'west'), false)"
)
PRODUCT_OK = (
    "coalesce(raw_Product IN ('Laptop', 'Smartphone', 'Tablet', 'Camera', 'Headphones', "
    "'Smartwatch', 'Printer', 'Drone', 'Monitor', 'Gaming Console'), false)"
)
BAD_QUANTITY = f"(NOT {_missing('Quantity')} AND (Quantity IS NULL OR Quantity < 1 OR Quantity > 1000))"
BAD_PRICE = f"(NOT {_missing('UnitPrice')} AND (UnitPrice IS NULL OR UnitPrice <= 0))"
BAD_REGION = f"({_missing('Region')} OR NOT {REGION_OK})"
BAD_PRODUCT = f"({_missing('Product')} OR NOT {PRODUCT_OK})"
BAD_REVENUE = "(Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND ((Quantity <= 0 AND UnitPrice >= 0) OR (Quantity >= 0 AND UnitPrice <= 0)))"
SCORE_OK = f"coalesce(Quantity BETWEEN 1 AND 1000 AND UnitPrice > 0 AND {REGION_OK} AND OrderDate IS NOT NULL, false)"

# Typed current rows with their position in landing order.
ORDERED_CTE = TYPED_ROWS_CTE + """,
ordered AS (
  SELECT *, row_number() OVER (ORDER BY delivered_at, source_file, line_no) AS pos FROM typed
)"""

_NO_LISTS = "CAST(NULL AS INTEGER[]) AS sample_ids, CAST(NULL AS VARCHAR[]) AS values_found"


def _count_issue(check: str, column: str, severity: str, flag: str) -> str:
    return "WITH " + ORDERED_CTE + f"""
SELECT '{check}' AS "check", '{column}' AS "column", count(*) AS count, '{severity}' AS severity, {_NO_LISTS}
FROM ordered WHERE {flag} HAVING count(*) > 0
"""


def _sampled_issue(check: str, column: str, flag: str) -> str:
    return "WITH " + ORDERED_CTE + f""",
flagged AS (SELECT * FROM ordered WHERE {flag})
SELECT '{check}' AS "check", '{column}' AS "column", count(*) AS count, 'HIGH' AS severity,
  (SELECT list(OrderID ORDER BY pos) FROM (SELECT OrderID, pos FROM flagged ORDER BY pos LIMIT 3)) AS sample_ids,
  CAST(NULL AS VARCHAR[]) AS values_found
FROM flagged HAVING count(*) > 0
"""


def _values_issue(check: str, column: str, flag: str) -> str:
    return "WITH " + ORDERED_CTE + f""",
flagged AS (SELECT *, CASE WHEN NOT {_missing(column)} THEN raw_{column} END AS value FROM ordered WHERE {flag}),
firsts AS (SELECT value, min(pos) AS first FROM flagged GROUP BY value)
SELECT '{check}' AS "check", '{column}' AS "column", count(*) AS count, 'MEDIUM' AS severity,
  CAST(NULL AS INTEGER[]) AS sample_ids,
  (SELECT list(value ORDER BY first) FROM firsts) AS values_found
FROM flagged HAVING count(*) > 0
"""


CHECK_NULLS_SQL = "WITH " + ORDERED_CTE + "\nSELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT 'NULL_VALUES' AS \"check\", '{c}' AS \"column\", count(*) FILTER (WHERE {_missing(c)}) AS count, "
    f"'HIGH' AS severity, {_NO_LISTS} FROM ordered"
    for c in ("OrderID", "OrderDate", "Region", "StoreID", "Product", "Quantity", "UnitPrice")
) + "\n) WHERE count > 0\n"

CHECK_QUANTITY_SQL = _sampled_issue("INVALID_QUANTITY", "Quantity", BAD_QUANTITY)
CHECK_PRICE_SQL = _sampled_issue("INVALID_UNIT_PRICE", "UnitPrice", BAD_PRICE)
CHECK_REGION_SQL = _values_issue("INVALID_REGION", "Region", BAD_REGION)
CHECK_PRODUCTS_SQL = _values_issue("UNKNOWN_PRODUCT", "Product", BAD_PRODUCT)
CHECK_DATES_SQL = _count_issue("INVALID_DATE", "OrderDate", "HIGH", "OrderDate IS NULL")
CHECK_REVENUE_SQL = _count_issue("NON_POSITIVE_REVENUE", "Revenue", "HIGH", BAD_REVENUE)

CHECK_DUPLICATES_SQL = "WITH " + ORDERED_CTE + """,
g AS (SELECT OrderID, count(*) AS n, min(pos) AS first FROM ordered GROUP BY OrderID HAVING count(*) >= 2)
SELECT 'DUPLICATE_ORDER_ID' AS "check", 'OrderID' AS "column", CAST(sum(n) AS BIGINT) AS count, 'HIGH' AS severity,
  (SELECT list(OrderID ORDER BY first) FROM (SELECT OrderID, first FROM g ORDER BY first LIMIT 3)) AS sample_ids,
  CAST(NULL AS VARCHAR[]) AS values_found
FROM g HAVING count(*) > 0
"""

CHECK_COLUMNS_SQL = "WITH " + current_cte("csv_lines") + """,
h AS (
  SELECT source_file,
    string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', ''), ',') AS names
  FROM cur WHERE line_no = 1
),
m AS (
  SELECT source_file,
    list_filter(['OrderID', 'OrderDate', 'Region', 'StoreID', 'Product', 'Quantity', 'UnitPrice'],
                lambda c: NOT list_contains(names, c)) AS absent
  FROM h
)
SELECT source_file, 'MISSING_COLUMNS' AS "check", array_to_string(absent, ',') AS "column",
  CAST(len(absent) AS BIGINT) AS count, 'CRITICAL' AS severity,
  CAST(NULL AS INTEGER[]) AS sample_ids, CAST(NULL AS VARCHAR[]) AS values_found
FROM m WHERE len(absent) > 0
"""


def _score_select(total: str, valid: str) -> str:
    return f"""CAST({total} AS BIGINT) AS total_records, CAST({valid} AS BIGINT) AS valid_records,
  CAST({total} - {valid} AS BIGINT) AS invalid_records,
  CASE WHEN {total} > 0 THEN CAST((CAST({valid} AS HUGEINT) * 20000 + {total}) // (2 * {total}) AS DOUBLE) / 100 END AS score"""


def _groups_cte(by: str) -> str:
    keys = f"{by}, " if by else ""
    part = f"PARTITION BY {by} " if by else ""
    return ORDERED_CTE + f""",
scored AS (SELECT *, {SCORE_OK} AS ok, row_number() OVER ({part}ORDER BY pos) AS p2 FROM ordered),
g AS (SELECT {keys}OrderID, count(*) AS n, arg_min(ok, p2) AS first_ok FROM scored GROUP BY {keys}OrderID)"""


QUALITY_SCORE_SQL = "WITH " + _groups_cte("") + f"""
SELECT {_score_select('coalesce(sum(n), 0)', 'count(*) FILTER (WHERE first_ok)')} FROM g
"""

QUALITY_BY_PERIOD_SQL = "WITH " + ORDERED_CTE.replace(
    "SELECT *, row_number()",
    "SELECT *, regexp_extract(source_file, '(?:^|/)year=([0-9]{4})(?:/|$)', 1) AS folder_year, "
    "regexp_extract(source_file, '(?:^|/)month=([0-9]{2})(?:/|$)', 1) AS folder_month, row_number()",
) + f""",
scored AS (SELECT *, {SCORE_OK} AS ok FROM ordered),
g AS (SELECT folder_year, folder_month, OrderID, count(*) AS n, arg_min(ok, pos) AS first_ok
      FROM scored GROUP BY folder_year, folder_month, OrderID)
SELECT folder_year, folder_month, {_score_select('sum(n)', 'count(*) FILTER (WHERE first_ok)')}
FROM g GROUP BY folder_year, folder_month
"""

QUALITY_BY_FILE_SQL = "WITH " + ORDERED_CTE + f""",
scored AS (SELECT *, {SCORE_OK} AS ok FROM ordered),
g AS (SELECT source_file, delivered_at, OrderID, count(*) AS n, arg_min(ok, line_no) AS first_ok
      FROM scored GROUP BY source_file, delivered_at, OrderID)
SELECT source_file, delivered_at, {_score_select('sum(n)', 'count(*) FILTER (WHERE first_ok)')}
FROM g GROUP BY source_file, delivered_at
"""

INVALID_VALUE_COUNTS_SQL = "WITH " + ORDERED_CTE + f""",
r AS (SELECT 'Region' AS "column", CASE WHEN NOT {_missing('Region')} THEN raw_Region END AS value, pos, source_file, line_no
      FROM ordered WHERE {BAD_REGION}),
p AS (SELECT 'Product' AS "column", CASE WHEN NOT {_missing('Product')} THEN raw_Product END AS value, pos, source_file, line_no
      FROM ordered WHERE {BAD_PRODUCT})
SELECT "column", value, count(*) AS rows, arg_min(source_file, pos) AS first_source_file, arg_min(line_no, pos) AS first_line_no
FROM (SELECT * FROM r UNION ALL SELECT * FROM p) GROUP BY "column", value
"""

_ROW_COUNTS = f"""
  count(*) AS rows,
  CAST({' + '.join(f"count(*) FILTER (WHERE {_missing(c)})" for c in ('OrderID', 'OrderDate', 'Region', 'StoreID', 'Product', 'Quantity', 'UnitPrice'))} AS BIGINT) AS missing_cells,
  count(*) FILTER (WHERE {BAD_QUANTITY}) AS invalid_quantity,
  count(*) FILTER (WHERE {BAD_PRICE}) AS invalid_price,
  count(*) FILTER (WHERE {BAD_REGION}) AS invalid_region,
  count(*) FILTER (WHERE OrderDate IS NULL) AS invalid_dates,
  count(*) FILTER (WHERE {BAD_PRODUCT}) AS unknown_products,
  count(*) FILTER (WHERE {BAD_REVENUE}) AS non_positive_revenue"""

FILE_QUALITY_COUNTS_SQL = "WITH " + ORDERED_CTE + f"""
SELECT source_file, {_ROW_COUNTS}
FROM ordered GROUP BY source_file
"""

QUALITY_SCORECARD_SQL = "WITH " + _groups_cte("") + f""",
s AS (SELECT coalesce(sum(n), 0) AS t, count(*) FILTER (WHERE first_ok) AS v,
        coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS dups FROM g),
c AS (SELECT {_ROW_COUNTS} FROM ordered),
m AS (
  SELECT 'Total Records' AS metric, CAST(t AS VARCHAR) AS value, t - v = 0 AS pass FROM s
  UNION ALL SELECT 'Valid Records', CAST(v AS VARCHAR), t - v = 0 FROM s
  UNION ALL SELECT 'Invalid Records', CAST(t - v AS VARCHAR), t - v = 0 FROM s
  UNION ALL SELECT 'Quality Score',
    CASE WHEN t > 0 THEN regexp_replace(CAST(CAST(CAST((CAST(v AS HUGEINT) * 20000 + t) // (2 * t) AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS VARCHAR), '(\\.[0-9])0$', '\\1') || '%' END,
    t - v = 0 FROM s
  UNION ALL SELECT 'Null Values', CAST(missing_cells AS VARCHAR), missing_cells = 0 FROM c
  UNION ALL SELECT 'Invalid Quantity', CAST(invalid_quantity AS VARCHAR), invalid_quantity = 0 FROM c
  UNION ALL SELECT 'Invalid Price', CAST(invalid_price AS VARCHAR), invalid_price = 0 FROM c
  UNION ALL SELECT 'Invalid Region', CAST(invalid_region AS VARCHAR), invalid_region = 0 FROM c
  UNION ALL SELECT 'Duplicate OrderIDs', CAST(dups AS VARCHAR), dups = 0 FROM s
  UNION ALL SELECT 'Invalid Dates', CAST(invalid_dates AS VARCHAR), invalid_dates = 0 FROM c
  UNION ALL SELECT 'Unknown Products', CAST(unknown_products AS VARCHAR), unknown_products = 0 FROM c
)
SELECT metric, value, CASE WHEN coalesce(pass, false) THEN 'PASS' ELSE 'WARN' END AS status FROM m
"""
