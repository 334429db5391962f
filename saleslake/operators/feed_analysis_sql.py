"""Reference SQL (DuckDB dialect) for the feed, manifest and run reports."""

from ..sources.feed_sql import BRONZE_RULE, TYPED_ROWS_CTE

_CELLS = ("OrderID", "OrderDate", "Region", "StoreID", "Product", "Quantity", "UnitPrice")

REDELIVERY_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT ON (source_file, line_no, delivered_at) * FROM order_rows),
d AS (SELECT DISTINCT source_file, delivered_at FROM r),
k AS (
  SELECT source_file, delivered_at,
    row_number() OVER (PARTITION BY source_file ORDER BY delivered_at DESC) AS k,
    count(*) OVER (PARTITION BY source_file) AS deliveries
  FROM d
),
latest AS (SELECT r.* FROM r JOIN k USING (source_file, delivered_at) WHERE k.k = 1 AND k.deliveries >= 2),
prev AS (SELECT r.* FROM r JOIN k USING (source_file, delivered_at) WHERE k.k = 2),
pairs AS (
  SELECT coalesce(l.source_file, p.source_file) AS source_file,
    l.line_no IS NOT NULL AS in_latest, p.line_no IS NOT NULL AS in_prev,
    """ + " AND ".join(f"l.{c} IS NOT DISTINCT FROM p.{c}" for c in _CELLS) + """ AS same
  FROM latest l FULL OUTER JOIN prev p ON l.source_file = p.source_file AND l.line_no = p.line_no
)
SELECT pairs.source_file, kp.delivered_at AS previous_delivered_at, kl.delivered_at AS latest_delivered_at,
  count(*) FILTER (WHERE in_latest AND NOT in_prev) AS added,
  count(*) FILTER (WHERE in_prev AND NOT in_latest) AS removed,
  count(*) FILTER (WHERE in_latest AND in_prev AND NOT same) AS changed,
  count(*) FILTER (WHERE in_latest AND in_prev AND same) AS unchanged
FROM pairs
JOIN k kl ON kl.source_file = pairs.source_file AND kl.k = 1
JOIN k kp ON kp.source_file = pairs.source_file AND kp.k = 2
GROUP BY pairs.source_file, kp.delivered_at, kl.delivered_at
"""

CONFLICTING_DUPLICATE_ORDERS_SQL = "WITH " + TYPED_ROWS_CTE + """
SELECT OrderID, count(*) AS rows,
  count(DISTINCT (""" + ", ".join(f"raw_{c}" for c in _CELLS) + """)) AS versions,
  count(DISTINCT source_file) AS files,
  arg_min(source_file, (delivered_at, source_file, line_no)) AS first_source_file,
  arg_min(line_no, (delivered_at, source_file, line_no)) AS first_line_no
FROM typed WHERE OrderID IS NOT NULL
GROUP BY OrderID
HAVING count(*) >= 2 AND count(DISTINCT (""" + ", ".join(f"raw_{c}" for c in _CELLS) + """)) >= 2
"""

LATE_ROWS_BY_PERIOD_SQL = "WITH " + TYPED_ROWS_CTE + """,
d AS (
  SELECT regexp_extract(source_file, '(?:^|/)year=([0-9]{4})(?:/|$)', 1) AS folder_year,
    regexp_extract(source_file, '(?:^|/)month=([0-9]{2})(?:/|$)', 1) AS folder_month,
    lpad(CAST(year(OrderDate) AS VARCHAR), 4, '0') AS order_year,
    lpad(CAST(month(OrderDate) AS VARCHAR), 2, '0') AS order_month,
    year(OrderDate) * 12 + month(OrderDate) AS oi
  FROM typed WHERE OrderDate IS NOT NULL
)
SELECT folder_year, folder_month, order_year, order_month,
  CAST(CAST(folder_year AS INTEGER) * 12 + CAST(folder_month AS INTEGER) - oi AS INTEGER) AS months_late,
  count(*) AS rows
FROM d WHERE CAST(folder_year AS INTEGER) * 12 + CAST(folder_month AS INTEGER) <> oi
GROUP BY ALL
"""

MANIFEST_RECONCILIATION_SQL = """
WITH landed AS (
  SELECT 'pos_export' AS feed, source_file, delivered_at, count(DISTINCT line_no) AS n FROM order_rows GROUP BY ALL
  UNION ALL
  SELECT 'partner_feed', source_file, delivered_at, count(DISTINCT line_no) FROM csv_lines WHERE line_no >= 2 GROUP BY ALL
)
SELECT f.delivery_id, f.file_path, f.delivery_no, f.declared_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows,
  CASE WHEN f.declared_rows IS NULL THEN 'UNDECLARED'
       WHEN coalesce(l.n, 0) = 0 THEN 'MISSING'
       WHEN f.declared_rows = coalesce(l.n, 0) THEN 'MATCH'
       ELSE 'MISMATCH' END AS status
FROM landing_files f
LEFT JOIN landed l ON l.feed = f.feed AND l.source_file = f.file_path AND l.delivered_at = f.delivered_at
"""

DELIVERY_LATENESS_SQL = """
SELECT delivery_id, file_path, feed, period_year, period_month, delivered_at,
  CAST(floor((epoch_us(delivered_at) - epoch_us(make_timestamptz(
      CAST(period_year AS INTEGER) + CASE WHEN period_month = '12' THEN 1 ELSE 0 END,
      CASE WHEN period_month = '12' THEN 1 ELSE CAST(period_month AS INTEGER) + 1 END, 1, 0, 0, 0, 'UTC')))
    / 86400000000.0) AS INTEGER) AS days_after_period,
  delivery_no > 1 AS is_redelivery
FROM landing_files
"""

_PATH = "'raw/sales/year=' || p_year || '/month=' || p_month || '/' || p_source_file"

RUN_STATUS_BY_PERIOD_SQL = """
WITH f AS (
  SELECT p_year, p_month, p_source_file, arg_max(status, (started_at, run_id)) AS last_status
  FROM pipeline_runs GROUP BY ALL
)
SELECT r.p_year, r.p_month, count(*) AS runs,
  count(*) FILTER (WHERE status = 'Succeeded') AS succeeded,
  count(*) FILTER (WHERE status = 'Failed') AS failed,
  count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
  count(*) FILTER (WHERE status = 'InProgress') AS in_progress,
  count(DISTINCT r.p_source_file) AS files,
  (SELECT count(*) FROM f WHERE f.p_year = r.p_year AND f.p_month = r.p_month
     AND coalesce(f.last_status <> 'Succeeded', true)) AS files_not_succeeded,
  max(trigger_time) AS last_trigger
FROM pipeline_runs r GROUP BY r.p_year, r.p_month
"""

RUN_FAILURES_BY_ACTIVITY_SQL = f"""
SELECT failed_activity, count(*) AS failures, count(DISTINCT {_PATH}) AS files,
  min(started_at) AS first_failure, max(started_at) AS last_failure,
  arg_max(message, (started_at, run_id)) AS last_message
FROM pipeline_runs WHERE status = 'Failed' GROUP BY failed_activity
"""

PENDING_LOADS_SQL = f"""
WITH latest AS (
  SELECT file_path, max(delivered_at) AS delivered_at FROM landing_files WHERE feed = 'pos_export' GROUP BY file_path
),
r AS (SELECT {_PATH} AS file_path, status, started_at, run_id FROM pipeline_runs),
j AS (
  SELECT l.file_path, l.delivered_at, r.status, r.started_at, r.run_id
  FROM latest l LEFT JOIN r ON r.file_path = l.file_path AND r.started_at > l.delivered_at
)
SELECT file_path, delivered_at, count(started_at) AS tries,
  arg_max(status, (started_at, run_id)) FILTER (WHERE started_at IS NOT NULL) AS last_status
FROM j GROUP BY file_path, delivered_at
HAVING count(*) FILTER (WHERE status = 'Succeeded') = 0
"""


ORDER_HISTORY_SQL = "WITH " + TYPED_ROWS_CTE.replace("FROM cur", "FROM (SELECT DISTINCT ON (source_file, line_no, delivered_at) * FROM order_rows)") + f""",
deliveries AS (
  SELECT source_file, delivered_at, lead(delivered_at) OVER (PARTITION BY source_file ORDER BY delivered_at) AS superseded_at
  FROM (SELECT DISTINCT source_file, delivered_at FROM order_rows)
)
SELECT OrderID, OrderDate, Region, StoreID, Product, Quantity, UnitPrice, source_file, line_no, delivered_at,
  row_number() OVER (PARTITION BY OrderID ORDER BY delivered_at, source_file, line_no) AS version, superseded_at
FROM typed JOIN deliveries USING (source_file, delivered_at)
WHERE {BRONZE_RULE}
"""

CHECKSUM_MISMATCHES_SQL = """
WITH f AS (SELECT *, octet_length(encode(content)) AS landed_size, md5(content) AS landed_checksum FROM raw_files),
p AS (
  SELECT *, CASE WHEN content IS NULL THEN 'MISSING' WHEN sent_size <> landed_size THEN 'SIZE'
    WHEN lower(sent_checksum) <> landed_checksum THEN 'CHECKSUM' END AS problem
  FROM f
)
SELECT file_id, file_path, delivered_at, sent_size, landed_size, sent_checksum, landed_checksum, problem
FROM p WHERE problem IS NOT NULL
"""
