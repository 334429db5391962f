"""Reference SQL (DuckDB dialect) for the per-file results of period loads."""

from ..sources.feed_sql import BRONZE_RULE, TYPED_ROWS_CTE

_FOLDERS = """
  regexp_extract(source_file, '(?:^|/)year=([0-9]{4})(?:/|$)', 1) AS p_year,
  regexp_extract(source_file, '(?:^|/)month=([0-9]{2})(?:/|$)', 1) AS p_month"""

_PER_FILE = f"""
SELECT p_year, p_month, source_file, count(*) AS raw_rows,
  count(*) FILTER (WHERE {BRONZE_RULE}) AS bronze_rows,
  count(*) FILTER (WHERE NOT {BRONZE_RULE}) AS invalid_rows
FROM f"""

# Loading every folder period named in the manifest: one row per loaded file.
LOAD_EVERY_PERIOD_SQL = "WITH " + TYPED_ROWS_CTE + f""",
f AS (SELECT *, {_FOLDERS} FROM typed),
periods AS (SELECT DISTINCT period_year, period_month FROM landing_files)
""" + _PER_FILE + """
WHERE (p_year, p_month) IN (SELECT (period_year, period_month) FROM periods)
GROUP BY p_year, p_month, source_file
"""

# Backfilling from the first to the last manifest period, both included.
BACKFILL_MANIFEST_RANGE_SQL = "WITH " + TYPED_ROWS_CTE + f""",
f AS (SELECT *, {_FOLDERS} FROM typed),
bounds AS (SELECT min(period_year || period_month) AS lo, max(period_year || period_month) AS hi FROM landing_files)
""" + _PER_FILE + """
WHERE p_year || p_month BETWEEN (SELECT lo FROM bounds) AND (SELECT hi FROM bounds)
GROUP BY p_year, p_month, source_file
"""
