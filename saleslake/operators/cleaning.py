"""Bronze and silver cleaning steps.

Bronze keeps typed rows that pass a minimal validity rule; silver adds
revenue, standardises region text and keeps one row per order id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import times_quantity
from ..functions.text import standardize_region
from ..schemas import BRONZE_SCHEMA, ORDER_COLUMNS, POSITIVE_COLUMNS, REQUIRED_COLUMNS, SILVER_SCHEMA

# Silver keeps, per order id, the first row in this landing order.
SILVER_ORDER = ("delivered_at", "ingestion_source", "line_no")


def column_fails(name: str) -> Column:
    """True when the typed column breaks the bronze rule: null, or not positive where required."""
    c = F.col(name)
    if name in POSITIVE_COLUMNS:
        return c.isNull() | (c <= 0)
    return c.isNull()


def is_valid(required: tuple[str, ...] = REQUIRED_COLUMNS) -> Column:
    """Bronze rule over typed columns; never null."""
    ok = F.lit(True)
    for name in required:
        ok = ok & ~column_fails(name)
    return F.coalesce(ok, F.lit(False))


def valid_rows(typed: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Typed rows that pass the bronze rule; StoreID may be null."""
    return typed.filter(is_valid(required))


def invalid_rows(typed: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """The exact complement of :func:`valid_rows`."""
    return typed.filter(~is_valid(required))


def failure_reasons(required: tuple[str, ...] = REQUIRED_COLUMNS) -> Column:
    """Names of the columns that break the bronze rule, in schema order."""
    return F.array_compact(F.array(*[F.when(column_fails(n), F.lit(n)) for n in required]))


def quarantine_rows(typed_with_raw: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Invalid rows with their raw cells as landed and the reasons they fail."""
    return invalid_rows(typed_with_raw, required).select(
        "source_file",
        "line_no",
        "delivered_at",
        *[F.col(f"raw_{c}").alias(c) for c in ORDER_COLUMNS],
        failure_reasons(required).alias("reasons"),
    )


def run_timestamp() -> dt.datetime:
    """Start time of a run, with its time zone (UTC)."""
    return dt.datetime.now(dt.timezone.utc)


def add_ingestion_metadata(df: DataFrame, run_ts: dt.datetime | Column, source_col: str = "source_file") -> DataFrame:
    """Stamp one ingestion time per run, the source path and the record status."""
    ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
    return df.withColumns(
        {
            "ingestion_timestamp": ts,
            "ingestion_source": F.col(source_col),
            "record_status": F.lit("VALID"),
        }
    )


def add_period_columns(df: DataFrame, date_col: str = "OrderDate") -> DataFrame:
    """Text ``year`` (four digits) and ``month`` ('01'-'12') from the order date, not the folder."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.lpad(F.year(d).cast("string"), 4, "0"),
            "month": F.lpad(F.month(d).cast("string"), 2, "0"),
        }
    )


def bronze_rows(typed: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """Valid typed rows shaped as bronze."""
    out = add_period_columns(add_ingestion_metadata(valid_rows(typed), run_ts))
    return out.select(*BRONZE_SCHEMA.fieldNames())


def revenue(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Quantity times unit price on exact decimals, rounded half away from zero to cents."""
    return times_quantity(F.col(price), F.col(quantity))


def add_revenue(df: DataFrame, quantity: str = "Quantity", price: str = "UnitPrice") -> DataFrame:
    """Add the per-row ``Revenue`` column, rounded before any sum."""
    return df.withColumn("Revenue", revenue(quantity, price))


def standardize_text(df: DataFrame, cols: tuple[str, ...] = ("Region",)) -> DataFrame:
    """Standardise region text; Product is left as written."""
    return df.withColumns({c: standardize_region(c) for c in cols})


def dedup_keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the first in the given order (every order column ascending).

    ``row_number() == 1`` is planned as a group limit that also runs before
    the shuffle, so a hot key is cut to one row per map task before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def silver_shape(bronze: DataFrame) -> DataFrame:
    """Bronze rows with revenue and standardised region, in silver's columns (not yet one per id)."""
    return standardize_text(add_revenue(bronze)).select(*SILVER_SCHEMA.fieldNames())


def first_per_order(candidates: DataFrame) -> DataFrame:
    """One silver-shaped row per OrderID: the first in landing order."""
    return dedup_keep_first(candidates, ["OrderID"], list(SILVER_ORDER)).select(*SILVER_SCHEMA.fieldNames())


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Bronze with revenue, standardised region and one row per OrderID."""
    return first_per_order(silver_shape(bronze))


def quarantine_reasons_by_file(typed: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Invalid current rows per file and failing column, to send each sender targeted fixes.

    A row failing several columns counts once under each; ``rows`` per file
    and reason, with the file's current row count alongside.  Rows are first
    counted per file and set of reasons, of which there are few.
    """
    by_reasons = typed.groupBy("source_file", failure_reasons(required).alias("reasons")).agg(F.count(F.lit(1)).alias("n"))
    per_file = by_reasons.groupBy("source_file").agg(
        F.sum("n").alias("file_rows"), F.collect_list(F.struct("reasons", "n")).alias("counts")
    )
    counts = per_file.select("source_file", "file_rows", F.explode("counts").alias("c"))
    reasons = counts.select("source_file", "file_rows", F.explode("c.reasons").alias("reason"), F.col("c.n").alias("n"))
    return reasons.groupBy("source_file", "reason", "file_rows").agg(F.sum("n").alias("rows")).select(
        "source_file", "reason", "rows", "file_rows"
    )
