"""The landed main feed (``order_rows``): current rows and typed rows.

A file can be delivered again under the same path; the latest delivery
replaces the earlier one.  A retried copy can land the same delivery twice,
giving rows equal in every column.  *Current rows* are the rows of each
file's latest delivery, each ``(source_file, line_no, delivered_at)`` once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cells
from ..operators.joins import join_small
from ..schemas import LANDED_SCHEMAS, ORDER_COLUMNS, TYPED_ROWS_SCHEMA

ROW_KEY = ["source_file", "line_no", "delivered_at"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as ``<tables_dir>/<name>.parquet``, with its declared schema."""
    reader = spark.read
    if name in LANDED_SCHEMAS:
        reader = reader.schema(LANDED_SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def latest_deliveries(rows: DataFrame, file_col: str = "source_file") -> DataFrame:
    """One row per file with the landing time of its latest delivery."""
    return rows.groupBy(file_col).agg(F.max("delivered_at").alias("delivered_at"))


def landing_rank(tie_rank: str = "_tie_rank", line_no: str = "line_no") -> Column:
    """Fixed-width landing-order key of a current row: landing time, rank among files of that time, line.

    Current rows hold one delivery per file, so this gives landing order.  Being a
    plain decimal rather than a struct with text, ``min`` and ``min_by`` over it
    run as hash aggregates.  It leaves seven digits to the rank and fourteen to the line.
    """
    def shifted(value: Column, digits: int) -> Column:
        return value.cast("decimal(17,0)") * F.lit("1" + "0" * digits).cast(f"decimal({digits + 1},0)")

    key = shifted(F.unix_micros("delivered_at"), 21) + shifted(F.col(tie_rank), 14) + F.col(line_no).cast("decimal(20,0)")
    return key.cast("decimal(38,0)")


def latest_rows(rows: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows of each file's latest delivery with their ``landing_rank``; a landed line can still repeat.

    The per-file maximum is a map-side combined aggregate; the join with it
    broadcasts when the number of files is proven small.
    """
    same_time = Window.partitionBy("delivered_at").orderBy(file_col)
    latest = latest_deliveries(rows, file_col).withColumn("_tie_rank", F.row_number().over(same_time))
    kept = join_small(rows, latest, [file_col, "delivered_at"], how="inner")
    return kept.withColumn("landing_rank", landing_rank()).drop("_tie_rank")


def distinct_lines(rows: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Each landed line once.

    Rows are hash-partitioned on the row key first, since copies are rare and a
    map-side partial step would not shrink the data; the key spreads a hot file
    evenly over the cluster by line number.  Filter and project before this step,
    so that only the rows and columns in use are moved.
    """
    key = [file_col, "line_no", "delivered_at"]
    return rows.repartition(*key).dropDuplicates(key)


def current_rows(rows: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows of each file's latest delivery, each landed line once, with their ``landing_rank``."""
    return distinct_lines(latest_rows(rows, file_col), file_col)


def with_typed_cells(rows: DataFrame) -> DataFrame:
    """Keep the raw cells as ``raw_<column>`` and add the typed columns under their names."""
    raw = rows
    for c in ORDER_COLUMNS:
        raw = raw.withColumnRenamed(c, f"raw_{c}")
    typed = {
        "OrderID": cells.to_int32(F.col("raw_OrderID")),
        "OrderDate": cells.to_date(F.col("raw_OrderDate")),
        "Region": cells.empty_to_null(F.col("raw_Region")),
        "StoreID": cells.to_int32(F.col("raw_StoreID")),
        "Product": cells.empty_to_null(F.col("raw_Product")),
        "Quantity": cells.to_int32(F.col("raw_Quantity")),
        "UnitPrice": cells.to_double(F.col("raw_UnitPrice")),
    }
    return raw.withColumns(typed)


def typed_latest_rows(rows: DataFrame) -> DataFrame:
    """Typed rows of each file's latest delivery, for uses that filter before they remove copies or need not remove them."""
    return with_typed_cells(latest_rows(rows))


def typed_rows(rows: DataFrame) -> DataFrame:
    """Current rows with the seven order columns typed and the raw cells kept alongside."""
    return with_typed_cells(current_rows(rows))


def typed_order_rows(rows: DataFrame) -> DataFrame:
    """Current rows typed with the fixed order schema; unparsable cells are null."""
    return typed_rows(rows).select(*TYPED_ROWS_SCHEMA.fieldNames())


def typed_order_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed current rows of the main feed read from ``tables_dir``."""
    return typed_order_rows(read_table(spark, tables_dir, "order_rows"))
