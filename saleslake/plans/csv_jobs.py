"""CSV feeds: partner-feed parsing, Parquet copies and type inference, loads of CSV folders, silver of both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.paths import folder_month, folder_year, period_path
from ..operators import cleaning
from ..operators.joins import join_small
from ..schemas import TYPED_ORDER_SCHEMA
from ..sources import csv_files, csv_text, feed, layers
from ..sources.layers import LakeLayout
from . import medallion

# Columns of the Parquet copy, plus its partition folders (period and file name).
COPY_SCHEMA = StructType(
    TYPED_ORDER_SCHEMA.fields
    + [StructField("source_file", StringType()), StructField("line_no", LongType())]
)
COPY_PARTITIONS = ("year", "month", "file")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.read_table(spark, tables_dir, "csv_lines")


def parse_csv_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner-feed lines bound by position to the order schema, malformed lines kept as text."""
    return csv_text.parse_csv_lines(_lines(spark, tables_dir))


def infer_csv_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type per file and header position, exposing schema drift."""
    return csv_text.infer_csv_types(_lines(spark, tables_dir))


def copy_to_parquet(lines: DataFrame, lake: LakeLayout) -> None:
    """Copy partner-feed files to Snappy Parquet, one folder per period and file.

    Columns are matched by header name; each copied file replaces only its own
    earlier copy (dynamic partition overwrite).
    """
    typed = csv_text.lines_by_header(lines)
    out = typed.withColumns(
        {
            "year": folder_year("source_file"),
            "month": folder_month("source_file"),
            "file": F.element_at(F.split("source_file", "/"), -1),
        }
    )
    (
        out.hint("rebalance", *COPY_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*COPY_PARTITIONS)
        .parquet(copy_root(lake))
    )


def copy_root(lake: LakeLayout) -> str:
    return f"{lake.root}/raw_parquet"


def read_copies(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """The Parquet copies with their typed columns, file and line."""
    schema = StructType(COPY_SCHEMA.fields + [StructField(c, StringType()) for c in COPY_PARTITIONS])
    return spark.read.schema(schema).parquet(copy_root(lake))


def copy_period_to_parquet(spark: SparkSession, lines: DataFrame, lake: LakeLayout, p_year: str, p_month: str, p_source_file: str) -> DataFrame:
    """Copy the one named partner-feed file of a period and return its copy as stored."""
    path = period_path(p_year, p_month, p_source_file)
    copy_to_parquet(lines.filter(F.col("source_file") == F.lit(path)), lake)
    stored = read_copies(spark, lake).filter(
        (F.col("year") == p_year) & (F.col("month") == p_month) & (F.col("file") == p_source_file)
    )
    return stored.select(*COPY_SCHEMA.fieldNames())


def copy_period_to_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every partner-feed file to Parquet in one job and return the union of the copies."""
    lake = LakeLayout.for_run(spark, "raw_copy")
    lines = _lines(spark, tables_dir)
    copy_to_parquet(lines, lake)
    files = lines.select("source_file").distinct()
    stored = read_copies(spark, lake).join(files, "source_file", "left_semi")
    return stored.select(*COPY_SCHEMA.fieldNames())


def load_csv_files(
    spark: SparkSession, root: str, lake: LakeLayout, deliveries: DataFrame | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Load the CSV files under ``<root>/raw/sales/year=/month=`` into bronze and return it as stored.

    ``deliveries`` (``source_file``, ``delivered_at``) says when files landed; a file that
    it does not name landed when it was last modified.  Invalid lines go to the
    quarantine table with their text cells.  ``fmt`` is the format of both tables.
    """
    lines = csv_files.landed_lines(spark, root)
    landed_at = F.col("modified_at")
    if deliveries is not None:
        lines = join_small(lines, feed.latest_deliveries(deliveries), ["source_file"], how="left")
        landed_at = F.coalesce("delivered_at", landed_at)
    medallion.write_bronze(spark, csv_text.order_cells(lines.withColumn("delivered_at", landed_at)), lake, fmt=fmt)
    return layers.read_bronze(spark, lake, fmt)


def write_silver_of_both_feeds(spark: SparkSession, lines: DataFrame, lake: LakeLayout) -> DataFrame:
    """Build silver from stored bronze and the Parquet copies of partner files; return it as stored.

    Both feeds follow the same rules: valid rows only, and per order id the first row
    in landing order, the main feed's if both landed alike.
    """
    copies = join_small(read_copies(spark, lake).select(*COPY_SCHEMA.fieldNames()), feed.latest_deliveries(lines), ["source_file"])
    partner = cleaning.bronze_rows(copies, cleaning.run_timestamp())
    both = layers.read_bronze(spark, lake).withColumn("feed", F.lit(1)).unionByName(partner.withColumn("feed", F.lit(2)))
    medallion.write_silver_rows(spark, lake, both, (*cleaning.SILVER_ORDER, "feed"))
    return layers.read_silver(spark, lake)


def partner_feed_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver over the main feed and the partner feed."""
    lake = LakeLayout.for_run(spark, "both_feeds")
    medallion.write_bronze(spark, feed.read_table(spark, tables_dir, "order_rows"), lake)
    copy_to_parquet(_lines(spark, tables_dir), lake)
    return write_silver_of_both_feeds(spark, _lines(spark, tables_dir), lake)
