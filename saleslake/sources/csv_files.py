"""Reading landed CSV files directly, for feeds that arrive as files rather than tables.

The typed reader never infers: it binds the header's columns by position to
an explicit schema, turns unparsable fields into nulls and can keep the raw
text of malformed lines in a corrupt-record column.  The inferring reader
exists to study a file's drift, not to load it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.joins import join_small
from ..schemas import TYPED_ORDER_SCHEMA

# A file's path from the landing folder on, as manifests name it.
LANDED_PATH = r"(raw/sales/year=[0-9]{4}/month=[0-9]{2}/.+)$"


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType = TYPED_ORDER_SCHEMA, corrupt_column: str | None = None
) -> DataFrame:
    """Header CSV with an explicit schema; unparsable fields become null.

    With ``corrupt_column`` the raw text of a malformed line is kept in that
    column.  The file path of every row is added as ``source_file``.
    """
    read_schema = schema
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
    )
    if corrupt_column:
        read_schema = StructType(schema.fields + [StructField(corrupt_column, StringType())])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    df = reader.schema(read_schema).csv(path)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types inferred from the values."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all CSV files under ``<root>/raw/sales``: ``source_file``, ``line_no``, ``line``, ``modified_at``.

    A line feed ends a line; lines are numbered from 1.  Spark reads a large file in
    blocks, each in order: a line's number is its place in its block plus the lines
    of the file's earlier blocks, so no file is read by one task or sorted.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    lines = files.text(f"{root.rstrip('/')}/raw/sales").select(
        F.regexp_extract("_metadata.file_path", LANDED_PATH, 1).alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("source_file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("source_file", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return join_small(lines, shifts, ["source_file", "block"]).select(
        "source_file", (F.col("place") + F.col("shift")).alias("line_no"), "line", "modified_at"
    )
