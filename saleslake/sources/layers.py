"""Stored layers: layout, writes, read-back and catalog tables.

Layout under a lake root::

    raw_parquet/year=YYYY/month=MM/   Parquet copies of partner-feed files
    bronze/year=/month=/source_bucket=/   validated rows
    quarantine/                           rows that failed validation, with reasons
    silver/year=/month=/order_bucket=/    cleaned, one row per order
    silver_summaries/product|region   summaries written next to silver
    gold/region_kpi | top5_products | store_performance/Region=
    gold/quality/                     audit reports as JSON

Partitioned tables are always read back with an explicit schema so that
``month=01`` stays the string ``'01'``.

Inside each year/month partition, bronze is split into hash buckets of the
source file and silver into hash buckets of the order id.  A reload of some
files, or an upsert of some orders, then rewrites only their buckets instead
of whole months, which at scale hold terabytes.  The bucket count is
``spark.saleslake.layerBuckets`` (default 4).  A bucket value records the
count it was cut with (``4_3`` is bucket 3 of 4), so changing the count
between runs is safe: a replacement looks for old rows in the buckets of
every count found in the stored paths.
"""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..config import layer_buckets, lake_root
from ..schemas import (
    BRONZE_SCHEMA,
    PRODUCT_SUMMARY_SCHEMA,
    REGION_KPI_SCHEMA,
    REGION_SUMMARY_SCHEMA,
    SILVER_SCHEMA,
    STORE_PERFORMANCE_SCHEMA,
    TOP_PRODUCTS_SCHEMA,
)
from .storage import exists

PERIOD_COLUMNS = ("year", "month")
OPEN_FILES = 64  # of a task that writes partitions; it sorts the rows of any further ones
BRONZE_PARTITIONS = ("year", "month", "source_bucket")
SILVER_PARTITIONS = ("year", "month", "order_bucket")
# Bucket column of each bucketed layer, and the key it hashes.
BUCKETS = {"source_bucket": "ingestion_source", "order_bucket": "OrderID"}
BRONZE_STORAGE_SCHEMA = StructType(BRONZE_SCHEMA.fields + [StructField("source_bucket", StringType())])
SILVER_STORAGE_SCHEMA = StructType(SILVER_SCHEMA.fields + [StructField("order_bucket", StringType())])


def bucket_value(column: str, count: int):
    """Storage bucket of a key: ``<count>_<hash of the key mod count>``."""
    return F.concat(F.lit(f"{count}_"), F.pmod(F.xxhash64(F.col(column)), F.lit(count)).cast("string"))


def _bucket(spark: SparkSession, column: str):
    return bucket_value(column, layer_buckets(spark))


def stored_bucket_counts(spark: SparkSession, path: str, schema: StructType, bucket_col: str) -> set[int]:
    """Bucket counts used by the files of a stored table, from its file listing (no data read)."""
    found = set()
    pattern = re.compile(rf"/{re.escape(bucket_col)}=([0-9]+)_[0-9]+/")
    for f in read_layer(spark, path, schema).inputFiles():
        m = pattern.search(f)
        if m:
            found.add(int(m.group(1)))
    return found


def bronze_storage(df: DataFrame) -> DataFrame:
    """Bronze rows with their storage bucket (hash of the source file)."""
    return df.select(*BRONZE_SCHEMA.fieldNames()).withColumn("source_bucket", _bucket(df.sparkSession, "ingestion_source"))


def silver_storage(df: DataFrame) -> DataFrame:
    """Silver rows with their storage bucket (hash of the order id)."""
    return df.select(*SILVER_SCHEMA.fieldNames()).withColumn("order_bucket", _bucket(df.sparkSession, "OrderID"))


@dataclass(frozen=True)
class LakeLayout:
    """Paths of every layer table under one root."""

    root: str

    @classmethod
    def for_session(cls, spark: SparkSession, name: str | None = None) -> "LakeLayout":
        """The session's lake, or a named sub-lake of it for an isolated scenario."""
        root = lake_root(spark)
        return cls(root if name is None else f"{root}/{name}")

    @classmethod
    def for_run(cls, spark: SparkSession, name: str = "build") -> "LakeLayout":
        """A lake of its own for one run, so that runs over other tables never mix."""
        return cls(f"{lake_root(spark)}/runs/{name}-{uuid.uuid4().hex}")

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def product_summary(self) -> str:
        return f"{self.root}/silver_summaries/product"

    @property
    def region_summary(self) -> str:
        return f"{self.root}/silver_summaries/region"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    @property
    def quality(self) -> str:
        return f"{self.root}/gold/quality"

    def raw_parquet(self, year: str, month: str) -> str:
        return f"{self.root}/raw_parquet/year={year}/month={month}"

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/_streams/{name}"


# Schema of each gold table, and the partition column of the partitioned one.
GOLD_SCHEMAS = {
    "region_kpi": REGION_KPI_SCHEMA,
    "top5_products": TOP_PRODUCTS_SCHEMA,
    "store_performance": STORE_PERFORMANCE_SCHEMA,
}
GOLD_PARTITIONS = {"region_kpi": (), "top5_products": (), "store_performance": ("Region",)}


@contextlib.contextmanager
def open_files_together(spark: SparkSession) -> Iterator[None]:
    """Let each task keep a file open per partition that it writes, instead of sorting its rows by partition first.

    The sort would hold all rows of a task a second time, and spill them where memory is short.
    """
    files = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(files)
    spark.conf.set(files, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(files, before)


def add_rows(df: DataFrame, path: str, by: tuple[str, ...]) -> None:
    """Add rows that are already dealt to tasks by their bucket; stored files stay as they are."""
    with open_files_together(df.sparkSession):
        df.write.mode("append").partitionBy(*by).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: tuple[str, ...], fmt: str = "parquet", dealt: bool = False) -> None:
    """Replace a whole table, content and schema, partitioned by ``by``.

    A rebalance on the partition columns sizes the files; AQE splits a hot
    partition over several tasks instead of writing it from one.  Rows that are
    already ``dealt`` to tasks by their bucket are written as they are.
    """
    out = df.hint("rebalance", *by) if by and not dealt else df
    writer = out.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if by:
        writer = writer.partitionBy(*by)
    with open_files_together(df.sparkSession) if dealt else contextlib.nullcontext():
        writer.save(path)


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace an unpartitioned table, content and schema."""
    df.write.format(fmt).mode("overwrite").save(path)


def replace_partitions(df: DataFrame, path: str, by: tuple[str, ...] = PERIOD_COLUMNS, fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``, in files of even size; other partitions stay."""
    overwrite_partitions(df.hint("rebalance", *by), path, by, fmt)


def overwrite_partitions(df: DataFrame, path: str, by: tuple[str, ...], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``, with a file from each task that holds rows of them."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .save(path)
    )


def clear_partitions(spark: SparkSession, path: str, schema: StructType, by: tuple[str, ...], values: list[tuple[str, ...]]) -> None:
    """Empty the given partitions of a stored table, for partitions left without rows.

    Fewer values than partition columns stand for all partitions that start with them.
    Runs a static-partition ``INSERT OVERWRITE`` from an empty source through
    a temporary unmanaged catalog table; dropping that table keeps the files.
    """
    if not values:
        return
    table = f"saleslake_clear_{uuid.uuid4().hex[:12]}"
    empty = f"{table}_empty"
    data_cols = [f for f in schema.fields if f.name not in by]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(by)}) LOCATION '{path}'"
    )
    mode = "spark.sql.sources.partitionOverwriteMode"
    session_mode = spark.conf.get(mode)
    try:
        spark.conf.set(mode, "static")  # empties all partitions that a statement names only in part
        spark.createDataFrame([], schema).createOrReplaceTempView(empty)
        for vals in values:
            spec = ", ".join([*(f"{c} = '{v}'" for c, v in zip(by, vals)), *by[len(vals) :]])
            cols = ", ".join(f"`{c}`" for c in [*(f.name for f in data_cols), *by[len(vals) :]])
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {cols} FROM {empty}")
    finally:
        spark.conf.set(mode, session_mode)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(empty)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a stored table exists at ``path``."""
    return exists(spark, path)


def read_layer(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored layer with its partition columns, typed by ``schema``."""
    return spark.read.format(fmt).schema(schema).load(path)


def read_bronze(spark: SparkSession, lake: LakeLayout, fmt: str = "parquet") -> DataFrame:
    return read_layer(spark, lake.bronze, BRONZE_STORAGE_SCHEMA, fmt).select(*BRONZE_SCHEMA.fieldNames())


def bronze_of_sources(spark: SparkSession, lake: LakeLayout, sources: DataFrame) -> DataFrame:
    """Bronze rows of the given source files (column ``ingestion_source``), reading only their buckets."""
    counts = stored_bucket_counts(spark, lake.bronze, BRONZE_STORAGE_SCHEMA, "source_bucket") | {layer_buckets(spark)}
    wanted = sources.select(F.explode(F.array(*[bucket_value("ingestion_source", n) for n in sorted(counts)])).alias("b"))
    values = [r["b"] for r in wanted.distinct().collect()]
    stored = read_layer(spark, lake.bronze, BRONZE_STORAGE_SCHEMA).filter(F.col("source_bucket").isin(values))
    return stored.select(*BRONZE_SCHEMA.fieldNames())


def silver_of_orders(spark: SparkSession, lake: LakeLayout, orders: DataFrame) -> DataFrame:
    """Silver rows of the given order ids (column ``OrderID``), reading only their buckets."""
    counts = stored_bucket_counts(spark, lake.silver, SILVER_STORAGE_SCHEMA, "order_bucket") | {layer_buckets(spark)}
    wanted = orders.select(F.explode(F.array(*[bucket_value("OrderID", n) for n in sorted(counts)])).alias("b"))
    values = [r["b"] for r in wanted.distinct().collect()]
    stored = read_layer(spark, lake.silver, SILVER_STORAGE_SCHEMA).filter(F.col("order_bucket").isin(values))
    return stored.select(*SILVER_SCHEMA.fieldNames()).join(orders, "OrderID", "left_semi")


def read_silver(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    return read_layer(spark, lake.silver, SILVER_STORAGE_SCHEMA).select(*SILVER_SCHEMA.fieldNames())


def read_product_summary(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    return read_layer(spark, lake.product_summary, PRODUCT_SUMMARY_SCHEMA)


def read_region_summary(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    return read_layer(spark, lake.region_summary, REGION_SUMMARY_SCHEMA)


def _restore_empty_region(df: DataFrame) -> DataFrame:
    # Silver regions are never null, but an empty partition value is stored as
    # the default (null) partition; reading it back restores the empty text.
    return df.withColumn("Region", F.coalesce(F.col("Region"), F.lit("")))


def read_gold(spark: SparkSession, lake: LakeLayout, table: str) -> DataFrame:
    """Read one gold table by path, in its own format, with its schema."""
    schema = GOLD_SCHEMAS[table]
    df = read_layer(spark, lake.gold(table), schema).select(*schema.fieldNames())
    return _restore_empty_region(df) if GOLD_PARTITIONS[table] else df


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType, partition_by: tuple[str, ...] = (), fmt: str = "parquet"
) -> None:
    """Drop and recreate an unmanaged catalog table over stored files; the files are kept.

    Partitions of a partitioned table are discovered so they are visible at once.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt}{partitioned} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def read_catalog_gold(spark: SparkSession, table: str) -> DataFrame:
    """Read a registered gold table through the catalog."""
    df = spark.table(table).select(*GOLD_SCHEMAS[table].fieldNames())
    return _restore_empty_region(df) if GOLD_PARTITIONS[table] else df


def query_files(spark: SparkSession, path: str, schema: StructType, order: list, n: int = 5, fmt: str = "parquet") -> DataFrame:
    """Top ``n`` rows straight from stored files, with no catalog table."""
    return read_layer(spark, path, schema, fmt).orderBy(*order).limit(n)
