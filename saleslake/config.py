"""Session settings and storage locations.

Layer tables are written under a lake root.  It is taken from the session:
``spark.saleslake.lakeRoot`` when set, else a folder under the cluster's
shared checkpoint directory (``spark.checkpoint.dir``), else under the SQL
warehouse directory.  Nothing defaults to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.saleslake.lakeRoot"
BROADCAST_ROWS_CONF = "spark.saleslake.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES_CONF = "spark.saleslake.broadcastMaxBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
LAYER_BUCKETS_CONF = "spark.saleslake.layerBuckets"
DEFAULT_LAYER_BUCKETS = 4

# Settings a job on this library expects; AQE re-plans joins and shuffle
# partition counts at runtime and splits skewed join partitions.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}


def apply_settings(spark: SparkSession) -> None:
    """Apply the recommended runtime settings to a session."""
    for key, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint directory the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one under the warehouse when unset."""
    found = checkpoint_dir(spark)
    if not found:
        found = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_saleslake_checkpoints"
        spark.sparkContext.setCheckpointDir(found)
    return found


def lake_root(spark: SparkSession) -> str:
    """Root folder of the layer tables (raw copies, bronze, silver, gold)."""
    explicit = spark.conf.get(LAKE_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/saleslake"


def layer_buckets(spark: SparkSession) -> int:
    """Hash buckets inside each year/month partition of bronze and silver."""
    return int(spark.conf.get(LAYER_BUCKETS_CONF, str(DEFAULT_LAYER_BUCKETS)))


def broadcast_max_rows(spark: SparkSession) -> int:
    """Largest row count a small join side may have to be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_max_bytes(spark: SparkSession) -> int:
    """Largest size, measured as text, that a small join side may have to be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def materialize(df: DataFrame) -> DataFrame:
    """Compute a (small) DataFrame once into the shared checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_together(*jobs: Callable[[], None]) -> None:
    """Run independent small Spark jobs at the same time; an error of one is raised when all have ended."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(job) for job in jobs]
    for job in running:
        job.result()


def stage(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it back.

    The reread table has a short lineage and a known size, and losing an executor
    costs at most the tasks then running.  Each call takes a folder of its own
    under the application's checkpoint folder; columnar files keep it small and
    let later steps read only the columns they need.  With ``by`` the files are
    partitioned by these columns, and a filter on them reads only its own files.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    (df.hint("rebalance", *by) if by else df).write.partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
