"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from saleslake import config


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it back.

    The reread table has a short lineage and a known size, and losing an executor
    costs at most the tasks then running.  Each call takes a folder of its own
    under the application's checkpoint folder; columnar files keep it small and
    let later steps read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{config.ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
