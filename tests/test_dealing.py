"""Rows are moved once for removing repeats and writing a layer, and deliveries are merged in few steps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from saleslake.operators import cleaning, dealing
from saleslake.plans import medallion
from saleslake.schemas import ORDER_ROWS_SCHEMA
from saleslake.sources import feed, layers
from saleslake.sources.layers import LakeLayout


def landed(spark, deliveries: list[tuple[str, int]]):
    """Rows made up for the test: each delivery (file, day) has 30 lines, ten of them of order 7, and lands twice."""
    lines = [
        (str(7 if i % 3 == 0 else 1000 * n + i), f"2025-0{1 + i % 2}-03", "north", "1", "Tablet", "1", f"{n + 1}.00",
         f"raw/sales/year=2025/month=01/{file}.csv", i, dt.datetime(2025, 3, day))
        for n, (file, day) in enumerate(deliveries) for i in range(2, 32)
    ]
    return spark.createDataFrame(lines * 2, ORDER_ROWS_SCHEMA)


def kept(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.drop("ingestion_timestamp").collect())


@pytest.mark.parametrize("rows_per_task", [dealing.ROWS_PER_TASK, 8])
def test_layers_are_built_with_one_shuffle_each(spark, lake_dir, monkeypatch, rows_per_task):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", rows_per_task)
    lake, rows = LakeLayout(lake_dir), landed(spark, [("a", 1), ("b", 1), ("a", 2)])
    medallion.write_bronze(spark, rows, lake)
    medallion.write_silver(spark, lake)
    expected = cleaning.bronze_rows(feed.typed_rows(rows), cleaning.run_timestamp())
    assert kept(layers.read_bronze(spark, lake)) == kept(expected)
    assert kept(layers.read_silver(spark, lake)) == kept(cleaning.silver_rows(expected))
    if rows_per_task > 8:
        bronze = layers.read_bronze(spark, lake)
        for dealt in (dealing.first_per_order(bronze), dealing.distinct_lines(bronze.withColumnRenamed("ingestion_source", "source_file"), 60)):
            assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_a_task_holds_few_rows(spark):
    dealt = dealing.deal(landed(spark, [("a", 1)]), "source_file", ["source_file", "line_no"], 40_000_000)
    assert 40_000_000 / dealt.rdd.getNumPartitions() <= 500_000


def test_partitions_are_written_without_sorting_rows_again(spark, lake_dir, monkeypatch):
    """More months than files that a task keeps open lose no row, and the setting is as before."""
    setting, during, save = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.save
    before = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *args: during.append(int(spark.conf.get(setting))) or save(self, *args))
    rows = spark.range(500).selectExpr("id", "cast(id % 100 as string) as month").repartition(2)
    layers.write_partitioned(rows, lake_dir, ("month",), dealt=True)
    assert during == [layers.OPEN_FILES] and spark.conf.get(setting) == before
    assert sorted(r["id"] for r in spark.read.parquet(lake_dir).collect()) == list(range(500))
