"""Loading CSV folders, silver of both feeds and restated revenue."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from saleslake.plans import csv_jobs, medallion, report_jobs
from saleslake.schemas import ORDER_COLUMNS
from saleslake.sources.layers import LakeLayout

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir

HEADER = "OrderID,OrderDate,Region,StoreID,Product,Quantity,UnitPrice"
LANDED = dt.datetime(2025, 2, 1, 6)


def _land(root: str, name: str, text: str) -> str:
    folder = os.path.join(root, "raw/sales/year=2025/month=01")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return f"raw/sales/year=2025/month=01/{name}"


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_csv_folder_loads_like_the_same_cells_in_a_table(spark, lake_dir, fmt):
    # Exports made up for the test: a byte-order mark, carriage returns, an empty line,
    # quoted commas, an invalid line, an empty file, and one long enough for several blocks.
    marked = _land(lake_dir, "marked.csv", f'\ufeff{HEADER}\r\n1,2025-01-05,North,7,"Desk, oak",2,10.5\r\n\r\n2,2025-01-06,east,,Lamp,1,3\r\nx,,,,,,')
    _land(lake_dir, "empty.csv", "")
    long = _land(lake_dir, "long.csv", HEADER + "\n" + "".join(f"{n},2025-01-07,West,8,Lamp,1,{n}.25\n" for n in range(10, 5010)))
    cells = [(("1", "2025-01-05", "North", "7", "Desk, oak", "2", "10.5"), marked, 2), (("2", "2025-01-06", "east", None, "Lamp", "1", "3"), marked, 4)]
    cells += [((str(n), "2025-01-07", "West", "8", "Lamp", "1", f"{n}.25"), long, n - 8) for n in range(10, 5010)]
    columns = [*ORDER_COLUMNS, "source_file", "line_no", "delivered_at"]
    table = spark.createDataFrame([(*c, file, line, LANDED) for c, file, line in cells], ", ".join(
        f"{c} {'long' if c == 'line_no' else 'timestamp' if c == 'delivered_at' else 'string'}" for c in columns))
    deliveries = spark.createDataFrame([(marked, LANDED), (long, LANDED)], "source_file string, delivered_at timestamp")

    lake, same = LakeLayout(f"{lake_dir}/from_files"), LakeLayout(f"{lake_dir}/from_table")
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        loaded = csv_jobs.load_csv_files(spark, lake_dir, lake, deliveries, fmt)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    medallion.write_bronze(spark, table, same, fmt=fmt)
    expected = csv_jobs.layers.read_bronze(spark, same, fmt)
    names = [c for c in loaded.columns if c != "ingestion_timestamp"]
    assert_same_rows(spark_rows(loaded, names), spark_rows(expected, names))
    quarantined = spark.read.format(fmt).load(lake.quarantine).collect()
    assert [(r["OrderID"], r["line_no"]) for r in quarantined] == [("x", 5)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silver_of_both_feeds_keeps_the_first_row_of_either(spark, lake_dir, scale):
    both = {r["OrderID"]: r for r in csv_jobs.partner_feed_silver_job(spark, data_dir(scale)).collect()}
    main = {r["OrderID"]: r for r in medallion.build_silver_job(spark, data_dir(scale)).collect()}
    copies = csv_jobs.copy_period_to_parquet_job(spark, data_dir(scale))
    landed = spark.read.parquet(f"{data_dir(scale)}/csv_lines.parquet").groupBy("source_file").agg(F.max("delivered_at").alias("at"))
    first = {}
    for r in copies.join(landed, "source_file").collect():
        wanted = [r[c] for c in ("OrderID", "OrderDate", "Region", "Product", "Quantity", "UnitPrice")]
        if None not in wanted and r["Quantity"] > 0 and r["UnitPrice"] > 0:
            place = (r["at"], r["source_file"], r["line_no"])
            first[r["OrderID"]] = min(place, first.get(r["OrderID"], place))
    for order, r in main.items():
        place = (r["delivered_at"], r["ingestion_source"], r["line_no"])
        first[order] = min(place, first.get(order, place))
    assert {o: (r["delivered_at"], r["ingestion_source"], r["line_no"]) for o, r in both.items()} == first


def test_restated_revenue_compares_two_instants(spark, lake_dir):
    folder = data_dir("sf0.001")
    middle = report_jobs.restated_revenue_job(spark, folder).collect()
    late = report_jobs.restated_revenue_job(spark, folder, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).collect()
    early = report_jobs.restated_revenue_job(spark, folder, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)).collect()
    assert all(r["revenue_then"] == r["revenue_now"] and r["orders_then"] == r["orders_now"] for r in late)
    assert all(r["revenue_then"] == 0 and r["orders_then"] == 0 for r in early)
    assert sum(r["orders_now"] for r in middle) == medallion.lazy_silver(spark.read.parquet(f"{folder}/order_rows.parquet")).count()
    assert 0 < sum(r["orders_then"] for r in middle) < sum(r["orders_now"] for r in middle)
