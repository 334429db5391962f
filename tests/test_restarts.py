"""Batches that stop half-way, late files and other faults of real deliveries.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from saleslake.functions.money import times_quantity
from saleslake.schemas import ORDER_ROWS_SCHEMA
from saleslake.sources import csv_text, layers
from saleslake.sources.layers import LakeLayout

FILE = "raw/sales/year=2025/month=01/pos_export_a.csv"


def order(order_id: str, date: str, price: str, line: int, landed: dt.datetime, file: str = FILE) -> tuple:
    return (order_id, date, "North", "1", "Tablet", "1", price, file, line, landed)


def land(spark, folder: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, ORDER_ROWS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_revenue_keeps_long_prices(spark):
    cases = [(1.004999999999, 1, 1.0), (1.005, 1, 1.01), (0.333, 3, 1.0), (123456789012345678901.0, 2, 246913578024691357802.0), (19.99, 1000, 19990.0)]
    rows = spark.createDataFrame([(p, q) for p, q, _ in cases], "p double, q int")
    assert [r[0] for r in rows.select(times_quantity(F.col("p"), F.col("q"))).collect()] == [e for *_, e in cases]


def test_lines_with_many_quotes(spark):
    lines = ['a,"b,""c""",d,', "," * 3, '"' * 100_000 + ",x", 'open,"never closed, x']
    found = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(csv_text.split_fields(F.col("line"))).collect()]
    assert found[0] == ["a", 'b,"c"', "d", ""] and found[1] == [""] * 4
    assert len(found[2]) == 2 and found[2][1] == "x" and found[3] == ["open", '"never closed, x']


def test_runs_have_lakes_of_their_own(spark):
    assert LakeLayout.for_run(spark, "x").root != LakeLayout.for_run(spark, "x").root
