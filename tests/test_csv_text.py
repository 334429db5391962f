"""Partner-feed CSV operators against a brute-force Python parser."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from saleslake.plans import csv_jobs
from saleslake.sources import csv_text
from saleslake.sources.layers import LakeLayout

from . import csv_reference as ref
from .compare import assert_same_rows, spark_rows
from .conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _rows(scale):
    return ref.load(os.path.join(data_dir(scale), "csv_lines.parquet"))


@pytest.mark.parametrize("scale", SCALES)
def test_parse_csv_lines_matches_line_by_line_parse(spark, scale):
    df = csv_jobs.parse_csv_lines_job(spark, data_dir(scale))
    assert_same_rows(spark_rows(df), [tuple(ref_norm(t)) for t in ref.parse(_rows(scale))])


@pytest.mark.parametrize("scale", SCALES)
def test_infer_csv_types_matches_brute_force(spark, scale):
    df = csv_jobs.infer_csv_types_job(spark, data_dir(scale))
    assert_same_rows(spark_rows(df), ref.infer(_rows(scale)))


@pytest.mark.parametrize("scale", SCALES)
def test_copy_to_parquet_matches_header_binding(spark, lake_dir, scale):
    df = csv_jobs.copy_period_to_parquet_job(spark, data_dir(scale))
    assert_same_rows(spark_rows(df), [tuple(ref_norm(t)) for t in ref.copy_by_header(_rows(scale))])


def ref_norm(t):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in t)


T0 = dt.datetime(2025, 2, 1, 8, 0, 0)
T1 = dt.datetime(2025, 2, 3, 8, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string, delivered_at timestamp")


def test_odd_lines_parse_by_position(spark):
    # Lines made up for the test: a byte-order mark, carriage returns, quoted
    # fields, a blank line, short and long lines, a retried copy and an older delivery.
    f = "raw/sales/year=2025/month=01/partner_feed_x.csv"
    rows = [
        (f, 1, "\ufefforderid,OrderDate,Region,StoreID,Product,Quantity,UnitPrice\r", T1),
        (f, 2, '7,2025-01-05,North,12,"Camera ""Pro""",2,"1,299.00"\r', T1),
        (f, 3, "", T1),
        (f, 4, "8,2025-02-30,South,,Tablet,1", T1),
        (f, 5, "9,2025-01-06,East,3,Drone,1,5.5,extra", T1),
        (f, 6, "10,2025-01-07,West,4,Laptop,2.0,9.99", T1),
        (f, 6, "10,2025-01-07,West,4,Laptop,2.0,9.99", T1),
        (f, 2, "old,delivery,,,,,", T0),
    ]
    got = {r["line_no"]: r for r in csv_text.parse_csv_lines(_lines(spark, rows)).collect()}
    assert sorted(got) == [2, 4, 5, 6]
    assert got[2]["Product"] == 'Camera "Pro"' and got[2]["UnitPrice"] is None
    assert got[2]["corrupt_record"] == '7,2025-01-05,North,12,"Camera ""Pro""",2,"1,299.00"'
    assert got[4]["OrderDate"] is None and got[4]["StoreID"] is None and got[4]["UnitPrice"] is None
    assert got[4]["corrupt_record"] is not None
    assert got[5]["UnitPrice"] == 5.5 and got[5]["corrupt_record"] is not None
    assert got[6]["Quantity"] is None and got[6]["corrupt_record"] is not None


def test_copy_binds_by_header_name_ignoring_case(spark, lake_dir):
    # Files made up for the test: a reordered, lower/upper-case header with an extra column.
    f = "raw/sales/year=2025/month=03/partner_feed_y.csv"
    other = "raw/sales/year=2025/month=03/partner_feed_z.csv"
    rows = [
        (f, 1, "\ufeffunitprice,ORDERID,Product,Region,OrderDate,Quantity,Note", T1),
        (f, 2, "4.50,11,Drone,North,2025-03-01,3,hello", T1),
        (f, 3, "5", T1),
        (other, 1, "OrderID,OrderDate,Region,StoreID,Product,Quantity,UnitPrice", T1),
        (other, 2, "12,2025-03-02,East,1,Tablet,1,2.00", T1),
    ]
    lake = LakeLayout(lake_dir)
    got = csv_jobs.copy_period_to_parquet(spark, _lines(spark, rows), lake, "2025", "03", "partner_feed_y.csv").collect()
    by_line = {r["line_no"]: r for r in got}
    assert sorted(by_line) == [2, 3]
    r = by_line[2]
    assert (r["OrderID"], r["OrderDate"], r["Region"], r["StoreID"], r["Product"], r["Quantity"], r["UnitPrice"]) == (
        11, dt.date(2025, 3, 1), "North", None, "Drone", 3, 4.5)
    assert by_line[3]["UnitPrice"] == 5.0 and by_line[3]["OrderID"] is None
    assert {r["source_file"] for r in got} == {f}
