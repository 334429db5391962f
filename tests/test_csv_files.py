"""Reading real CSV files with an explicit schema or inferred types."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from saleslake.sources.csv_files import read_csv_inferred, read_csv_typed


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "sales.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


# A small export made up for the test, with a float quantity, an impossible
# date, a word for a price, a short line and a long line.
CSV = """OrderID,OrderDate,Region,StoreID,Product,Quantity,UnitPrice
1,2025-01-05,North,101,Laptop,2,999.99
2,2025-02-30,South,102,Tablet,2.0,x
3,2025-01-06,East,103
4,2025-01-07,West,104,Drone,1,5.50,surplus
"""


def test_typed_read_nulls_bad_fields_and_keeps_corrupt_lines(spark):
    rows = {r["OrderID"]: r for r in read_csv_typed(spark, _write(CSV), corrupt_column="_corrupt").collect()}
    assert rows[1]["OrderDate"] == dt.date(2025, 1, 5) and rows[1]["UnitPrice"] == 999.99 and rows[1]["_corrupt"] is None
    assert rows[2]["OrderDate"] is None and rows[2]["Quantity"] is None and rows[2]["UnitPrice"] is None
    assert rows[2]["_corrupt"] is not None
    assert rows[3]["Product"] is None and rows[3]["_corrupt"] is not None
    assert rows[4]["UnitPrice"] == 5.5
    assert all(r["source_file"].endswith("sales.csv") for r in rows.values())


def test_inferred_read_types_columns(spark):
    df = read_csv_inferred(spark, _write(CSV))
    types = dict(df.dtypes)
    assert types["OrderID"] == "int" and types["Region"] == "string"
