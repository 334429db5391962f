"""Summaries of made-up orders with hand-written expected values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from saleslake.operators import cleaning, metrics

COLUMNS = "OrderID int, StoreID int, Region string, Product string, Quantity int, UnitPrice double, OrderDate date"


def totals(spark, orders: list[tuple]):
    rows = [(k, *o, dt.date(2025, 1, 1)) for k, o in enumerate(orders)]
    return metrics.sales_totals(cleaning.add_revenue(spark.createDataFrame(rows, COLUMNS)))


def test_means_are_rounded_once(spark):
    prices = {"a": [1.00499999999999], "b": [1.005], "c": [1.0, 1.01], "d": [0.1, 0.2, 0.3], "e": [10.0, 10.0, 10.0, 10.02], "f": [2e-5]}
    found = metrics.product_summary(totals(spark, [(1, "North", k, 1, p) for k, each in prices.items() for p in each])).collect()
    assert {r.Product: r.AvgUnitPrice for r in found} == {"a": 1.0, "b": 1.01, "c": 1.01, "d": 0.2, "e": 10.01, "f": 0.0}
    assert {r.Product: r.TotalRevenue for r in found} == {"a": 1.0, "b": 1.01, "c": 2.01, "d": 0.6, "e": 40.02, "f": 0.0}


def test_prices_of_any_length(spark):
    sizes = {"24": float("9" * 24), "30": 1e30, "37": 3e36, "39": 5e38}
    orders = [(1, "North", k, 2, p) for k, p in sizes.items()] + [(2, "South", "x", 3, 123456789012.34), (2, "South", "x", 1, 0.01)]
    each = totals(spark, orders)
    found = {r.Product: r for r in metrics.product_summary(each).collect()}
    assert all(found[k].AvgUnitPrice == p and found[k].TotalRevenue == 2 * p for k, p in sizes.items())
    assert (found["x"].TotalRevenue, found["x"].AvgUnitPrice) == (370370367037.03, 61728394506.18)
    kpi = {r.Region: r for r in metrics.region_kpi(each).collect()}
    assert kpi["North"].MaxOrderValue == 1e39 and kpi["North"].MinOrderValue == 2 * float("9" * 24)
    assert kpi["South"].AvgOrderValue == 185185183518.52 and kpi["South"].TotalUnitsSold == 4


def test_stores_without_number_and_ties(spark):
    orders = [(None, "North", "a", 1, 5.0), (None, "North", "b", 1, 5.0), (None, "South", "a", 2, 1.0), (3, "North", "b", 1, 2.0)]
    each = totals(spark, orders)
    stores = {(r.StoreID, r.Region): (r.TotalRevenue, r.TotalOrders, r.UniqueProducts) for r in metrics.store_performance(each).collect()}
    assert stores == {(None, "North"): (10.0, 2, 2), (None, "South"): (2.0, 1, 1), (3, "North"): (2.0, 1, 1)}
    top = metrics.top_products(each, 2).collect()
    assert [(r.Rank, r.Product, r.TotalRevenue) for r in top] == [(1, "a", 7.0), (2, "b", 7.0)]


def test_whole_cents_equal_decimals(spark):
    cents = [1, 7, 29, 57, 99, 100, 115, 1999, 99999, 99_999_999, 100_000_000, 100_000_001, 4_503_599_627_370_497]
    orders = [("North", f"{c}", q, c / 100) for c in cents for q in (1, 3, 1000, 2_147_483_647)]
    rows = spark.createDataFrame([(1, *o) for o in orders], "StoreID int, Region string, Product string, Quantity int, UnitPrice double")
    found = cleaning.add_revenue(rows).collect()
    assert [r.Revenue for r in found] == [float(Decimal(repr(p)) * q) for *_, q, p in orders]
    summary = {r.Product: r for r in metrics.product_summary(metrics.sales_totals(cleaning.add_revenue(rows).filter("Quantity < 4"))).collect()}
    assert {k: r.TotalRevenue for k, r in summary.items()} == {f"{c}": float(Decimal(4 * c) / 100) for c in cents}
    assert {k: r.AvgUnitPrice for k, r in summary.items()} == {f"{c}": c / 100 for c in cents}


def test_summing_cents_needs_no_decimal_work(spark):
    """A decimal sum of each row takes several times as long as a sum of cents."""
    plan = metrics.sales_totals(cleaning.add_revenue(spark.createDataFrame([(1, "North", "a", 1, 5.0)], "StoreID int, Region string, Product string, Quantity int, UnitPrice double")))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(cast(rint" in text.lower()
