"""Patterns in silver over time and between products: outages, prices, baskets and outliers.

Orders are first reduced to one row for each store, product or price and day.  The
windows of this module run over those days, of which a store or product has few
however many orders it has.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import materialize
from ..functions.money import money, round_money
from ..schemas import VALID_PRODUCTS


def store_outage_spells(silver: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Runs of days on which a store sold nothing, from its first order to ``until`` (default: the last order of any store).

    ``missed_orders`` is what the store would have sold in them at its mean rate, which
    tells an outage from a quiet store's usual gaps.  Rows without a store are left out.
    """
    days = materialize(silver.where("StoreID is not null").groupBy("StoreID", "OrderDate").agg(F.count("*").alias("orders")))
    last = F.lit(until or days.agg(F.max("OrderDate")).first()[0]).cast("date")
    by_store = Window.partitionBy("StoreID")
    following = F.coalesce(F.lead("OrderDate").over(by_store.orderBy("OrderDate")), F.date_add(last, 1))
    spells = days.where(F.col("OrderDate") <= last).select(
        "StoreID",
        F.date_add("OrderDate", 1).alias("first_day"),
        F.date_sub(following, 1).alias("last_day"),
        F.sum("orders").over(by_store).alias("all_orders"),
        (F.datediff(last, F.min("OrderDate").over(by_store)) + 1).alias("calendar"),
    ).withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("bigint"))
    missed = F.col("days") * F.col("all_orders") / F.col("calendar")
    return spells.where("days > 0").select("StoreID", "first_day", "last_day", "days", missed.alias("missed_orders"))


def price_periods(silver: DataFrame) -> DataFrame:
    """From when to when each product had which price, with its orders in that time and those sold for less.

    A day's price is the most frequent one, the lower of equally frequent ones; days
    without orders end no period.  The last period of a product has no end.
    """
    prices = silver.groupBy("Product", "OrderDate", "UnitPrice").agg(F.count("*").alias("orders"))
    of_day = Window.partitionBy("Product", "OrderDate")
    usual = F.first("UnitPrice").over(of_day.orderBy(F.desc("orders"), "UnitPrice"))
    days = prices.withColumn("price", usual).groupBy("Product", "OrderDate").agg(
        F.first("price").alias("price"), F.sum("orders").alias("orders"), F.sum(F.when(F.col("UnitPrice") < F.col("price"), F.col("orders"))).alias("below")
    )
    by_product = Window.partitionBy("Product").orderBy("OrderDate")
    changed = (~F.col("price").eqNullSafe(F.lag("price").over(by_product))).cast("int")
    runs = days.withColumn("changed", changed).withColumn("run", F.sum("changed").over(by_product)).groupBy("Product", "run").agg(
        F.min("OrderDate").alias("valid_from"), F.first("price").alias("UnitPrice"),
        F.sum("orders").alias("orders"), F.coalesce(F.sum("below"), F.lit(0)).alias("orders_below"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("Product").orderBy("valid_from"))
    return runs.select("Product", "valid_from", F.date_sub(following, 1).alias("valid_to"), "UnitPrice", "orders", "orders_below")


def products_bought_together(silver: DataFrame, min_support: str = "0.01", catalogue: tuple[str, ...] = VALID_PRODUCTS) -> DataFrame:
    """Sets of products that at least ``min_support`` of all baskets hold, and how much more often than by chance.

    A basket is what one store sold on one day.  ``lift`` divides the support of a set by the
    product of its products' own supports.
    """
    baskets = silver.where(F.col("StoreID").isNotNull() & F.col("Product").isin(*catalogue))
    baskets = materialize(baskets.groupBy("StoreID", "OrderDate").agg(F.collect_set("Product").alias("items")))
    total = baskets.count()
    if not total:
        return silver.sparkSession.createDataFrame([], "products array<string>, baskets long, support double, lift double")
    least = Decimal(min_support) * total  # the miner's own bound is a double; this one decides
    found = FPGrowth(minSupport=float(min_support) * (1 - 1e-9)).fit(baskets).freqItemsets
    found = materialize(found.where(F.col("freq") >= F.lit(least)))
    single = {r["items"][0]: r["freq"] / total for r in found.where(F.size("items") == 1).collect()}  # bounded by the catalogue
    sets = found.where(F.size("items") > 1).select(F.sort_array("items").alias("products"), F.col("freq").alias("baskets"))
    supports = F.create_map(*[F.lit(x) for pair in single.items() for x in pair]) if single else F.lit(None).cast("map<string,double>")
    chance = F.aggregate("products", F.lit(1.0), lambda product, name: product * F.element_at(supports, name))
    support = F.col("baskets") / F.lit(total)
    return sets.select("products", "baskets", support.alias("support"), (support / chance).alias("lift"))


def _median(values: Column) -> Column:
    """Median of an array of exact decimals: its middle value or the mean of the middle two."""
    ordered = F.array_sort(values)
    middle = lambda shift: F.get(ordered, F.floor((F.size(values) + shift) / 2).cast("int"))
    return (middle(-1) + middle(0)) * F.lit(Decimal("0.5"))


def revenue_outliers(silver: DataFrame, factor: int = 10, days: int = 28, least: int = 7) -> DataFrame:
    """Store days whose revenue is far from the store's usual level in the ``days`` before.

    ``usual`` is the median of those days' revenue and ``spread`` the median distance from it.  A day is
    far off if it differs by more than ``factor`` times the spread; with fewer than ``least`` earlier
    days it is not judged.
    """
    daily = silver.where("StoreID is not null").groupBy("StoreID", "OrderDate").agg(F.sum(money("Revenue")).cast("decimal(30,2)").alias("revenue"))
    before = Window.partitionBy("StoreID").orderBy(F.unix_date("OrderDate")).rangeBetween(-days, -1)
    judged = daily.withColumn("earlier", F.collect_list("revenue").over(before)).where(F.size("earlier") >= least)
    judged = judged.withColumn("usual", _median(F.col("earlier")).cast("decimal(32,3)"))
    spread = _median(F.transform("earlier", lambda r: F.abs(r - F.col("usual")).cast("decimal(32,3)"))).cast("decimal(33,4)")
    judged = judged.withColumn("spread", spread)
    far = F.abs(F.col("revenue") - F.col("usual")) > F.col("spread") * F.lit(factor)
    return judged.where(far).select("StoreID", "OrderDate", *[F.col(c).cast("double").alias(c) for c in ("revenue", "usual", "spread")])


def revenue_cube(silver: DataFrame) -> DataFrame:
    """Revenue, orders and units by region, product and month, with every subtotal; a null stands for all."""
    rows = silver.select("Region", "Product", F.concat_ws("-", "year", "month").alias("month"), "Quantity", money("Revenue").alias("revenue"))
    return rows.cube("Region", "Product", "month").agg(
        round_money(F.sum("revenue")).alias("TotalRevenue"), F.count("*").alias("TotalOrders"), F.sum("Quantity").alias("TotalUnitsSold")
    )
