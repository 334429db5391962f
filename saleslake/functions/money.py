"""Exact money arithmetic.

Money is summed and averaged as exact decimals and rounded half away from
zero only at the end, so results never depend on binary floating point or on
how Spark splits an aggregate into partial and final steps.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_UNITS = 9e15  # doubles hold every whole number up to this one


def money(c: Column | str) -> Column:
    """A stored money value in cents precision back as the exact decimal that was written."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(38,2)")


def price(c: Column | str) -> Column:
    """A value with up to ten fraction digits, such as a unit price, as an exact decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(34,10)")


def times_quantity(unit_price: Column, quantity: Column) -> Column:
    """Quantity times price on exact decimals, rounded half away from zero to cents, as a double.

    Whole and fractional part are multiplied apart, so that only the fraction is
    rounded and prices of up to twenty digits keep all of them.  A larger price has
    no fraction as a double, and its product is rounded to a double once.  Prices in
    whole cents, which most are, need no decimals: their cents are multiplied as whole numbers.
    """
    cents = F.rint(unit_price * 100)
    product = cents * quantity
    in_cents = (unit_price > 0) & (quantity > 0) & (cents / 100 == unit_price) & (product <= EXACT_UNITS)
    exact = unit_price.try_cast("decimal(38,18)")
    whole = F.floor(exact).cast("decimal(20,0)")
    rounded = F.round((exact - whole).cast("decimal(19,18)") * quantity.cast("decimal(10,0)"), 2)
    any_price = F.coalesce((whole * quantity.cast("decimal(10,0)") + rounded).cast("double"), unit_price * quantity)
    return F.when(in_cents, product / 100).otherwise(any_price)


def round_money(c: Column) -> Column:
    """Round an exact decimal half away from zero to cents, as a double."""
    return F.round(c, 2).cast("double")


def ratio_half_away(numerator: Column, denominator: Column, digits: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` places, as a double.

    Uses Spark's integral division (``div``) on exact decimals, so a ratio just
    below a rounding boundary is never pushed across it by an intermediate
    rounding.  Operands of more than 20 integer digits are divided as doubles.
    Null when the denominator is 0 or null.
    """
    scale = 10 ** digits
    num = F.abs(numerator.try_cast("decimal(30,10)"))
    den = F.abs(denominator.try_cast("decimal(30,10)"))
    units = F.call_function("div", num * F.lit(2 * scale) + den, den * F.lit(2))
    negative = (numerator < 0) != (denominator < 0)
    signed = F.when(negative, -units).otherwise(units)
    large = F.round(numerator.cast("double") / denominator.cast("double"), digits)
    return F.when(denominator != 0, F.coalesce(signed.cast("double") / F.lit(float(scale)), large))


def mean_half_away(total: Column, count: Column, digits: int = 2) -> Column:
    """Mean of exact values from their sum and count, rounded half away from zero."""
    return ratio_half_away(total, count, digits)


def exact_sums(c: str, name: str) -> list[Column]:
    """Sums of a column of positive values of any size as ``<name>_whole``, ``<name>_fraction`` and ``<name>_large``.

    Whole parts, fractions to 18 digits, and values of more than 25 digits, which are
    summed as doubles, are kept apart, so that nothing is rounded early and nothing
    overflows.  Values in whole cents up to a million, which most are, are first summed as
    long cents, since decimals take several times as long.  :func:`summed_again` adds up
    partial sums; :func:`total_money` and :func:`mean_money` round them once.
    """
    in_cents = f"coalesce({c} > 0 and {c} <= 1e6 and rint({c} * 100) / 100 = {c}, false)"
    exact = f"try_cast({c} as decimal(38,18))"
    whole = f"coalesce(cast(floor({exact}) as decimal(25,0)), try_cast({c} as decimal(25,0)))"
    fraction = f"cast({exact} - floor({exact}) as decimal(19,18))"

    def of_others(value: str) -> str:  # the condition stands twice, since Spark takes what several sums share out of the filter alone
        return f"sum(if({in_cents}, null, {value})) filter (where not {in_cents})"

    cents = f"coalesce(sum(cast(rint({c} * 100) as bigint)) filter (where {in_cents}), 0)"
    sums = {
        "whole": f"cast(coalesce({of_others(whole)}, 0) + {cents} div 100 as decimal(35,0))",
        "fraction": f"cast(coalesce({of_others(fraction)}, 0) + cast({cents} % 100 as decimal(2,0)) * 0.01 as decimal(29,18))",
        "large": of_others(f"if({whole} is null, {c}, null)"),
    }
    return [F.expr(value).alias(f"{name}_{kind}") for kind, value in sums.items()]


def summed_again(name: str) -> list[Column]:
    """The sums of :func:`exact_sums` over several groups."""
    return [F.sum(f"{name}_{kind}").alias(f"{name}_{kind}") for kind in ("whole", "fraction", "large")]


def mean_money(name: str, count: Column) -> Column:
    """Mean of exactly summed values, rounded half away from zero to cents once, as a double.

    Sums of more than 18 digits have no cents as doubles and are divided as such.
    """
    whole, large = F.coalesce(f"{name}_whole", F.lit(0)), F.col(f"{name}_large")
    small = F.when(large.isNull(), whole.try_cast("long"))
    rest = (small % count).cast("decimal(12,0)") + F.coalesce(f"{name}_fraction", F.lit(0)).cast("decimal(31,18)")
    cents = F.call_function("div", rest * F.lit(200) + count.cast("decimal(12,0)"), count.cast("decimal(12,0)") * F.lit(2))
    mean = F.call_function("div", small, count).cast("decimal(19,0)") + cents.cast("decimal(17,0)") * F.lit(Decimal("0.01"))
    return F.coalesce(mean.cast("double"), (whole.cast("double") + F.coalesce(large, F.lit(0.0))) / count)


def total_money(name: str) -> Column:
    """Exactly summed values rounded half away from zero to cents once, as a double."""
    return mean_money(name, F.lit(1).cast("long"))


def percent_text(score: Column) -> Column:
    """A two-decimal percentage as its shortest text with at least one fraction digit, plus '%'.

    100 gives '100.0%', 97.5 gives '97.5%', 97.12 gives '97.12%'.
    """
    text = score.cast("decimal(20,2)").cast("string")
    return F.concat(F.regexp_replace(text, r"(\.[0-9])0$", "$1"), F.lit("%"))
