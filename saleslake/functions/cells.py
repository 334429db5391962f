"""Typing of raw CSV text cells.

Cells arrive as text exactly as the sender wrote them.  Typing is strict and
never trims: a cell that does not match its pattern becomes null, so bad text
is kept apart from data.  Everything stays inside whole-stage codegen
(``rlike``, ``try_cast``, ``try_to_date``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign followed by ASCII digits only.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Optional minus sign, digits, optionally a point and more digits.
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
# Exactly four, two and two digits separated by hyphens.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Exact decimal used for money arithmetic: 17 integer and 10 fraction digits,
# so a product with a 32-bit quantity still fits Spark's 38-digit decimals.
MONEY_DECIMAL = "decimal(27,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int32(c: Column | str) -> Column:
    """Integer cell as ``int``; null unless digits with an optional '-' that fit 32 bits."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def to_int64(c: Column | str) -> Column:
    """Integer cell as ``bigint``; null unless digits with an optional '-' that fit 64 bits."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal such as '12', '-3' or '12.50'."""
    return _col(c).rlike(DECIMAL_PATTERN)


def to_double(c: Column | str) -> Column:
    """Decimal cell as ``double``; 'NaN', '1e3', '12,50' and '$5.00' are null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def to_money(c: Column | str) -> Column:
    """Decimal cell as an exact decimal, for sums and products without binary rounding."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(MONEY_DECIMAL))


def to_date(c: Column | str) -> Column:
    """Date cell; null unless exactly ``yyyy-MM-dd`` naming a real calendar date."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def empty_to_null(c: Column | str) -> Column:
    """The cell text, with an empty cell read as null."""
    c = _col(c)
    return F.when(c != "", c)


def is_missing(c: Column | str) -> Column:
    """Audit notion of a missing cell: null, empty, or 'NaN' in any letter case."""
    c = _col(c)
    return c.isNull() | (c == "") | (F.lower(c) == "nan")
