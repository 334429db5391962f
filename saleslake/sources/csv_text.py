"""Partner-feed CSV files landed as text lines (``csv_lines``).

Lines are parsed with Spark built-ins only: a quote-aware regex split,
unquoting with ``transform``, and the strict cell typing of
:mod:`saleslake.functions.cells`.  Each file's header is joined back to its
data lines through a size-checked broadcast of one row per file, so a file
holding a third of all lines never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cells
from ..operators.joins import join_small
from ..schemas import ORDER_COLUMNS
from .feed import current_rows

# A comma and the field after it: text without quotes and commas, and quoted
# stretches, the last of which may lack its closing quote.  The quantifiers never
# give back what they matched, so the pattern reads a line once.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_BOM = "\ufeff"

# Typing of each order column, applied to a field's text.
_TYPERS = {
    "OrderID": cells.to_int32,
    "OrderDate": cells.to_date,
    "Region": lambda c: c,
    "StoreID": cells.to_int32,
    "Product": lambda c: c,
    "Quantity": cells.to_int32,
    "UnitPrice": cells.to_double,
}


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery, each line once, carriage returns removed."""
    return current_rows(lines).withColumn("line", clean_line(F.col("line")))


def split_fields(line: Column) -> Column:
    """Split a CSV line at commas outside double quotes; enclosing quotes removed, doubled quotes made single.

    Quotes toggle the quoted state from left to right.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))

    def unquote(f: Column) -> Column:
        quoted = f.rlike(r'\A"[\s\S]*"\z') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def header_names(header_line: Column) -> Column:
    """Header names: split at commas after dropping a leading byte-order mark, kept as written."""
    return F.split(F.regexp_replace(header_line, "^" + _BOM, ""), ",", -1)


def file_headers(current: DataFrame) -> DataFrame:
    """One row per file: its header names."""
    return current.filter(F.col("line_no") == 1).select("source_file", header_names(F.col("line")).alias("names"))


def data_lines(current: DataFrame) -> DataFrame:
    """Non-empty lines after the header, with their fields."""
    body = current.filter((F.col("line_no") >= 2) & (F.col("line") != ""))
    return body.withColumn("fields", split_fields(F.col("line")))


def _field(fields: Column, position: Column) -> Column:
    """Field at a 1-based position, null when out of range; empty text is null."""
    value = F.when((position >= 1) & (position <= F.size(fields)), F.try_element_at(fields, position))
    return F.when(value != "", value)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Data lines bound by position to the seven order columns, typed, with malformed lines kept as text.

    ``corrupt_record`` holds the line when it has not exactly seven fields or a
    non-empty field fails typing.
    """
    body = data_lines(current_lines(lines))
    texts = {c: _field(F.col("fields"), F.lit(i + 1)) for i, c in enumerate(ORDER_COLUMNS)}
    typed = {c: _TYPERS[c](texts[c]) for c in ORDER_COLUMNS}
    failed = F.lit(False)
    for c in ORDER_COLUMNS:
        failed = failed | (texts[c].isNotNull() & typed[c].isNull())
    corrupt = (F.size("fields") != len(ORDER_COLUMNS)) | failed
    return body.select(
        "source_file",
        "line_no",
        *[typed[c].alias(c) for c in ORDER_COLUMNS],
        F.when(corrupt, F.col("line")).alias("corrupt_record"),
    )


def order_cells(lines: DataFrame) -> DataFrame:
    """Data lines as rows of the main feed: text cells bound by position, with file, line and landing time."""
    cleaned = data_lines(lines.withColumn("line", clean_line(F.col("line"))))
    texts = [_field(F.col("fields"), F.lit(i + 1)).alias(c) for i, c in enumerate(ORDER_COLUMNS)]
    return cleaned.select(*texts, "source_file", "line_no", "delivered_at")


def lines_by_header(lines: DataFrame) -> DataFrame:
    """Data lines with fields matched to the order columns by header name, ignoring case.

    Header names that match no order column are dropped; order columns absent
    from the header are null.
    """
    current = current_lines(lines)
    headers = file_headers(current).select(
        "source_file",
        *[
            F.array_position(F.transform("names", lambda n: F.lower(n)), c.lower()).cast("int").alias(f"_pos_{c}")
            for c in ORDER_COLUMNS
        ],
    )
    body = join_small(data_lines(current), headers, ["source_file"], how="left")
    return body.select(
        "source_file",
        "line_no",
        *[_TYPERS[c](_field(F.col("fields"), F.coalesce(F.col(f"_pos_{c}"), F.lit(0)))).alias(c) for c in ORDER_COLUMNS],
    )


def infer_csv_types(lines: DataFrame) -> DataFrame:
    """Per file and header position, the narrowest type all non-empty values fit.

    int, then bigint, then double (decimals or integers), then date, else
    string; a position without values is string.  Fields beyond the header's
    length are ignored.
    """
    current = current_lines(lines)
    headers = file_headers(current).select("source_file", F.posexplode("names").alias("p", "column_name"))
    headers = headers.select("source_file", (F.col("p") + 1).cast("int").alias("position"), "column_name")
    values = data_lines(current).select("source_file", F.posexplode("fields").alias("p", "v"))
    values = values.select("source_file", (F.col("p") + 1).cast("int").alias("position"), "v").filter(F.col("v") != "")
    stats = values.groupBy("source_file", "position").agg(
        F.bool_and(cells.to_int32(F.col("v")).isNotNull()).alias("all_int"),
        F.bool_and(cells.to_int64(F.col("v")).isNotNull()).alias("all_bigint"),
        F.bool_and(cells.is_decimal_text(F.col("v"))).alias("all_double"),
        F.bool_and(cells.to_date(F.col("v")).isNotNull()).alias("all_date"),
    )
    joined = headers.join(stats, ["source_file", "position"], "left")
    kind = (
        F.when(F.col("all_int"), "int")
        .when(F.col("all_bigint"), "bigint")
        .when(F.col("all_double"), "double")
        .when(F.col("all_date"), "date")
        .otherwise("string")
    )
    return joined.select("source_file", "position", "column_name", kind.alias("inferred_type"))


def header_check_input(lines: DataFrame) -> DataFrame:
    """``(source_file, names)`` of each file's current header, for the column check."""
    return file_headers(current_lines(lines))
