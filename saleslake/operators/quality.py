"""Data-quality audit of the landed main feed.

Checks read the current rows with both their raw cells (``raw_<column>``)
and typed values, as produced by :func:`saleslake.sources.feed.typed_rows`.
A check yields one issue row ``(check, column, count, severity, sample_ids,
values_found)`` when its count is positive.

Every check is an aggregate.  Samples are bounded top-k scans
(``TakeOrderedAndProject``); the lists of distinct values are grouped first,
so only one row per distinct value ever moves.  Row-level counts and samples
are combined with ``unionByName`` and one more aggregate, never a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from ..config import materialize
from ..functions.cells import is_missing
from ..functions.money import percent_text, ratio_half_away
from ..functions.paths import folder_month, folder_year, landing_order
from ..functions.text import is_valid_region
from ..schemas import ISSUE_SCHEMA, ORDER_COLUMNS, VALID_PRODUCTS, VALID_REGIONS

QTY_MIN, QTY_MAX = 1, 1000
# The nine audit checks; checks_passed counts those without an issue.
CHECKS = (
    "MISSING_COLUMNS", "NULL_VALUES", "INVALID_QUANTITY", "INVALID_UNIT_PRICE", "INVALID_REGION",
    "DUPLICATE_ORDER_ID", "INVALID_DATE", "UNKNOWN_PRODUCT", "NON_POSITIVE_REVENUE",
)


# ---------------------------------------------------------------------------
# Row-level rules
# ---------------------------------------------------------------------------

def missing(column: str) -> Column:
    """The raw cell of ``column`` is missing: null, empty or 'NaN'."""
    return is_missing(F.col(f"raw_{column}"))


def bad_quantity() -> Column:
    """A present Quantity cell that is not a whole number from 1 to 1000."""
    q = F.col("Quantity")
    return ~missing("Quantity") & (q.isNull() | (q < QTY_MIN) | (q > QTY_MAX))


def bad_price() -> Column:
    """A present UnitPrice cell that is not a positive decimal."""
    p = F.col("UnitPrice")
    return ~missing("UnitPrice") & (p.isNull() | (p <= 0))


def bad_region() -> Column:
    """Region missing or not one of the four after stripping white space, ignoring case."""
    return missing("Region") | ~is_valid_region(F.col("raw_Region"))


def bad_product() -> Column:
    """Product missing or not exactly one of the catalogue names."""
    return missing("Product") | ~F.coalesce(F.col("raw_Product").isin(list(VALID_PRODUCTS)), F.lit(False))


def bad_date() -> Column:
    """Order date missing or not a real ``yyyy-MM-dd`` date."""
    return F.col("OrderDate").isNull()


def non_positive_revenue() -> Column:
    """Both values present and their exact product zero or negative (two negatives pass)."""
    q, p = F.col("Quantity"), F.col("UnitPrice")
    both = q.isNotNull() & p.isNotNull()
    return both & (((q <= 0) & (p >= 0)) | ((q >= 0) & (p <= 0)))


def score_row_ok() -> Column:
    """Row-level part of the score rule; the first-occurrence part is applied per order id."""
    q, p = F.col("Quantity"), F.col("UnitPrice")
    ok = q.between(QTY_MIN, QTY_MAX) & (p > 0) & is_valid_region(F.col("raw_Region")) & F.col("OrderDate").isNotNull()
    return F.coalesce(ok, F.lit(False))


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False)))


def landing_key(cells: DataFrame) -> Column:
    """Landing-order key: the fixed-width ``landing_rank`` of current rows, else the full struct."""
    return F.col("landing_rank") if "landing_rank" in cells.columns else landing_order()


def _ord_type(cells: DataFrame) -> str:
    """SQL type of :func:`landing_key` for these cells."""
    return "decimal(38,0)" if "landing_rank" in cells.columns else "struct<d:timestamp,f:string,l:bigint>"


# ---------------------------------------------------------------------------
# Issue rows
# ---------------------------------------------------------------------------

def _issue(parts: DataFrame, check: str, column: str | Column, severity: str, kind: str | None) -> DataFrame:
    """Fold count and sample rows into one issue row; no row when the count is 0.

    ``parts`` has columns ``count``, ``ord``, ``id`` and ``value``: count rows
    carry only ``count``, sample rows only the others.
    """
    entries = F.when(F.col("ord").isNotNull(), F.struct("ord", "id", "value"))
    folded = parts.agg(F.sum("count").alias("count"), F.sort_array(F.collect_list(entries)).alias("s"))
    ids = F.transform("s", lambda x: x["id"]) if kind == "ids" else F.lit(None).cast("array<int>")
    values = F.transform("s", lambda x: x["value"]) if kind == "values" else F.lit(None).cast("array<string>")
    col = F.lit(column) if isinstance(column, str) else column
    out = folded.select(
        F.lit(check).alias("check"),
        col.alias("column"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.lit(severity).alias("severity"),
        ids.alias("sample_ids"),
        values.alias("values_found"),
    )
    return out.filter(F.col("count") > 0)


def _count_part(cells: DataFrame, flag: Column) -> DataFrame:
    return cells.agg(_count_if(flag).cast("bigint").alias("count")).select(
        "count",
        F.lit(None).cast(_ord_type(cells)).alias("ord"),
        F.lit(None).cast(IntegerType()).alias("id"),
        F.lit(None).cast(StringType()).alias("value"),
    )


def _samples(rows: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows of a table with ``ord`` and ``id`` (a bounded top-k)."""
    return rows.orderBy("ord").limit(n).select(
        F.lit(None).cast(LongType()).alias("count"), "ord", "id", F.lit(None).cast(StringType()).alias("value")
    )


def _flagged(cells: DataFrame, flag: Column) -> DataFrame:
    """Landing position and typed order id of the flagged rows."""
    return cells.filter(F.coalesce(flag, F.lit(False))).select(landing_key(cells).alias("ord"), F.col("OrderID").alias("id"))


def _first_ids(cells: DataFrame, flag: Column) -> DataFrame:
    """Typed order ids of the first flagged rows in landing order."""
    return _samples(_flagged(cells, flag))


def _distinct_values(cells: DataFrame, flag: Column, column: str) -> DataFrame:
    """Distinct raw values of flagged rows with their rows and first landing position; missing cells as one null."""
    value = F.when(~missing(column), F.col(f"raw_{column}"))
    grouped = cells.filter(F.coalesce(flag, F.lit(False))).groupBy(value.alias("value")).agg(
        F.count(F.lit(1)).alias("count"), F.min(landing_key(cells)).alias("ord")
    )
    return grouped.select("count", "ord", F.lit(None).cast(IntegerType()).alias("id"), "value")


def _id_issue(cells: DataFrame, flag: Column, check: str, column: str) -> DataFrame:
    """Count and first order ids of the flagged rows, which are kept so that the feed is read once."""
    flagged = materialize(_flagged(cells, flag))
    count = _count_from(flagged.agg(F.count(F.lit(1)).alias("n")), "n", cells)
    return _issue(count.unionByName(_samples(flagged)), check, column, "HIGH", "ids")


def check_nulls(cells: DataFrame, columns: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """NULL_VALUES: one issue per column with missing cells."""
    counts = cells.agg(*[_count_if(missing(c)).cast("bigint").alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column", "count")
    return stacked.filter(F.col("count") > 0).select(
        F.lit("NULL_VALUES").alias("check"),
        "column",
        "count",
        F.lit("HIGH").alias("severity"),
        F.lit(None).cast("array<int>").alias("sample_ids"),
        F.lit(None).cast("array<string>").alias("values_found"),
    )


def check_quantity(cells: DataFrame) -> DataFrame:
    """INVALID_QUANTITY with the first three offending order ids."""
    return _id_issue(cells, bad_quantity(), "INVALID_QUANTITY", "Quantity")


def check_price(cells: DataFrame) -> DataFrame:
    """INVALID_UNIT_PRICE with the first three offending order ids."""
    return _id_issue(cells, bad_price(), "INVALID_UNIT_PRICE", "UnitPrice")


def check_region(cells: DataFrame) -> DataFrame:
    """INVALID_REGION with the distinct raw values found, in order of first appearance."""
    return _issue(_distinct_values(cells, bad_region(), "Region"), "INVALID_REGION", "Region", "MEDIUM", "values")


def check_products(cells: DataFrame) -> DataFrame:
    """UNKNOWN_PRODUCT with the distinct raw values found, in order of first appearance."""
    return _issue(_distinct_values(cells, bad_product(), "Product"), "UNKNOWN_PRODUCT", "Product", "MEDIUM", "values")


def check_dates(cells: DataFrame) -> DataFrame:
    """INVALID_DATE: order date missing or not a real date."""
    return _issue(_count_part(cells, bad_date()), "INVALID_DATE", "OrderDate", "HIGH", None)


def check_revenue(cells: DataFrame) -> DataFrame:
    """NON_POSITIVE_REVENUE: quantity times price zero or negative."""
    return _issue(_count_part(cells, non_positive_revenue()), "NON_POSITIVE_REVENUE", "Revenue", "HIGH", None)


def order_id_groups(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (``by``..., typed OrderID): rows, first landing position, and whether that first row passes.

    Null ids form one group.  The aggregate combines map-side, so a hot id
    (a third of all rows, say) is reduced before it is shuffled; over the
    fixed-width landing key it runs as a hash aggregate.
    """
    ord_ = landing_key(cells)
    return cells.groupBy(*by, "OrderID").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(ord_).alias("first"),
        F.min_by(score_row_ok(), ord_).alias("first_ok"),
    )


def _repeated_ids(cells: DataFrame) -> DataFrame:
    """Order ids of two or more rows: their rows, first landing position and id."""
    return order_id_groups(cells).filter(F.col("n") >= 2).select("n", F.col("first").alias("ord"), F.col("OrderID").alias("id"))


def check_duplicates(cells: DataFrame) -> DataFrame:
    """DUPLICATE_ORDER_ID: all rows of repeated ids, with the first three distinct ids."""
    repeated = materialize(_repeated_ids(cells))
    count = _count_from(repeated.agg(F.sum("n").alias("n")), "n", cells)
    return _issue(count.unionByName(_samples(repeated)), "DUPLICATE_ORDER_ID", "OrderID", "HIGH", "ids")


def missing_columns(present: list[str], expected: tuple[str, ...] = ORDER_COLUMNS) -> list[str]:
    """Expected names absent from ``present``, in expected order; extra names pass."""
    return [c for c in expected if c not in present]


def check_columns(headers: DataFrame, expected: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """MISSING_COLUMNS per file from a ``(source_file, names array<string>)`` table."""
    absent = F.filter(F.array(*[F.lit(c) for c in expected]), lambda c: ~F.array_contains(F.col("names"), c))
    out = headers.select("source_file", absent.alias("_absent")).filter(F.size("_absent") > 0)
    return out.select(
        "source_file",
        F.lit("MISSING_COLUMNS").alias("check"),
        F.array_join("_absent", ",").alias("column"),
        F.size("_absent").cast("bigint").alias("count"),
        F.lit("CRITICAL").alias("severity"),
        F.lit(None).cast("array<int>").alias("sample_ids"),
        F.lit(None).cast("array<string>").alias("values_found"),
    )


def audit_cells(cells: DataFrame) -> DataFrame:
    """The columns that the checks read, for audits that keep them between checks.

    Raw text stays only for Region and Product, whose failing values are reported;
    of the other raw cells it is enough to know whether they are missing.
    """
    reported = ("Region", "Product")
    raw = [F.col(f"raw_{c}") if c in reported else F.when(~missing(c), "present").alias(f"raw_{c}") for c in ORDER_COLUMNS]
    return cells.select(landing_key(cells).alias("landing_rank"), "OrderID", "OrderDate", "Quantity", "UnitPrice", *raw)


# ---------------------------------------------------------------------------
# Score, scorecard and report
# ---------------------------------------------------------------------------

def _score_columns(total: Column, valid: Column) -> list[Column]:
    return [
        total.cast("bigint").alias("total_records"),
        valid.cast("bigint").alias("valid_records"),
        (total - valid).cast("bigint").alias("invalid_records"),
        ratio_half_away(valid * 100, total, 2).alias("score"),
    ]


def quality_score(cells: DataFrame) -> DataFrame:
    """Total, valid and invalid rows and the valid percentage (null without rows)."""
    groups = order_id_groups(cells)
    agg = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("t"), _count_if(F.col("first_ok")).alias("v"))
    return agg.select(*_score_columns(F.col("t"), F.col("v")))


def quality_by(cells: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """The score computed separately within each group of ``by``; ids repeat only within a group."""
    groups = order_id_groups(cells, by)
    agg = groups.groupBy(*by).agg(F.sum("n").alias("t"), _count_if(F.col("first_ok")).alias("v"))
    return agg.select(*by, *_score_columns(F.col("t"), F.col("v")))


def quality_by_period(cells: DataFrame) -> DataFrame:
    """Score per folder period of the landed file."""
    with_period = cells.withColumns({"folder_year": folder_year("source_file"), "folder_month": folder_month("source_file")})
    return quality_by(with_period, ("folder_year", "folder_month"))


def quality_by_file(cells: DataFrame) -> DataFrame:
    """Score per landed file (its current delivery)."""
    return quality_by(cells, ("source_file", "delivered_at"))


def row_check_counts(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Row-level check counts in one aggregate, overall or per group of ``by``."""
    exprs = [
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        sum((_count_if(missing(c)) for c in ORDER_COLUMNS), F.lit(0)).cast("bigint").alias("missing_cells"),
        _count_if(bad_quantity()).cast("bigint").alias("invalid_quantity"),
        _count_if(bad_price()).cast("bigint").alias("invalid_price"),
        _count_if(bad_region()).cast("bigint").alias("invalid_region"),
        _count_if(bad_date()).cast("bigint").alias("invalid_dates"),
        _count_if(bad_product()).cast("bigint").alias("unknown_products"),
        _count_if(non_positive_revenue()).cast("bigint").alias("non_positive_revenue"),
    ]
    return cells.groupBy(*by).agg(*exprs) if by else cells.agg(*exprs)


def quality_scorecard(cells: DataFrame) -> DataFrame:
    """Eleven named metrics, each with its value as text and a PASS or WARN status."""
    groups = order_id_groups(cells)
    per_id = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("t"),
        _count_if(F.col("first_ok")).cast("bigint").alias("v"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).cast("bigint").alias("dups"),
    )
    rows = row_check_counts(cells)
    stacked = per_id.select("t", "v", "dups", *[F.lit(None).cast("bigint").alias(c) for c in rows.columns]).unionByName(
        rows.select(*[F.lit(None).cast("bigint").alias(c) for c in ("t", "v", "dups")], *rows.columns)
    )
    m = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    invalid = F.col("t") - F.col("v")
    score = ratio_half_away(F.col("v") * 100, F.col("t"), 2)

    def metric(name: str, value: Column, pass_when: Column) -> Column:
        return F.struct(
            F.lit(name).alias("metric"),
            value.alias("value"),
            F.when(F.coalesce(pass_when, F.lit(False)), "PASS").otherwise("WARN").alias("status"),
        )

    clean = invalid == 0

    def zero(c: str) -> Column:
        return F.col(c) == 0

    metrics = [
        metric("Total Records", F.col("t").cast("string"), clean),
        metric("Valid Records", F.col("v").cast("string"), clean),
        metric("Invalid Records", invalid.cast("string"), clean),
        metric("Quality Score", percent_text(score), clean),
        metric("Null Values", F.col("missing_cells").cast("string"), zero("missing_cells")),
        metric("Invalid Quantity", F.col("invalid_quantity").cast("string"), zero("invalid_quantity")),
        metric("Invalid Price", F.col("invalid_price").cast("string"), zero("invalid_price")),
        metric("Invalid Region", F.col("invalid_region").cast("string"), zero("invalid_region")),
        metric("Duplicate OrderIDs", F.col("dups").cast("string"), zero("dups")),
        metric("Invalid Dates", F.col("invalid_dates").cast("string"), zero("invalid_dates")),
        metric("Unknown Products", F.col("unknown_products").cast("string"), zero("unknown_products")),
    ]
    return m.select(F.explode(F.array(*metrics)).alias("m")).select("m.*")


def _count_from(totals: DataFrame, column: str, cells: DataFrame) -> DataFrame:
    """A count part taken from a one-row table of totals."""
    return totals.select(
        F.col(column).cast("bigint").alias("count"),
        F.lit(None).cast(_ord_type(cells)).alias("ord"),
        F.lit(None).cast(IntegerType()).alias("id"),
        F.lit(None).cast(StringType()).alias("value"),
    )


def audit_totals(cells: DataFrame, present: list[str]) -> tuple[DataFrame, DataFrame]:
    """Row-level check counts (one pass) and order-id totals (one grouping), each one materialised row."""
    row_counts = cells.agg(
        *[_count_if(missing(c)).cast("bigint").alias(f"null_{c}") for c in ORDER_COLUMNS if c in present],
        _count_if(bad_quantity()).cast("bigint").alias("INVALID_QUANTITY"),
        _count_if(bad_price()).cast("bigint").alias("INVALID_UNIT_PRICE"),
        _count_if(bad_date()).cast("bigint").alias("INVALID_DATE"),
        _count_if(non_positive_revenue()).cast("bigint").alias("NON_POSITIVE_REVENUE"),
    )
    groups = order_id_groups(cells)
    id_totals = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("t"),
        _count_if(F.col("first_ok")).cast("bigint").alias("v"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).cast("bigint").alias("DUPLICATE_ORDER_ID"),
    )
    return materialize(row_counts), materialize(id_totals)


def audit_issues(cells: DataFrame, present: list[str], totals: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Every issue of the nine checks; checks whose columns are missing are skipped.

    Counts come from :func:`audit_totals`; only the samples and the lists of
    values found read the rows again, each as a bounded top-k or a grouping.
    """
    absent = missing_columns(present)
    row_counts, id_totals = totals or audit_totals(cells, present)
    parts = []
    if absent:
        schema_issue = cells.sparkSession.createDataFrame(
            [("MISSING_COLUMNS", ",".join(absent), len(absent), "CRITICAL", None, None)], ISSUE_SCHEMA
        )
        parts.append(schema_issue)
    null_cols = [c for c in ORDER_COLUMNS if c not in absent]
    if null_cols:
        stacked = row_counts.select(*[F.col(f"null_{c}").alias(c) for c in null_cols]).unpivot([], null_cols, "column", "count")
        parts.append(stacked.filter(F.col("count") > 0).select(
            F.lit("NULL_VALUES").alias("check"), "column", "count", F.lit("HIGH").alias("severity"),
            F.lit(None).cast("array<int>").alias("sample_ids"), F.lit(None).cast("array<string>").alias("values_found"),
        ))

    def have(*cols: str) -> bool:
        return all(c not in absent for c in cols)

    if have("Quantity"):
        parts.append(_issue(_count_from(row_counts, "INVALID_QUANTITY", cells).unionByName(_first_ids(cells, bad_quantity())),
                            "INVALID_QUANTITY", "Quantity", "HIGH", "ids"))
    if have("UnitPrice"):
        parts.append(_issue(_count_from(row_counts, "INVALID_UNIT_PRICE", cells).unionByName(_first_ids(cells, bad_price())),
                            "INVALID_UNIT_PRICE", "UnitPrice", "HIGH", "ids"))
    if have("Region"):
        parts.append(check_region(cells))
    if have("OrderID"):
        parts.append(_issue(_count_from(id_totals, "DUPLICATE_ORDER_ID", cells).unionByName(_samples(_repeated_ids(cells))),
                            "DUPLICATE_ORDER_ID", "OrderID", "HIGH", "ids"))
    if have("OrderDate"):
        parts.append(_issue(_count_from(row_counts, "INVALID_DATE", cells), "INVALID_DATE", "OrderDate", "HIGH", None))
    if have("Product"):
        parts.append(check_products(cells))
    if have("Quantity", "UnitPrice"):
        parts.append(_issue(_count_from(row_counts, "NON_POSITIVE_REVENUE", cells), "NON_POSITIVE_REVENUE", "Revenue", "HIGH", None))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_audit(cells: DataFrame, present: list[str], dataset: str, run_ts: dt.datetime) -> DataFrame:
    """One report row: counts, score text, passed and failed checks, and every issue in check, column order."""
    totals = audit_totals(cells, present)
    issues = audit_issues(cells, present, totals)
    scored = missing_columns(present, ("OrderID", "OrderDate", "Region", "Quantity", "UnitPrice")) == []
    score = totals[1].select(*_score_columns(F.col("t"), F.col("v"))) if scored else cells.agg(F.count(F.lit(1)).alias("total_records")).select(
        F.col("total_records").cast("bigint"),
        F.lit(None).cast("bigint").alias("valid_records"),
        F.lit(None).cast("bigint").alias("invalid_records"),
        F.lit(None).cast("double").alias("score"),
    )
    issue_struct = F.struct(*[F.col(c) for c in ISSUE_SCHEMA.fieldNames()])
    entries = issues.select(issue_struct.alias("i"), *[F.lit(None).cast(t).alias(c) for c, t in (
        ("total_records", "bigint"), ("valid_records", "bigint"), ("invalid_records", "bigint"), ("score", "double"))])
    stacked = entries.unionByName(score.select(F.lit(None).cast(entries.schema["i"].dataType).alias("i"), *score.columns))
    folded = stacked.agg(
        F.sort_array(F.collect_list("i")).alias("issues"),
        F.max("total_records").alias("total_records"),
        F.max("valid_records").alias("valid_records"),
        F.max("invalid_records").alias("invalid_records"),
        F.max("score").alias("score"),
    )
    failed = F.size(F.array_distinct(F.transform("issues", lambda x: x["check"])))
    return folded.select(
        F.lit(run_ts).cast("timestamp").alias("run_timestamp"),
        F.lit(dataset).alias("dataset"),
        F.coalesce(F.col("total_records"), F.lit(0)).cast("bigint").alias("total_records"),
        "valid_records",
        "invalid_records",
        percent_text(F.col("score")).alias("data_quality_score"),
        (F.lit(len(CHECKS)) - failed).cast("int").alias("checks_passed"),
        failed.cast("int").alias("checks_failed"),
        "issues",
    )


def invalid_value_counts(cells: DataFrame) -> DataFrame:
    """Each raw Region and Product value failing its domain check, with rows and first landing position."""
    def failing(column: str, flag: Column) -> Column:
        value = F.when(~missing(column), F.col(f"raw_{column}"))
        return F.when(flag, F.struct(F.lit(column).alias("column"), value.alias("value")))

    found = F.array_compact(F.array(failing("Region", bad_region()), failing("Product", bad_product())))
    grouped = cells.select(landing_order().alias("place"), F.explode(found).alias("cell")).groupBy("cell.column", "cell.value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("place").alias("first")
    )
    return grouped.select(
        "column", "value", "rows", F.col("first.f").alias("first_source_file"), F.col("first.l").alias("first_line_no")
    )


def value_repairs(counts: DataFrame, max_distance: int = 2) -> DataFrame:
    """The region or catalogue product most likely meant by each failing value.

    ``counts`` comes from :func:`invalid_value_counts`.  ``distance`` is the fewest insertions, deletions and
    replacements of characters that lead to any known name, ignoring case and outer white space;
    ``suggestion`` is null if that is above ``max_distance`` or several names are as near.
    Every value is compared with all names, of which there are few.
    """
    plain = lambda c: F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    names = {"Region": VALID_REGIONS, "Product": VALID_PRODUCTS}
    known = F.create_map(*[x for column, each in names.items() for x in (F.lit(column), F.array(*map(F.lit, each)))])
    values = counts.where("value is not null").withColumn("plain", plain(F.col("value")))
    near = values.withColumn("names", F.transform(
        F.element_at(known, F.col("column")), lambda name: F.struct(F.levenshtein("plain", F.lower(name)).alias("distance"), name.alias("name"))
    )).withColumn("distance", F.array_min("names")["distance"])
    nearest = F.filter("names", lambda x: x["distance"] == F.col("distance"))
    suggestion = F.when((F.col("distance") <= max_distance) & (F.size(nearest) == 1), F.get(nearest, F.lit(0))["name"])
    return near.select("column", "value", "rows", suggestion.alias("suggestion"), "distance")
