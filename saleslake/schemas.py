"""Column names, schemas and domain values of the sales order feed."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven data columns of an order line, in file order.
ORDER_COLUMNS = ("OrderID", "OrderDate", "Region", "StoreID", "Product", "Quantity", "UnitPrice")

# Regions accepted by the audit (compared after trimming, ignoring case).
VALID_REGIONS = ("North", "South", "East", "West")

# Catalogue product names accepted by the audit (compared exactly).
VALID_PRODUCTS = (
    "Laptop", "Smartphone", "Tablet", "Camera", "Headphones",
    "Smartwatch", "Printer", "Drone", "Monitor", "Gaming Console",
)

# Columns the bronze validity rule requires to be present.
REQUIRED_COLUMNS = ("OrderID", "OrderDate", "Region", "Product", "Quantity", "UnitPrice")

# Columns that must also be positive in bronze.
POSITIVE_COLUMNS = ("Quantity", "UnitPrice")

# Raw landed feed: every cell is text as written by the sender.
ORDER_ROWS_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ORDER_COLUMNS]
    + [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("delivered_at", TimestampType()),
    ]
)

# Partner feed: raw text lines of landed CSV files.
CSV_LINES_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("delivered_at", TimestampType()),
    ]
)

# Manifest: one row per file delivery.
LANDING_FILES_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("file_path", StringType()),
        StructField("feed", StringType()),
        StructField("period_year", StringType()),
        StructField("period_month", StringType()),
        StructField("delivery_no", IntegerType()),
        StructField("delivered_at", TimestampType()),
        StructField("declared_rows", LongType()),
        StructField("byte_size", LongType()),
        StructField("checksum", StringType()),
    ]
)

# Scheduled load runs.
PIPELINE_RUNS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("trigger_time", TimestampType()),
        StructField("p_year", StringType()),
        StructField("p_month", StringType()),
        StructField("p_source_file", StringType()),
        StructField("status", StringType()),
        StructField("failed_activity", StringType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
        StructField("message", StringType()),
    ]
)

# The seven order columns with their business types.
TYPED_ORDER_SCHEMA = StructType(
    [
        StructField("OrderID", IntegerType()),
        StructField("OrderDate", DateType()),
        StructField("Region", StringType()),
        StructField("StoreID", IntegerType()),
        StructField("Product", StringType()),
        StructField("Quantity", IntegerType()),
        StructField("UnitPrice", DoubleType()),
    ]
)

LANDING_COLUMNS = ("source_file", "line_no", "delivered_at")

TYPED_ROWS_SCHEMA = StructType(
    TYPED_ORDER_SCHEMA.fields
    + [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("delivered_at", TimestampType()),
    ]
)

BRONZE_SCHEMA = StructType(
    TYPED_ORDER_SCHEMA.fields
    + [
        StructField("ingestion_timestamp", TimestampType()),
        StructField("ingestion_source", StringType()),
        StructField("line_no", LongType()),
        StructField("delivered_at", TimestampType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("record_status", StringType()),
    ]
)

SILVER_SCHEMA = StructType(BRONZE_SCHEMA.fields + [StructField("Revenue", DoubleType())])

PRODUCT_SUMMARY_SCHEMA = StructType(
    [
        StructField("Product", StringType()),
        StructField("TotalRevenue", DoubleType()),
        StructField("TotalQuantity", LongType()),
        StructField("TotalOrders", LongType()),
        StructField("AvgUnitPrice", DoubleType()),
    ]
)

REGION_SUMMARY_SCHEMA = StructType(
    [
        StructField("Region", StringType()),
        StructField("TotalRevenue", DoubleType()),
        StructField("TotalQuantity", LongType()),
        StructField("TotalOrders", LongType()),
        StructField("AvgOrderValue", DoubleType()),
    ]
)

REGION_KPI_SCHEMA = StructType(
    [
        StructField("Region", StringType()),
        StructField("TotalRevenue", DoubleType()),
        StructField("TotalOrders", LongType()),
        StructField("TotalUnitsSold", LongType()),
        StructField("AvgOrderValue", DoubleType()),
        StructField("MaxOrderValue", DoubleType()),
        StructField("MinOrderValue", DoubleType()),
    ]
)

TOP_PRODUCTS_SCHEMA = StructType(
    [
        StructField("Product", StringType()),
        StructField("TotalRevenue", DoubleType()),
        StructField("TotalUnitsSold", LongType()),
        StructField("TotalOrders", LongType()),
        StructField("AvgUnitPrice", DoubleType()),
        StructField("Rank", LongType()),
    ]
)

STORE_PERFORMANCE_SCHEMA = StructType(
    [
        StructField("StoreID", IntegerType()),
        StructField("Region", StringType()),
        StructField("TotalRevenue", DoubleType()),
        StructField("TotalOrders", LongType()),
        StructField("TotalUnitsSold", LongType()),
        StructField("AvgOrderValue", DoubleType()),
        StructField("UniqueProducts", LongType()),
    ]
)

# One data-quality finding.
ISSUE_SCHEMA = StructType(
    [
        StructField("check", StringType()),
        StructField("column", StringType()),
        StructField("count", LongType()),
        StructField("severity", StringType()),
        StructField("sample_ids", ArrayType(IntegerType())),
        StructField("values_found", ArrayType(StringType())),
    ]
)


# Declared schema of each landed table; tables are read with it, never inferred.
LANDED_SCHEMAS = {
    "order_rows": ORDER_ROWS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "pipeline_runs": PIPELINE_RUNS_SCHEMA,
}
