"""Schemas, keys and text-width rules of the raw feed and the warehouse."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eight columns of a delivered invoice CSV, in file order.
RAW_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

RAW_SCHEMA = StructType(
    [
        StructField("InvoiceNo", StringType()),
        StructField("StockCode", StringType()),
        StructField("Description", StringType()),
        StructField("Quantity", IntegerType()),
        StructField("InvoiceDate", StringType()),
        StructField("UnitPrice", DoubleType()),
        StructField("CustomerID", LongType()),
        StructField("Country", StringType()),
    ]
)

# The landed feed: the CSV columns plus the file each line came from and its
# 1-based position among that file's data rows.  (src_file, line_no) is the
# file order that "last line wins" rules follow.
FEED_SCHEMA = StructType(
    RAW_SCHEMA.fields
    + [StructField("src_file", StringType()), StructField("line_no", LongType())]
)
LINE_ORDER = ["src_file", "line_no"]

DIM_CUSTOMER_SCHEMA = StructType(
    [StructField("customer_id", LongType()), StructField("country", StringType())]
)

DIM_DATE_SCHEMA = StructType(
    [
        StructField("datetime_id", StringType()),
        StructField("datetime", TimestampNTZType()),
        StructField("year", IntegerType()),
        StructField("quarter", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("hour", IntegerType()),
        StructField("minute", IntegerType()),
        StructField("day_name", StringType()),
    ]
)

DIM_PRODUCT_SCHEMA = StructType(
    [StructField("product_id", StringType()), StructField("description", StringType())]
)

FACT_INVOICES_SCHEMA = StructType(
    [
        StructField("invoice_key", LongType()),
        StructField("invoice_id", StringType()),
        StructField("datetime_id", StringType()),
        StructField("product_id", StringType()),
        StructField("customer_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("total", DoubleType()),
    ]
)

WAREHOUSE_TABLES = ["dim_customer", "dim_date", "dim_product", "fact_invoices"]
DIMENSIONS = ["dim_customer", "dim_date", "dim_product"]

TABLE_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "fact_invoices": FACT_INVOICES_SCHEMA,
}

# Primary key of each warehouse table.
TABLE_KEYS = {
    "dim_customer": "customer_id",
    "dim_date": "datetime_id",
    "dim_product": "product_id",
    "fact_invoices": "invoice_key",
}

# Maximum text widths, in characters, declared by the warehouse DDL.
TEXT_WIDTHS = {
    "dim_customer": {"country": 30},
    "dim_date": {"datetime_id": 15, "day_name": 10},
    "dim_product": {"product_id": 15, "description": 40},
    "fact_invoices": {"invoice_id": 10, "datetime_id": 15, "product_id": 15},
}

# Fact foreign keys: fact column -> (dimension table, label used in reports).
FACT_FOREIGN_KEYS = {
    "product_id": ("dim_product", "product"),
    "customer_id": ("dim_customer", "customer"),
    "datetime_id": ("dim_date", "date"),
}

# One fact row per invoice, minute, product, customer and unit price.
FACT_GRAIN = ["invoice_id", "datetime_id", "product_id", "customer_id", "price"]
FACT_COLUMNS = [f.name for f in FACT_INVOICES_SCHEMA.fields]
