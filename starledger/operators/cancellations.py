"""Cancelled lines of the feed and the sales they can reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.functions.invoice_time import invoice_minute, minute_key

#: Invoice numbers of cancellations start with this letter.
CANCELLED = "C"


def cancellation_matching(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Each cancelled line with the latest earlier sale of that product to that customer.

    Lines and sales are sorted together per customer and product, so each line
    finds the last sale before it in one pass; of sales in one minute the greatest
    key counts.  A line without such a sale, or without a customer, has null sale
    columns.  Lines that fail the feed's quarantine rules are left out.
    """
    lines = (
        feed.where(F.col("InvoiceNo").startswith(CANCELLED))
        .dropDuplicates(["src_file", "line_no"])
        .select(
            "src_file",
            "line_no",
            F.col("CustomerID").alias("customer_id"),
            F.col("StockCode").alias("product_id"),
            F.col("Quantity").alias("quantity"),
            F.col("UnitPrice").alias("price"),
            minute_key(invoice_minute(F.col("InvoiceDate"))).alias("_at"),
        )
        .where("product_id is not null and quantity is not null and _at is not null")
    )
    sold = sales.where(~F.col("invoice_id").startswith(CANCELLED) & F.col("customer_id").isNotNull()).select(
        "customer_id",
        "product_id",
        F.col("datetime_id").alias("_at"),
        F.struct(
            F.col("invoice_key").alias("sale_invoice_key"),
            F.col("invoice_id").alias("sale_invoice_id"),
            F.col("datetime_id").alias("sale_datetime_id"),
        ).alias("_sale"),
    )
    before = (
        Window.partitionBy("customer_id", "product_id")
        .orderBy("_at", F.col("_sale").isNull(), "_sale.sale_invoice_key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        lines.where("customer_id is not null")
        .unionByName(sold, allowMissingColumns=True)
        .withColumn("_last", F.last("_sale", ignorenulls=True).over(before))
        .where("src_file is not null")
    )
    guests = lines.where("customer_id is null")
    return (
        matched.unionByName(guests, allowMissingColumns=True)
        .select("src_file", "line_no", "customer_id", "product_id", "quantity", "price", "_last.*")
    )
