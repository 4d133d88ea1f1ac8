"""Customer lifetime metrics and the customer report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.invoice_time import whole_days
from starledger.functions.money import MONEY_DECIMAL, repeated_money
from starledger.sources.tables import Warehouse

REPORT_COLUMNS = [
    "customer_id",
    "country",
    "customer_segment",
    "first_order_date",
    "last_order_date",
    "recency",
    "lifespan",
    "total_orders",
    "total_sales",
    "total_quantity",
    "total_products",
    "avg_order_value",
    "avg_monthly_spend",
]

# Days per "month" in the lifespan, and the tier thresholds of the report.
DAYS_PER_MONTH = 30
MIN_LIFESPAN_MONTHS = 9
VIP_SALES = 10000


def customer_metrics(wh: Warehouse) -> DataFrame:
    """Per (customer, country): distinct orders and products, exact sales,
    units, first and last order and lifespan in whole 30-day months.  Facts
    left-join customers and minutes, so unmatched facts keep null parts.

    Minutes join each fact (a repeated minute repeats it).  Facts are then
    aggregated per customer id and only the aggregate meets dim_customer: a
    (customer, country) row stored k times repeats the customer's facts k
    times, multiplying sums and leaving distinct counts and dates unchanged.
    """
    dated = wh.fact_invoices.join(
        wh.dim_date.select("datetime_id", "datetime"), "datetime_id", "left"
    )
    per_id = dated.groupBy("customer_id").agg(
        F.countDistinct("invoice_id").alias("total_orders"),
        F.sum(F.col("total").cast(MONEY_DECIMAL)).alias("_sales"),
        F.sum("quantity").cast("bigint").alias("_quantity"),
        F.countDistinct("product_id").alias("total_products"),
        F.min("datetime").alias("first_order_date"),
        F.max("datetime").alias("last_order_date"),
    )
    copies = wh.dim_customer.groupBy("customer_id", "country").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    k = F.coalesce(F.col("_copies"), F.lit(1))
    return per_id.join(copies, "customer_id", "left").select(
        "customer_id",
        "country",
        "total_orders",
        repeated_money(F.col("_sales"), k).alias("total_sales"),
        (F.col("_quantity") * k).cast("bigint").alias("total_quantity"),
        "total_products",
        "first_order_date",
        "last_order_date",
        F.floor(
            whole_days(F.col("first_order_date"), F.col("last_order_date")) / DAYS_PER_MONTH
        )
        .cast("bigint")
        .alias("lifespan"),
    )


def customer_report(
    wh: Warehouse,
    min_months: int = MIN_LIFESPAN_MONTHS,
    vip_sales: float = VIP_SALES,
) -> DataFrame:
    """Tier, recency and spending ratios per customer.  Recency is anchored
    at the latest minute of the whole minute dimension."""
    anchor = wh.dim_date.select(F.max("datetime")).scalar()
    m = customer_metrics(wh)
    lifespan, sales = F.col("lifespan"), F.col("total_sales")
    segment = (
        F.when((lifespan >= min_months) & (sales > vip_sales), "VIP")
        .when((lifespan >= min_months) & (sales <= vip_sales), "Regular")
        .otherwise("New")
    )
    return m.select(
        "customer_id",
        "country",
        segment.alias("customer_segment"),
        "first_order_date",
        "last_order_date",
        whole_days(F.col("last_order_date"), anchor).alias("recency"),
        "lifespan",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        F.when(sales == 0, F.lit(0.0))
        .otherwise(F.try_divide(sales, F.col("total_orders")))
        .alias("avg_order_value"),
        F.when(lifespan == 0, sales)
        .otherwise(F.try_divide(sales, lifespan.cast("double")))
        .alias("avg_monthly_spend"),
    )


def publish_report_view(report: DataFrame, name: str = "report_customers") -> DataFrame:
    """Publish the report as a temporary view, replacing any earlier one."""
    report.createOrReplaceTempView(name)
    return report
