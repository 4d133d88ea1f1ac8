"""Customers who come back: purchases by months since the first one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.functions.money import MONEY_DECIMAL
from starledger.sources.tables import Warehouse


def cohort_retention(wh: Warehouse) -> DataFrame:
    """Per month of first purchase and months since then: customers who bought,
    their share of the cohort in percent, and what they spent.

    Facts shrink to one row per customer and month before customers are grouped
    into cohorts.  Months in which nobody of a cohort bought are absent.
    """
    month = F.year("datetime") * 12 + F.month("datetime") - 1
    dated = wh.fact_invoices.where("customer_id is not null").join(
        wh.dim_date.select("datetime_id", month.alias("_month")), "datetime_id"
    )
    monthly = dated.groupBy("customer_id", "_month").agg(F.sum(F.col("total").cast(MONEY_DECIMAL)).alias("_spent"))
    cohort = F.min("_month").over(Window.partitionBy("customer_id"))
    rows = (
        monthly.withColumn("_cohort", cohort)
        .groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("_spent").cast("double").alias("revenue"))
    )
    # Everybody buys in the cohort's own month, and nobody in more than all of it.
    size = F.max("customers").over(Window.partitionBy("_cohort"))
    return rows.withColumn("cohort_size", size).select(
        F.floor(F.col("_cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since",
        "customers",
        "cohort_size",
        (F.lit(100.0) * F.col("customers") / F.col("cohort_size")).alias("pct"),
        "revenue",
    )
