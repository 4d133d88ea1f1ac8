"""Sales reports over the stored star schema.

Facts join dimensions with inner equi-joins: a fact counts once per matching
dimension row (a repeated dimension key counts it again) and unmatched facts
drop out.  Money is summed exactly.  Top-k ties are broken by the group
columns ascending, nulls first; text compares by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.functions.invoice_time import WEEK_ORDER
from starledger.functions.money import MONEY_DECIMAL, exact_sum
from starledger.sources.tables import Warehouse


def _top(df: DataFrame, metric: str, group_cols: list[str], n: int) -> DataFrame:
    order = [F.col(metric).desc()] + [F.col(c).asc_nulls_first() for c in group_cols]
    return df.orderBy(*order).limit(n)


def _with_dates(wh: Warehouse, *cols: str) -> DataFrame:
    return wh.fact_invoices.join(wh.dim_date.select("datetime_id", *cols), "datetime_id")


def _per_country(wh: Warehouse, *aggs) -> DataFrame:
    """Facts aggregated per customer first, so that only one row per customer
    (not every fact, and not a hot customer's thousands of lines) meets the
    customer dimension; the per-customer partial results are then combined
    per country.  ``aggs`` are (name, per-customer aggregate) pairs whose
    per-country result is the sum of the partial results."""
    partial = wh.fact_invoices.groupBy("customer_id").agg(*[a.alias(n) for n, a in aggs])
    joined = partial.join(wh.dim_customer.select("customer_id", "country"), "customer_id")
    return joined.groupBy("country").agg(*[F.sum(n).alias(n) for n, _ in aggs])


def _with_products(wh: Warehouse) -> DataFrame:
    return wh.fact_invoices.join(
        wh.dim_product.select("product_id", "description"), "product_id"
    )


def sales_totals(wh: Warehouse) -> DataFrame:
    """Grand total revenue and the number of fact rows (not distinct invoices)."""
    return wh.fact_invoices.agg(
        exact_sum("total").alias("total_revenue"),
        F.count(F.lit(1)).alias("number_of_invoices"),
    )


def top_products_by_revenue(wh: Warehouse, n: int = 10) -> DataFrame:
    """Product descriptions with the highest revenue; codes sharing a
    description are merged."""
    grouped = _with_products(wh).groupBy("description").agg(exact_sum("total").alias("revenue"))
    return _top(grouped, "revenue", ["description"], n)


def top_countries_by_revenue(wh: Warehouse, n: int = 10) -> DataFrame:
    """Customer countries with the highest revenue (the customer's stored country)."""
    grouped = _per_country(wh, ("revenue", F.sum(F.col("total").cast(MONEY_DECIMAL))))
    grouped = grouped.select("country", F.col("revenue").cast("double"))
    return _top(grouped, "revenue", ["country"], n)


def top_products_per_country(wh: Warehouse, n: int = 5) -> DataFrame:
    """Per customer country, products dense-ranked by units sold; ranks up to
    ``n`` are kept, so ties can give a country more than ``n`` rows."""
    # Units per (customer, product) first; only those partial sums meet the
    # customer and product dimensions.
    partial = wh.fact_invoices.groupBy("customer_id", "product_id").agg(
        F.sum("quantity").alias("_units")
    )
    joined = partial.join(wh.dim_product.select("product_id", "description"), "product_id").join(
        wh.dim_customer.select("customer_id", "country"), "customer_id"
    )
    grouped = joined.groupBy("country", "product_id", "description").agg(
        F.sum("_units").cast("bigint").alias("number_of_product_sold")
    )
    w = Window.partitionBy("country").orderBy(F.col("number_of_product_sold").desc())
    ranked = grouped.withColumn("rank", F.dense_rank().over(w).cast("int")).where(
        F.col("rank") <= n
    )
    return ranked.orderBy(
        F.col("country").asc_nulls_first(),
        "rank",
        F.col("product_id").asc_nulls_first(),
        F.col("description").asc_nulls_first(),
    ).select("country", "product_id", "description", "number_of_product_sold", "rank")


def monthly_revenue(wh: Warehouse) -> DataFrame:
    """Revenue per calendar month in time order."""
    return (
        _with_dates(wh, "year", "month")
        .groupBy("year", "month")
        .agg(exact_sum("total").alias("revenue"))
        .orderBy("year", "month")
    )


def _per_time_part(wh: Warehouse, part: str) -> DataFrame:
    return (
        _with_dates(wh, part)
        .groupBy(part)
        .agg(
            exact_sum("total").alias("total"),
            F.sum("quantity").cast("bigint").alias("number_of_product_sold"),
            F.countDistinct("invoice_id").alias("number_of_invoice"),
        )
    )


def sales_by_weekday(wh: Warehouse) -> DataFrame:
    """Revenue, units and distinct invoices per weekday."""
    return _per_time_part(wh, "day_name")


def sales_by_hour(wh: Warehouse) -> DataFrame:
    """Revenue, units and distinct invoices per hour of day, in hour order."""
    return _per_time_part(wh, "hour").orderBy("hour")


def top_products_by_quantity(wh: Warehouse, n: int = 10) -> DataFrame:
    """Best sellers by units, per code and description."""
    grouped = (
        _with_products(wh)
        .groupBy("product_id", "description")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )
    return _top(grouped, "quantity", ["product_id", "description"], n)


def top_products_by_customers(wh: Warehouse, n: int = 10) -> DataFrame:
    """Products bought by the most distinct customers."""
    grouped = (
        _with_products(wh)
        .groupBy("product_id", "description")
        .agg(F.countDistinct("customer_id").alias("number_of_customer_bought"))
    )
    return _top(grouped, "number_of_customer_bought", ["product_id", "description"], n)


def monthly_quantity(wh: Warehouse) -> DataFrame:
    """Units per month labelled ``year-month`` without zero padding (2022-3);
    sorted on the numbers, never on the label."""
    return (
        _with_dates(wh, "year", "month")
        .groupBy("year", "month")
        .agg(F.sum("quantity").cast("bigint").alias("sum_quantity_product_sold"))
        .orderBy("year", "month")
        .select(
            F.concat_ws("-", F.col("year").cast("string"), F.col("month").cast("string")).alias(
                "year_month"
            ),
            "sum_quantity_product_sold",
        )
    )


def busiest_weekdays(wh: Warehouse) -> DataFrame:
    """Units per weekday, Monday first through Sunday."""
    days = F.array(*[F.lit(d) for d in WEEK_ORDER])
    return (
        _with_dates(wh, "day_name")
        .groupBy("day_name")
        .agg(F.sum("quantity").cast("bigint").alias("sum_quantity_product_sold"))
        .orderBy(F.array_position(days, F.col("day_name")), F.col("day_name"))
    )


def top_countries_by_quantity(wh: Warehouse, n: int = 10) -> DataFrame:
    """Customer countries with the most units sold."""
    grouped = _per_country(wh, ("sum_quantity_product_sold", F.sum("quantity")))
    grouped = grouped.select(
        "country", F.col("sum_quantity_product_sold").cast("bigint").alias("sum_quantity_product_sold")
    )
    return _top(grouped, "sum_quantity_product_sold", ["country"], n)


def share_of_total(df: DataFrame, value: str, pct_col: str = "pct") -> DataFrame:
    """Add ``pct``: 100 x value / the column total (an uncorrelated scalar
    subquery, evaluated once)."""
    total = df.select(F.sum(value)).scalar()
    return df.withColumn(pct_col, F.try_divide(F.lit(100.0) * F.col(value), total))


def country_quantity_share(wh: Warehouse) -> DataFrame:
    """Each customer country's share of all units sold, in percent."""
    grouped = _per_country(wh, ("quantity", F.sum("quantity")))
    grouped = grouped.select("country", F.col("quantity").cast("bigint").alias("quantity"))
    return share_of_total(grouped, "quantity")


def dashboard_extract(wh: Warehouse) -> DataFrame:
    """Revenue, units, invoices and customers for every combination of month,
    country and product, with all subtotals.  The flags ``all_…`` tell a level
    that is summed over from a value that is missing."""
    facts = _with_dates(wh, "year", "month").join(
        wh.dim_customer.select("customer_id", "country"), "customer_id"
    )
    cube = facts.withColumn("_month", F.struct("year", "month")).cube("_month", "country", "product_id")
    return cube.agg(
        (F.grouping("_month") == 1).alias("all_months"),
        (F.grouping("country") == 1).alias("all_countries"),
        (F.grouping("product_id") == 1).alias("all_products"),
        exact_sum("total").alias("total"),
        F.sum("quantity").cast("bigint").alias("number_of_product_sold"),
        F.countDistinct("invoice_id").alias("number_of_invoice"),
        F.countDistinct("customer_id").alias("number_of_customer"),
    ).where("number_of_invoice > 0").select(
        "all_months",
        "all_countries",
        "all_products",
        "_month.year",
        "_month.month",
        "country",
        "product_id",
        "total",
        "number_of_product_sold",
        "number_of_invoice",
        "number_of_customer",
    )
