"""Report jobs over the stored warehouse: sales, RFM and the customer report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import baskets, customers, migration, retention, rfm, sales
from starledger.session import new_run_folder, prepare_session
from starledger.sources.tables import Warehouse, read_warehouse, register_views


def _warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    prepare_session(spark)
    return read_warehouse(spark, data_dir)


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total revenue and the number of fact rows."""
    return sales.sales_totals(_warehouse(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten product descriptions with the highest revenue."""
    return sales.top_products_by_revenue(_warehouse(spark, data_dir))


def top_countries_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten customer countries with the highest revenue."""
    return sales.top_countries_by_revenue(_warehouse(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, products ranked one to five by units, ties sharing a rank."""
    return sales.top_products_per_country(_warehouse(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month in time order."""
    return sales.monthly_revenue(_warehouse(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and distinct invoices per weekday."""
    return sales.sales_by_weekday(_warehouse(spark, data_dir))


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and distinct invoices per hour of day."""
    return sales.sales_by_hour(_warehouse(spark, data_dir))


def top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-selling products by units."""
    return sales.top_products_by_quantity(_warehouse(spark, data_dir))


def top_products_by_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products bought by the most distinct customers."""
    return sales.top_products_by_customers(_warehouse(spark, data_dir))


def monthly_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per month, labelled year-month."""
    return sales.monthly_quantity(_warehouse(spark, data_dir))


def busiest_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per weekday, Monday first."""
    return sales.busiest_weekdays(_warehouse(spark, data_dir))


def top_countries_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten customer countries with the most units sold."""
    return sales.top_countries_by_quantity(_warehouse(spark, data_dir))


def country_quantity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer country's share of all units sold."""
    return sales.country_quantity_share(_warehouse(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return rfm.rfm_metrics(_warehouse(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores 1 to 5 and the three-digit code per customer."""
    return rfm.rfm_scores(_warehouse(spark, data_dir))


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per RFM code, largest first."""
    return rfm.rfm_score_distribution(rfm.rfm_scores(_warehouse(spark, data_dir)))


def rfm_best_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five customers scored 555."""
    return rfm.customers_with_score(rfm.rfm_scores(_warehouse(spark, data_dir)), "555")


def rfm_worst_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five customers scored 111."""
    return rfm.customers_with_score(rfm.rfm_scores(_warehouse(spark, data_dir)), "111")


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm.rfm_scores(_warehouse(spark, data_dir)))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored customer with its RFM segment."""
    return _segments(spark, data_dir)


def rfm_need_attention_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five customers of the need_attention segment."""
    return rfm.customers_in_segment(_segments(spark, data_dir), "need_attention")


def rfm_segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of recency, frequency and monetary value per segment."""
    return rfm.rfm_segment_stats(_segments(spark, data_dir))


def rfm_segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and percentage share per segment."""
    return rfm.rfm_segment_shares(_segments(spark, data_dir))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime orders, sales, units, products and lifespan per customer."""
    return customers.customer_metrics(_warehouse(spark, data_dir))


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer report, also published as the view ``report_customers``."""
    report = customers.customer_report(_warehouse(spark, data_dir))
    return customers.publish_report_view(report)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-purchase month who buy again later, and what they spend."""
    return retention.cohort_retention(_warehouse(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs on the same invoice, with confidence and lift."""
    return baskets.products_bought_together(_warehouse(spark, data_dir).fact_invoices)


def win_back_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products to offer to each valuable customer who stopped buying."""
    lost = _segments(spark, data_dir).where("rfm_segment = 'cant_loose'")
    return baskets.similar_product_offers(_warehouse(spark, data_dir).fact_invoices, lost)


def sales_dashboard_extract(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The table behind the sales dashboard, written as Parquet to ``table_dir`` (by
    default a fresh folder), which must not exist yet."""
    target = table_dir or new_run_folder(spark, "dashboard")
    sales.dashboard_extract(_warehouse(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)


def warehouse_fact_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored fact row, unchanged."""
    return _warehouse(spark, data_dir).fact_invoices


# The analyst statement the registered SQL job runs: revenue, units and
# distinct buyers per customer country and month.
ANALYST_QUERY = """
SELECT c.country, d.year, d.month,
       CAST(SUM(CAST(f.total AS DECIMAL(28,10))) AS DOUBLE) AS revenue,
       CAST(SUM(f.quantity) AS BIGINT) AS units,
       COUNT(DISTINCT f.customer_id) AS buyers
FROM fact_invoices f
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_date d ON f.datetime_id = d.datetime_id
GROUP BY c.country, d.year, d.month
"""


def query_warehouse(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run any SQL statement over the warehouse tables registered as views
    under their own names."""
    register_views(_warehouse(spark, data_dir))
    return spark.sql(sql)


def warehouse_sql_query(spark: SparkSession, data_dir: str, sql: str = ANALYST_QUERY) -> DataFrame:
    """An analyst's SQL statement over the warehouse views (by default,
    revenue, units and buyers per country and month)."""
    return query_warehouse(spark, data_dir, sql)


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that moved from one RFM segment to another, for each month with sales."""
    return migration.segment_migration(_warehouse(spark, data_dir))
