"""Jobs over the landed feed alone: star-schema builds, quarantine and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import loading, quality, star, validation
from starledger.session import new_run_folder, prepare_session
from starledger.sources.tables import read_feed
from starledger.sources.warehouse import WarehouseStore


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_feed(spark, data_dir)


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension from the feed: the last country seen per customer."""
    return star.build_dim_customer(_feed(spark, data_dir))


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute dimension: one row per distinct valid invoice minute."""
    return star.build_dim_date(_feed(spark, data_dir))


def dim_product_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: the description of each code's last priced line."""
    return star.build_dim_product(_feed(spark, data_dir))


def invoice_line_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line quantities summed over the fact grain."""
    c = star.consolidate_lines(_feed(spark, data_dir))
    return c.select("invoice_id", "datetime_id", "product_id", "customer_id", "price", "quantity")


def fact_invoices_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows from the feed, checked against dimensions of the same feed."""
    return star.build_fact_invoices(_feed(spark, data_dir))


def raw_line_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Lines that cannot become warehouse rows, one row per failed rule, also kept in
    the side table ``quarantine_lines`` of the warehouse (by default a fresh one)."""
    rejects = validation.line_rejects(_feed(spark, data_dir))
    store = WarehouseStore(spark, warehouse_dir or new_run_folder(spark, "quarantine"))
    return store.new_load_log().quarantine("quarantine_lines", rejects)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, dated lines and lines invoiced a day or more
    before the file's delivery day, with the largest gap."""
    return validation.delivery_lateness(_feed(spark, data_dir))


def load_constraint_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's candidate warehouse rows that break a text-width rule, with reasons."""
    return loading.feed_width_rejects(_feed(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows and missing values per column of the feed as read."""
    return quality.profile_columns(_feed(spark, data_dir))


def built_dimension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing values per column of the three dimensions built from the feed."""
    feed = _feed(spark, data_dir)
    return quality.profile_tables(
        {
            "dim_customer": star.build_dim_customer(feed),
            "dim_date": star.build_dim_date(feed),
            "dim_product": star.build_dim_product(feed),
        }
    )


def latest_file_lines(feed: DataFrame) -> DataFrame:
    """Lines of the last delivered file only (greatest path), each line once."""
    last = feed.agg(F.max("src_file").alias("m")).first()["m"]
    if last is None:
        return feed.limit(0)
    return feed.where(F.col("src_file") == F.lit(last)).dropDuplicates(["src_file", "line_no"])


def raw_latest_file_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy extract: read only the file with the greatest path."""
    return latest_file_lines(_feed(spark, data_dir))
