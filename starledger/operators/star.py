"""Build the star schema from the landed invoice feed.

The feed may carry the same stored line more than once (a file landed twice);
such copies share ``(src_file, line_no)`` and are whole-row equal.  Keep-last
rules follow file order ``(src_file, line_no)``.  Dimension builds are
insensitive to copies; the line consolidation removes them explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.invoice_time import invoice_minute, minute_key, weekday_name
from starledger.schemas import FACT_GRAIN


def _file_order():
    return F.struct("src_file", "line_no")


def dealt_by_lines(feed: DataFrame) -> DataFrame:
    """The lines dealt out by file and ``_block`` of some thousand lines.

    Copies of a line meet in one task, which then needs no further exchange to count them
    once.  Blocks are much alike in size, and neighbouring lines stay together, which
    packs well."""
    return feed.withColumn("_block", F.shiftright("line_no", 12)).repartition("src_file", "_block")


def _last_values(lines: DataFrame, key: str, value: str, per: tuple[str, ...]) -> DataFrame:
    """The ``value`` on each ``key``'s last line in file order.

    Lines of one file, key and value are reduced to their last position first.  Few
    rows are then left to sort, however many lines repeat a text."""
    groups = dict.fromkeys([*per, "src_file", key, value])
    last = lines.groupBy(*groups).agg(F.max("line_no").alias("line_no"))
    return last.groupBy(*per, key).agg(F.max_by(value, _file_order()).alias(value))


def build_dim_customer(feed: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One country per customer: the Country of the customer's last line in
    file order, among lines where neither CustomerID nor Country is null.
    Ids of zero or below stay; country text is kept exactly.  ``per`` names
    columns (such as ``src_file``) to build one dimension per value of."""
    lines = feed.where(F.col("CustomerID").isNotNull() & F.col("Country").isNotNull())
    last = _last_values(lines, "CustomerID", "Country", per)
    return last.select(*per, F.col("CustomerID").alias("customer_id"), F.col("Country").alias("country"))


def with_calendar_parts(
    minutes: DataFrame, ts_col: str = "datetime", per: tuple[str, ...] = ()
) -> DataFrame:
    """Add the dim_date key and calendar columns to a frame of minutes."""
    ts = F.col(ts_col)
    return minutes.select(
        *per,
        minute_key(ts).alias("datetime_id"),
        ts.alias("datetime"),
        F.year(ts).alias("year"),
        F.quarter(ts).alias("quarter"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
        weekday_name(ts).alias("day_name"),
    )


def build_dim_date(feed: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct valid invoice minute over every line of the feed,
    whatever its other columns.  The lines of an invoice share their time, so each
    distinct text is read once, not each line."""
    texts = feed.groupBy(*per, "InvoiceDate").count()
    # Without the count, the condition below would be tested on every line again.
    text = F.when(F.col("count") > 0, F.col("InvoiceDate"))
    minutes = texts.select(*per, invoice_minute(text).alias("datetime"))
    return with_calendar_parts(minutes.where(F.col("datetime").isNotNull()).distinct(), per=per)


def build_dim_product(feed: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One description per stock code, from the code's last line in file
    order among lines priced above zero; apostrophes removed, nothing else
    changed.  A null description on that line stays null."""
    lines = feed.where((F.col("UnitPrice") > 0) & F.col("StockCode").isNotNull())
    last = _last_values(lines, "StockCode", "Description", per)
    description = F.replace(F.col("Description"), F.lit("'"), F.lit(""))
    return last.select(*per, F.col("StockCode").alias("product_id"), description.alias("description"))


def with_line_minute(feed: DataFrame) -> DataFrame:
    """Add ``datetime_id`` to lines with a valid invoice time; other lines drop out."""
    key = minute_key(invoice_minute(F.col("InvoiceDate")))
    return feed.withColumn("datetime_id", key).where(F.col("datetime_id").isNotNull())


def consolidate_lines(feed: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Sum line quantities over the fact grain.

    Lines missing an invoice, code, customer or price, or without a valid
    time, are dropped.  Each stored line counts once; repeats of a product at
    one price add up and negative lines net off (a null quantity counts 0).

    Copies of a line are removed where its block of lines is gathered, which
    spreads evenly however large one invoice is; the sum over the grain is then combined map-side first, so a
    grain holding a huge share of the lines still reaches its final task as
    one partial sum per partition.
    """
    lines = (
        with_line_minute(feed)
        .where(
            F.col("InvoiceNo").isNotNull()
            & F.col("StockCode").isNotNull()
            & F.col("CustomerID").isNotNull()
            & F.col("UnitPrice").isNotNull()
        )
        .select(
            *[F.col(c).alias(f"_per_{c}") for c in per],
            F.col("InvoiceNo").alias("invoice_id"),
            "datetime_id",
            F.col("StockCode").alias("product_id"),
            F.col("CustomerID").alias("customer_id"),
            F.col("UnitPrice").alias("price"),
            "src_file",
            "line_no",
            "Quantity",
        )
    )
    groups = [f"_per_{c}" for c in per] + FACT_GRAIN
    one_per_line = dealt_by_lines(lines).groupBy(*groups, "src_file", "_block", "line_no").agg(
        F.first("Quantity").alias("Quantity")
    )
    summed = one_per_line.groupBy(*groups).agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("quantity")
    )
    return summed.select(*[F.col(f"_per_{c}").alias(c) for c in per], *FACT_GRAIN, "quantity")


def positive_sales(consolidated: DataFrame) -> DataFrame:
    """Consolidated groups with a positive customer, quantity and price after the sum."""
    return consolidated.where(
        (F.col("customer_id") > 0)
        & (F.col("quantity") > 0)
        & (F.col("price") > 0)
        & ~F.isnan("price")
    )


def fact_candidates(
    consolidated: DataFrame,
    customer_keys: DataFrame,
    date_keys: DataFrame,
    product_keys: DataFrame,
) -> DataFrame:
    """Fact rows from consolidated groups: positive customer, quantity and
    price after the sum, and all three keys present in the given dimension
    key sets; ``total = quantity * price``.  A cancellation is never set
    against an earlier invoice, so revenue is gross."""
    kept = (
        positive_sales(consolidated)
        .join(date_keys.select("datetime_id"), "datetime_id", "left_semi")
        .join(product_keys.select("product_id"), "product_id", "left_semi")
        .join(customer_keys.select("customer_id"), "customer_id", "left_semi")
    )
    return fact_values(kept)


def fact_values(sales: DataFrame) -> DataFrame:
    """Sales with the columns of a fact other than its key."""
    return sales.select(
        "invoice_id",
        "datetime_id",
        "product_id",
        "customer_id",
        F.col("quantity").cast("int").alias("quantity"),
        "price",
        (F.col("quantity").cast("double") * F.col("price")).alias("total"),
    )


def build_fact_invoices(feed: DataFrame) -> DataFrame:
    """Fact rows from the feed alone, checked against dimensions built from
    the same feed."""
    return fact_candidates(
        consolidate_lines(feed),
        build_dim_customer(feed),
        build_dim_date(feed),
        build_dim_product(feed),
    )
