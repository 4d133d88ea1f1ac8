"""How customers move between RFM segments from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.functions.invoice_time import whole_days
from starledger.operators.ranking import with_group_tiles
from starledger.operators.rfm import segment_label
from starledger.session import checkpoint_root
from starledger.sources.tables import Warehouse


def monthly_metrics(wh: Warehouse) -> DataFrame:
    """Recency and frequency of every customer at the end of each month.

    A customer has a row for each month with sales (``month_start``) from the first
    purchase on.  The facts are read once: what happened per customer and month is added
    up along the months, and an invoice counts from the first month it occurs in.
    """
    month = F.trunc(F.col("datetime").cast("date"), "month")
    dated = wh.fact_invoices.join(wh.dim_date.select("datetime_id", "datetime"), "datetime_id")
    invoices = dated.groupBy("customer_id", "invoice_id", month.alias("month_start")).agg(F.max("datetime").alias("last"))
    earlier = Window.partitionBy("customer_id", "invoice_id").orderBy("month_start")
    checkpoint_root(dated.sparkSession)
    bought = (
        invoices.withColumn("first", (F.row_number().over(earlier) == 1).cast("long"))
        .groupBy("customer_id", "month_start")
        .agg(F.max("last").alias("last"), F.sum("first").alias("invoices"))
        .checkpoint(eager=True)
    )
    known = bought.join(wh.dim_customer.select("customer_id"), "customer_id", "left_semi")
    # One row per calendar month: its start, and the latest sale until its end, with or without a known customer.
    latest = bought.groupBy("month_start").agg(F.max("last").alias("last"))
    latest = latest.withColumn("anchor", F.max("last").over(Window.orderBy("month_start"))).drop("last")
    months = latest.join(known.select("month_start").distinct(), "month_start", "left_semi")
    listed = months.agg(F.sort_array(F.collect_list(F.struct("month_start", "anchor"))).alias("months"))

    # Each row holds until the customer's next month of purchase.
    along = Window.partitionBy("customer_id").orderBy("month_start")
    so_far = known.select(
        "customer_id",
        "month_start",
        F.lead("month_start").over(along).alias("until"),
        F.max("last").over(along).alias("last"),
        F.sum("invoices").over(along).alias("frequency"),
    )
    holds = F.filter(
        "months", lambda m: (m["month_start"] >= F.col("month_start")) & (F.col("until").isNull() | (m["month_start"] < F.col("until")))
    )
    spread = so_far.crossJoin(F.broadcast(listed)).select("customer_id", "last", "frequency", F.inline(holds))
    return spread.select("customer_id", "month_start", whole_days(F.col("last"), F.col("anchor")).alias("recency"), "frequency")


def monthly_segments(wh: Warehouse, tiles: int = 5) -> DataFrame:
    """The segment of every customer at the end of each month, tiles formed anew each month."""
    by_id = F.col("customer_id").asc()
    scored = with_group_tiles(monthly_metrics(wh), "month_start", [F.col("recency").desc(), by_id], "r_score", tiles)
    scored = with_group_tiles(scored, "month_start", [F.col("frequency").asc(), by_id], "f_score", tiles)
    return scored.select("customer_id", "month_start", segment_label().alias("rfm_segment"))


def segment_migration(wh: Warehouse) -> DataFrame:
    """Customers per month, previous segment (null for new customers) and current segment."""
    along = Window.partitionBy("customer_id").orderBy("month_start")
    moved = monthly_segments(wh).withColumn("from_segment", F.lag("rfm_segment").over(along))
    return moved.groupBy(
        F.year("month_start").alias("year"), F.month("month_start").alias("month"), "from_segment", F.col("rfm_segment").alias("to_segment")
    ).agg(F.count(F.lit(1)).alias("customers"))
