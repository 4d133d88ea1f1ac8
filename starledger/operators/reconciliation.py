"""What became of every delivered line: the first reason that kept it out, or its load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.functions.invoice_time import invoice_minute, minute_key
from starledger.functions.money import MONEY_DECIMAL
from starledger.operators import star
from starledger.schemas import FACT_GRAIN


def sale_fates(consolidated: DataFrame, rejected: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """``fate`` of the groups of lines that aren't loaded, by their grain.

    ``not_a_sale``: customer, summed quantity or price isn't positive; ``rejected``: its
    grain is among ``rejected``; ``stored``: the warehouse has held that grain before.
    The other groups, by far the most, are loaded and stay where they are.
    """
    sale = (F.col("customer_id") > 0) & (F.col("quantity") > 0) & (F.col("price") > 0)
    reasons = {"not_a_sale": consolidated.where(~sale), "rejected": rejected, "stored": stored_facts}
    names = F.array(*map(F.lit, reasons))
    kept_out = reduce(DataFrame.unionByName, [rows.select(*FACT_GRAIN, F.lit(i).alias("_reason")) for i, rows in enumerate(reasons.values())])
    first = kept_out.groupBy(*FACT_GRAIN).agg(F.min("_reason").alias("_reason"))
    return first.select(*FACT_GRAIN, F.get(names, "_reason").alias("_group_fate"))


def line_fates(feed: DataFrame, fates: DataFrame) -> DataFrame:
    """Lines, units and amount per delivered file and ``fate``.

    A further row of a line already counted is a ``copy``; a line without a valid time,
    invoice, code or quantity is ``invalid``; then come ``no_customer`` and ``no_price``.
    Every other line shares the fate of its group in ``fates``, or is ``loaded``.  Lines of one grain are
    added up within each block of lines before they meet ``fates``, so a frequent grain
    stays small.
    """
    invalid = F.col("datetime_id").isNull() | F.col("InvoiceNo").isNull() | F.col("StockCode").isNull() | F.col("Quantity").isNull()
    own = (
        F.when(invalid, "invalid")
        .when(F.col("CustomerID").isNull(), "no_customer")
        .when(F.col("UnitPrice").isNull() | F.isnan("UnitPrice"), "no_price")
    )
    amount = (F.col("Quantity").cast("double") * F.col("UnitPrice")).try_cast(MONEY_DECIMAL)
    grain = {
        "invoice_id": F.col("InvoiceNo"),
        "datetime_id": F.col("datetime_id"),
        "product_id": F.col("StockCode"),
        "customer_id": F.col("CustomerID"),
        "price": F.col("UnitPrice"),
    }
    timed = feed.select(
        "src_file", "line_no", "InvoiceNo", "StockCode", "CustomerID", "UnitPrice", "Quantity",
        minute_key(invoice_minute(F.col("InvoiceDate"))).alias("datetime_id"),
    )
    same_line = Window.partitionBy("src_file", "_block", "line_no").orderBy("line_no")
    numbered = star.dealt_by_lines(timed).withColumn("_copy", F.row_number().over(same_line))
    described = numbered.select(
        "src_file",
        "_block",
        "_copy",
        own.alias("fate"),
        F.coalesce(F.col("Quantity").cast("long"), F.lit(0)).alias("units"),
        F.coalesce(amount, F.lit(0).cast(MONEY_DECIMAL)).alias("amount"),
        *[F.when(own.isNull(), c).alias(name) for name, c in grain.items()],
    )
    counted = described.withColumn("fate", F.when(F.col("_copy") > 1, "copy").otherwise(F.col("fate")))
    added = counted.groupBy("src_file", "_block", "fate", *[F.when(F.col("fate").isNull(), F.col(c)).alias(c) for c in FACT_GRAIN]).agg(
        F.count("*").alias("lines"), F.sum("units").alias("units"), F.sum("amount").alias("amount")
    )
    settled = added.where("fate is not null").select("src_file", "fate", "lines", "units", "amount")
    shared = added.where("fate is null").join(fates, FACT_GRAIN, "left")
    shared = shared.select("src_file", F.coalesce("_group_fate", F.lit("loaded")).alias("fate"), "lines", "units", "amount")
    return settled.unionByName(shared).groupBy("src_file", "fate").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("amount").cast("double").alias("amount")
    )
