"""Box-plot summaries of fact prices and quantities and the rows outside them.

Quartiles interpolate linearly at position p(n-1) of the sorted values.
Fences lie 1.5 IQR beyond the quartiles; the whiskers are the most extreme
values inside the fences, and outliers are the rows outside the whiskers.
No row is removed.

The exact quartiles never gather a column's values in one task: values are
counted per distinct value, the counts are range-partitioned and summed
cumulatively, and only the rows holding the needed positions reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.ranking import with_running_total

SUMMARY_COLUMNS = [
    "column_name",
    "min",
    "q1",
    "median",
    "q3",
    "max",
    "whisker_lo",
    "whisker_hi",
    "outliers",
]
QUARTILES = (0.25, 0.5, 0.75)
WHISKER_IQR = 1.5


def exact_quartiles(df: DataFrame, column: str) -> tuple[float, float, float] | None:
    """Exact q1, median and q3 of a column (nulls ignored), or None if empty."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    cumulative, n = with_running_total(counts, [F.col("v").asc()], "c", "cum_end")
    if n == 0:
        return None
    wanted = set()
    for p in QUARTILES:
        h = p * (n - 1)
        wanted.update({math.floor(h), min(math.floor(h) + 1, n - 1)})
    start = F.col("cum_end") - F.col("c")
    hit = F.lit(False)
    for pos in wanted:
        hit = hit | ((start <= pos) & (F.col("cum_end") > pos))
    rows = cumulative.where(hit).select("v", "c", "cum_end").collect()

    def value_at(pos: int) -> float:
        for r in rows:
            if r["cum_end"] - r["c"] <= pos < r["cum_end"]:
                return r["v"]
        raise ValueError(f"position {pos} not found")

    out = []
    for p in QUARTILES:
        h = p * (n - 1)
        lo = math.floor(h)
        v_lo, v_hi = value_at(lo), value_at(min(lo + 1, n - 1))
        out.append(v_lo + (h - lo) * (v_hi - v_lo))
    return out[0], out[1], out[2]


def approx_quartiles(df: DataFrame, column: str, accuracy: int = 10000):
    """Approximate q1, median and q3: values of the column whose rank lies
    within n/accuracy of the exact rank."""
    row = df.agg(
        F.percentile_approx(F.col(column).cast("double"), list(QUARTILES), accuracy).alias("q")
    ).first()
    if row is None or row["q"] is None:
        return None
    return tuple(row["q"])


def _summary_row(df: DataFrame, column: str, quartiles) -> DataFrame:
    v = F.col(column).cast("double")
    if quartiles is None:
        q1 = q2 = q3 = lo = hi = None
    else:
        q1, q2, q3 = quartiles
        iqr = q3 - q1
        lo, hi = q1 - WHISKER_IQR * iqr, q3 + WHISKER_IQR * iqr
    null = F.lit(None).cast("double")
    lo_c = F.lit(lo).cast("double") if lo is not None else null
    hi_c = F.lit(hi).cast("double") if hi is not None else null
    return df.agg(
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.min(F.when(v >= lo_c, v)).alias("whisker_lo"),
        F.max(F.when(v <= hi_c, v)).alias("whisker_hi"),
        F.count_if((v < lo_c) | (v > hi_c)).alias("outliers"),
    ).select(
        F.lit(column).alias("column_name"),
        "min",
        (F.lit(q1) if q1 is not None else null).cast("double").alias("q1"),
        (F.lit(q2) if q2 is not None else null).cast("double").alias("median"),
        (F.lit(q3) if q3 is not None else null).cast("double").alias("q3"),
        "max",
        "whisker_lo",
        "whisker_hi",
        F.col("outliers").cast("bigint"),
    )


def outlier_summary(df: DataFrame, columns=("price", "quantity"), approximate: bool = False):
    """One box-plot row per column."""
    frames = []
    for c in columns:
        q = approx_quartiles(df, c) if approximate else exact_quartiles(df, c)
        frames.append(_summary_row(df, c, q))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def outlier_rows(facts: DataFrame, summary_rows: list) -> DataFrame:
    """Fact rows whose price or quantity lies outside its whiskers."""
    bounds = {r["column_name"]: (r["whisker_lo"], r["whisker_hi"]) for r in summary_rows}

    def outside(column: str):
        lo, hi = bounds.get(column, (None, None))
        if lo is None or hi is None:
            return F.lit(False)
        v = F.col(column).cast("double")
        return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))

    return (
        facts.select(
            "invoice_key",
            "price",
            "quantity",
            outside("price").alias("price_outlier"),
            outside("quantity").alias("quantity_outlier"),
        )
        .where(F.col("price_outlier") | F.col("quantity_outlier"))
    )


def customer_quantity_outliers(facts: DataFrame) -> DataFrame:
    """Units bought per customer beside the box-plot figures of all customers;
    ``wholesale`` marks those above the upper whisker."""
    units = (
        facts.where("customer_id is not null")
        .groupBy("customer_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    figures = outlier_summary(units, ("units",)).first()
    names = ["min", "q1", "median", "q3", "max", "whisker_lo", "whisker_hi"]
    return units.select(
        "customer_id",
        "units",
        *[F.lit(figures[n]).cast("double").alias(n) for n in names],
        F.coalesce(F.col("units") > F.lit(figures["whisker_hi"]), F.lit(False)).alias("wholesale"),
    )
