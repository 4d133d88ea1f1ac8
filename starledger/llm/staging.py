"""Tables written once and read again, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.session import new_run_folder


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows``, written to the cluster's shared checkpoint folder and read back.

    Later steps neither compute them anew nor depend on the executors that did.
    """
    path = new_run_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(links: DataFrame, most_rounds: int = 40) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for links ``a``, ``b`` of longs.

    Alternating star steps: every node hands its neighbours on to the smallest one
    it knows, until all point to their root.  The number of rounds grows with the
    logarithm of the longest path; an error is raised if ``most_rounds`` are not enough.
    Nodes linked only to themselves are included.
    """
    pairs = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")

    def smallest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))

    seen = None
    for _ in range(most_rounds):
        both = pairs.union(pairs.select("b", "a"))
        larger = both.join(smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.union(pairs.filter("a = b")).distinct()
        least = smallest(larger)
        pairs = staged(
            larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least")).distinct(),
            "links",
        )
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    else:
        raise RuntimeError(f"connected components still change after {most_rounds} rounds")
    return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
