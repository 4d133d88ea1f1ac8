"""Set-based load rules: which candidate rows a warehouse load inserts.

Dimensions insert only keys they lack and never update, so the first load of
a key wins.  Facts insert candidates whose grain is not stored yet (or, in the
legacy ``append`` mode, every candidate) and number them after the largest
stored key, in grain order.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators import constraints, star
from starledger.operators.ranking import with_global_rank
from starledger.schemas import FACT_COLUMNS, FACT_FOREIGN_KEYS, FACT_GRAIN, TABLE_KEYS

DIMENSION_BUILDS = {
    "dim_customer": star.build_dim_customer,
    "dim_date": star.build_dim_date,
    "dim_product": star.build_dim_product,
}

FACT_MODES = ("new_only", "append")


class FeedBuilds:
    """The dimension builds and the line consolidation of one feed, computed
    once per load run and kept (memory, spilling to disk) for the quarantine,
    the dimension loads and the fact load.  Lost cached blocks are recomputed
    from the feed."""

    def __init__(self, feed: DataFrame):
        self.feed = feed
        self.dims = {
            table: build(feed).persist(StorageLevel.MEMORY_AND_DISK)
            for table, build in DIMENSION_BUILDS.items()
        }
        self.consolidated = star.consolidate_lines(feed).persist(StorageLevel.MEMORY_AND_DISK)
        self._missing: list[DataFrame] = []

    def accepted(self, table: str) -> DataFrame:
        return constraints.accepted_rows(self.dims[table], table)

    def rejected(self, table: str) -> DataFrame:
        return constraints.rejected_rows(self.dims[table], table)

    def minute_keys(self) -> DataFrame:
        """Minute keys of the feed (a superset of its facts' minutes)."""
        return self.dims["dim_date"].select("datetime_id")

    def missing_keys(self, dim_keys: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Per dimension, the keys of the feed's sales that ``dim_keys`` lacks.

        There are few, as a rule.  They are worked out at once and kept, so that Spark knows
        their size and sends them to the sales instead of dealing out all sales by key."""
        sales = star.positive_sales(self.consolidated)
        found = {}
        for key, (table, _) in FACT_FOREIGN_KEYS.items():
            lacking = sales.select(key).distinct().join(dim_keys[table].select(key), key, "left_anti")
            found[table] = lacking.persist(StorageLevel.MEMORY_AND_DISK)
            self._missing.append(lacking)
            lacking.count()
        return found

    def facts(self, missing: dict[str, DataFrame]) -> DataFrame:
        """Fact rows with none of their three keys in ``missing``."""
        sales = star.positive_sales(self.consolidated)
        for key, (table, _) in FACT_FOREIGN_KEYS.items():
            sales = sales.join(missing[table], key, "left_anti")
        return star.fact_values(sales)

    def fact_rejects(self, missing: dict[str, DataFrame]) -> DataFrame:
        """What :func:`fact_rejects` finds among the feed's sales."""
        rejected = {table: self.rejected(table) for table in self.dims}
        return fact_rejects(star.positive_sales(self.consolidated), missing, rejected)

    def width_rejects(self, tables=tuple(DIMENSION_BUILDS)) -> DataFrame:
        """Width-rule rejects among the rows the feed offers the dimensions."""
        return reduce(
            DataFrame.unionByName, [constraints.width_rejects(self.dims[t], t) for t in tables]
        )

    def release(self) -> None:
        for df in [*self.dims.values(), self.consolidated, *self._missing]:
            df.unpersist()


def feed_width_rejects(feed: DataFrame) -> DataFrame:
    """Width-rule rejects among the rows the feed offers each table."""
    builds = {table: build(feed) for table, build in DIMENSION_BUILDS.items()}
    builds["fact_invoices"] = star.build_fact_invoices(feed)
    return reduce(DataFrame.unionByName, [constraints.width_rejects(df, t) for t, df in builds.items()])


def new_dimension_rows(candidates: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """Candidates whose key the stored dimension lacks (exact match)."""
    key = TABLE_KEYS[table]
    stored_keys = stored.select(key).where(F.col(key).isNotNull())
    return candidates.join(stored_keys, key, "left_anti")


def fact_rejects(
    sales: DataFrame, missing: dict[str, DataFrame], rejected: dict[str, DataFrame]
) -> DataFrame:
    """Why consolidated sales cannot become facts, one row per sale and reason.

    ``missing_customer``, ``missing_date`` and ``missing_product``: the key is
    among the ``missing`` ones; ``dimension_rejected`` tells whether the feed did offer that
    dimension row and it is among the ``rejected`` ones.  ``<column>_too_long``: a
    text is too wide for the fact table.  Sales without a reason are absent.
    """
    frames = [
        sales.select("*", F.explode(constraints.broken_widths("fact_invoices")).alias("reason"))
        .withColumn("dimension_rejected", F.lit(False))
    ]
    for key, (dim, label) in FACT_FOREIGN_KEYS.items():
        offered = rejected[dim].select(key, F.lit(True).alias("_offered"))
        frames.append(
            sales.join(missing[dim], key, "left_semi")
            .join(offered, key, "left")
            .withColumn("reason", F.lit(f"missing_{label}"))
            .withColumn("dimension_rejected", F.coalesce("_offered", F.lit(False)))
            .drop("_offered")
        )
    return reduce(DataFrame.unionByName, frames).select(
        *FACT_GRAIN,
        "reason",
        "dimension_rejected",
        "quantity",
        (F.col("quantity").cast("double") * F.col("price")).alias("total"),
    )


def fact_load_candidates(builds: FeedBuilds, missing: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of the feed without a missing dimension key, less those breaking
    a width rule."""
    return constraints.accepted_rows(builds.facts(missing), "fact_invoices")


def skip_stored_grains(
    candidates: DataFrame, stored_facts: DataFrame, minute_keys: DataFrame | None = None
) -> DataFrame:
    """Candidates whose grain equals no stored fact's grain, whatever the quantity.
    A candidate's grain holds no null, so plain equality decides.

    Only stored facts inside the candidates' minute range can match, so the
    stored side is first restricted to that range; the filter reaches the
    Parquet scan, whose row-group statistics skip older loads.  The range is
    taken from ``minute_keys`` (any superset of the candidates' minute keys,
    such as the feed's minute lookup) when given, else from the candidates.
    """
    source = candidates if minute_keys is None else minute_keys
    bounds = source.agg(F.min("datetime_id").alias("lo"), F.max("datetime_id").alias("hi")).first()
    stored = stored_facts
    if bounds is not None and bounds["lo"] is not None:
        stored = stored.where(F.col("datetime_id").between(bounds["lo"], bounds["hi"]))
    return candidates.join(stored.select(*FACT_GRAIN), FACT_GRAIN, "left_anti")


def largest_key(stored_facts: DataFrame) -> int:
    row = stored_facts.agg(F.max("invoice_key").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_invoice_keys(rows: DataFrame, start_after: int) -> DataFrame:
    """Dense keys ``start_after + 1 ..`` in ascending grain order (text by
    code point), through the distributed global rank."""
    order = [F.col(c).asc() for c in FACT_GRAIN]
    ranked, _ = with_global_rank(rows, order, "_grain_rank")
    return ranked.withColumn(
        "invoice_key", (F.lit(start_after) + F.col("_grain_rank")).cast("bigint")
    ).select(*FACT_COLUMNS)


def new_fact_rows(
    candidates: DataFrame,
    stored_facts: DataFrame,
    mode: str = "new_only",
    minute_keys: DataFrame | None = None,
) -> DataFrame:
    """The fact rows a load inserts, keyed after the stored maximum."""
    if mode not in FACT_MODES:
        raise ValueError(f"mode must be one of {FACT_MODES}")
    rows = (
        candidates
        if mode == "append"
        else skip_stored_grains(candidates, stored_facts, minute_keys)
    )
    return assign_invoice_keys(rows, largest_key(stored_facts))
