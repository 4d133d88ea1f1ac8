"""Profiling and integrity checks of the feed and the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.schemas import FACT_FOREIGN_KEYS, FACT_GRAIN, TABLE_KEYS, TEXT_WIDTHS
from starledger.sources.tables import Warehouse


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_columns(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Type, row count and missing values per column, in one pass: column_name,
    data_type, rows, non_null and nulls (non_null + nulls = rows).  Empty text
    is not missing."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    out = counts.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        "column_name",
        "data_type",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("non_null").cast("bigint").alias("non_null"),
        (F.col("rows") - F.col("non_null")).cast("bigint").alias("nulls"),
    )
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), *out.columns)
    return out


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``profile_columns`` of several tables, with a table_name column."""
    return _union([profile_columns(df, name) for name, df in tables.items()])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored row count of each table, repeated rows included."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.col("rows").cast("bigint")
            )
            for name, df in tables.items()
        ]
    )


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by two or more rows, as text, with their occurrences."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            F.col("occurrences").cast("bigint"),
        )
    )


def dimension_duplicate_keys(wh: Warehouse) -> DataFrame:
    """Duplicate primary-key values of the three dimensions."""
    return _union(
        [
            duplicate_keys(wh.table(t), TABLE_KEYS[t], t)
            for t in ("dim_customer", "dim_date", "dim_product")
        ]
    )


def orphan_facts(wh: Warehouse) -> DataFrame:
    """One row per fact and foreign key with no dimension row of equal key;
    a null foreign key is always an orphan."""
    frames = []
    for col, (dim, label) in FACT_FOREIGN_KEYS.items():
        keys = wh.table(dim).select(F.col(TABLE_KEYS[dim]).alias(col))
        frames.append(
            wh.fact_invoices.select("invoice_key", col)
            .join(keys, col, "left_anti")
            .select(
                "invoice_key",
                F.lit(label).alias("dimension"),
                F.col(col).cast("string").alias("key_value"),
            )
        )
    return _union(frames)


def _violation(table: str, reason: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(
        F.lit(table).alias("table_name"),
        F.lit(reason).alias("reason"),
        F.col("violations").cast("bigint"),
    )


def constraint_violations(wh: Warehouse) -> DataFrame:
    """Rows breaking each primary-key, width and foreign-key rule (zero counts
    included): null_key, duplicate_key (every copy counts), ``<col>_too_long``
    and, for facts, missing_customer / missing_date / missing_product."""
    frames = []
    for table, key in TABLE_KEYS.items():
        df = wh.table(table)
        per_row = [F.count_if(F.col(key).isNull()).alias("null_key")] + [
            F.count_if(F.length(F.col(c)) > w).alias(f"{c}_too_long")
            for c, w in TEXT_WIDTHS[table].items()
        ]
        reasons = ["null_key"] + [f"{c}_too_long" for c in TEXT_WIDTHS[table]]
        counts = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(reason).alias("reason"),
                F.col(reason).cast("bigint").alias("violations"),
            )
            for reason in reasons
        ]
        frames.append(df.agg(*per_row).select(F.inline(F.array(*counts))))
        dup = (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        )
        frames.append(_violation(table, "duplicate_key", dup))
    for col, (dim, label) in FACT_FOREIGN_KEYS.items():
        keys = wh.table(dim).select(F.col(TABLE_KEYS[dim]).alias(col))
        missing = (
            wh.fact_invoices.select(col)
            .where(F.col(col).isNotNull())
            .join(keys, col, "left_anti")
            .agg(F.count(F.lit(1)).alias("violations"))
        )
        frames.append(_violation("fact_invoices", f"missing_{label}", missing))
    return _union(frames)


def fact_grain_duplicates(facts: DataFrame) -> DataFrame:
    """Fact grains stored more than once: copies, the smallest key and the
    units held by the copies other than the one with that key."""
    return (
        facts.groupBy(*FACT_GRAIN)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("invoice_key").alias("first_invoice_key"),
            F.sum("quantity").alias("_units"),
            F.min_by("quantity", "invoice_key").alias("_first_units"),
        )
        .where(F.col("copies") > 1)
        .select(
            *FACT_GRAIN,
            F.col("copies").cast("bigint"),
            "first_invoice_key",
            (F.coalesce(F.col("_units"), F.lit(0)) - F.coalesce(F.col("_first_units"), F.lit(0)))
            .cast("bigint")
            .alias("extra_quantity"),
        )
    )
