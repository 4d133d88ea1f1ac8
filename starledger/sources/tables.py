"""Read the landed feed and the stored warehouse tables from a folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``; a
dataset may be a single file or a folder of part files, so a warehouse
written by :mod:`starledger.sources.warehouse` reads the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.schemas import FEED_SCHEMA, TABLE_SCHEMAS, WAREHOUSE_TABLES
from starledger.sources.files import path_exists

# Names of the columns that tell where a stored row lies.
FILE_COLUMN, ROW_COLUMN = "data_file", "data_row"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _read_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = FEED_SCHEMA if name == "invoice_lines" else TABLE_SCHEMAS[name]
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def _swaps(spark: SparkSession, roots: list[str], name: str) -> tuple[list[str], list[str]]:
    """Folders added to table ``name`` by swaps of files, and the files these replaced."""
    logs = [(root, f"{root.rstrip('/')}/swapped_files.parquet") for root in roots]
    rows = [(root, r) for root, log in logs if path_exists(spark, log) for r in spark.read.parquet(log).where(F.col("table_name") == name).collect()]
    folders = sorted({f"{root.rstrip('/')}/{r.run}/{name}.parquet" for root, r in rows})
    return folders, sorted({r.replaced for _, r in rows if r.replaced})


def read_table(spark: SparkSession, root: str, name: str, base: str | None = None, places: bool = False) -> DataFrame:
    """Read one table with its declared schema, so that column pruning and
    filters reach the Parquet scan and no type is guessed.  Part files in
    sub-folders (one per load) belong to the table too, and so do the rows stored under
    ``base``.  Files that were swapped for others are left out.  With ``places`` each
    row tells the file it lies in and its number there."""
    roots = [base, root] if base else [root]
    added, replaced = _swaps(spark, roots, name)
    parts = []
    for folder in [*(table_path(r, name) for r in roots), *added]:
        rows = _read_folder(spark, folder, name)
        if replaced:
            rows = rows.where(~F.col("_metadata.file_path").isin(replaced))
        if places:
            rows = rows.select("*", F.col("_metadata.file_path").alias(FILE_COLUMN), F.col("_metadata.row_index").alias(ROW_COLUMN))
        parts.append(rows)
    return reduce(DataFrame.unionByName, parts)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed invoice feed ``invoice_lines``."""
    return read_table(spark, root, "invoice_lines")


@dataclass(frozen=True)
class Warehouse:
    """The four star-schema tables as DataFrames."""

    dim_customer: DataFrame
    dim_date: DataFrame
    dim_product: DataFrame
    fact_invoices: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the stored warehouse tables under ``root``."""
    return Warehouse(**{name: read_table(spark, root, name) for name in WAREHOUSE_TABLES})


def register_views(wh: Warehouse) -> None:
    """Register the warehouse tables as temporary views under their names."""
    for name, df in wh.tables().items():
        df.createOrReplaceTempView(name)
