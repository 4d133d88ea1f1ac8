"""A Parquet warehouse: four star-schema tables under one root folder.

Plain Parquet has no keys, identity columns or MERGE, so loads are written as
anti-joins and appends.  Each load writes its rows once, into a sub-folder of
the table named for the load (``<table>.parquet/load-<run>/``): the table is
every part file under its folder, and the sub-folder doubles as the record of
what that load inserted.  The rows are computed against the table's files as
listed before the write, so writing them cannot change them.  One writer at a
time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.schemas import TABLE_SCHEMAS, WAREHOUSE_TABLES
from starledger.sources.tables import Warehouse, read_table, table_path


class WarehouseStore:
    """Read, create and append the tables of one warehouse root.

    With ``base``, the tables stored under that folder count as this warehouse's
    earlier rows.  They are read in place and never written: new rows go to ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def create(self) -> "WarehouseStore":
        """Create the four tables if they are absent; existing ones are kept."""
        for name in WAREHOUSE_TABLES:
            empty = self.spark.createDataFrame([], TABLE_SCHEMAS[name])
            empty.write.mode("ignore").parquet(self.path(name))
        return self

    def read(self) -> Warehouse:
        return Warehouse(**{n: self.table(n) for n in WAREHOUSE_TABLES})

    def table(self, name: str, places: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, self.base, places)

    def swap_files(self, changes: dict[str, tuple[list[str], DataFrame]]) -> None:
        """Put new rows in the place of some data files, in all given tables at once.

        ``changes`` has for each table the files to leave out (as in its column of places)
        and the rows that replace theirs.  The rows are written beside the tables and
        count from the moment the list of swapped files is stored, in one file.  The old
        files stay where they are, unread.
        """
        run = f"swap-{uuid.uuid4().hex}"
        for name, (_, rows) in changes.items():
            rows.select(*TABLE_SCHEMAS[name].fieldNames()).write.parquet(f"{self.root}/{run}/{name}.parquet")
        swapped = [(name, run, file) for name, (files, _) in changes.items() for file in files or [None]]
        if swapped:
            listed = self.spark.createDataFrame(swapped, "table_name string, run string, replaced string")
            self.append_side_table("swapped_files", listed.coalesce(1))

    def new_load_log(self) -> "LoadLog":
        return LoadLog(self, uuid.uuid4().hex)

    def append(self, name: str, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Write ``rows`` as a new sub-folder of table ``name``; return the
        rows as written (read back from that sub-folder)."""
        folder = f"{self.path(name)}/{tag or 'load-' + uuid.uuid4().hex}"
        fields = TABLE_SCHEMAS[name].fieldNames()
        rows.select(*fields).write.mode("errorifexists").parquet(folder)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(folder)

    def append_side_table(self, name: str, rows: DataFrame) -> None:
        """Append to a table outside the star schema, such as a quarantine table."""
        rows.write.mode("append").parquet(f"{self.root}/{name}.parquet")

    def side_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")


class LoadLog:
    """One load run: the tag its rows are written under in every table, and how
    many rows each table received."""

    def __init__(self, store: WarehouseStore, run_id: str):
        self.store = store
        self.run_id = run_id
        self.counts: dict[str, int] = {}

    @property
    def tag(self) -> str:
        return f"load-{self.run_id}"

    def insert(self, name: str, rows: DataFrame) -> DataFrame:
        """Append this run's rows to table ``name``; return them as written."""
        written = self.store.append(name, rows, self.tag)
        self.counts[name] = written.count()
        return written

    def quarantine(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rejected rows to the side table ``name``; return them as written."""
        self.store.append_side_table(name, rows.withColumn("load_run", F.lit(self.run_id)))
        return self.store.side_table(name).where(F.col("load_run") == self.run_id).drop("load_run")

    def report(self) -> None:
        """Record the inserted row counts in the side table ``load_counts``."""
        rows = [(self.run_id, table, n) for table, n in self.counts.items()]
        counts = self.store.spark.createDataFrame(
            rows, "load_run string, table_name string, rows_inserted bigint"
        )
        self.store.append_side_table("load_counts", counts.coalesce(1))
