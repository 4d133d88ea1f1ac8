"""A fact table laid out by month, so that a report on one month reads only that month.

Every load writes its rows once, below a folder of its own
(``load=000007-added/month=202401/``).  Months that many loads have left in small pieces
are written anew as a whole (``load=000008-whole/month=202401/``); their earlier folders
stay where they are, unread.  A load counts from the moment Spark has committed its write,
so one that breaks off leaves nothing behind in the table.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.schemas import FACT_COLUMNS, FACT_INVOICES_SCHEMA
from starledger.sources.files import matching_paths

MOST_PIECES = 8


def fact_month(datetime_id: Column) -> Column:
    """``yyyyMM`` of a minute key, null if it doesn't begin with a month."""
    return F.when(datetime_id.rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])"), F.substring(datetime_id, 1, 6))


class MonthlyFacts:
    """The fact table under ``root``; a month read from over ``most_pieces`` loads is merged."""

    def __init__(self, spark: SparkSession, root: str, most_pieces: int = MOST_PIECES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.most_pieces = most_pieces

    def pieces(self) -> dict[str, list[str]]:
        """The folders that hold each month's rows, by the name of the month's folder."""
        committed = {p.rsplit("/", 2)[-2] for p in matching_paths(self.spark, f"{self.root}/load=*/_SUCCESS")}
        found: dict[str, list[str]] = {}
        for path in sorted(matching_paths(self.spark, f"{self.root}/load=*/month=*")):
            load, month = path.rsplit("/", 2)[-2:]
            if load in committed:
                earlier = [] if load.endswith("-whole") else found.get(month, [])
                found[month] = [*earlier, path]
        return found

    def _rows(self, folders: list[str]) -> DataFrame:
        schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in FACT_INVOICES_SCHEMA)}, month string"
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, load string").option("basePath", self.root).parquet(*folders)
        return rows.select(*FACT_COLUMNS, "month")

    def read(self) -> DataFrame:
        """All facts with their ``month``; a filter on it keeps other months' files unread."""
        return self._rows([folder for folders in self.pieces().values() for folder in folders])

    def _write(self, rows: DataFrame, kind: str) -> None:
        loads = [int(p.rsplit("=", 1)[1].split("-")[0]) for p in matching_paths(self.spark, f"{self.root}/load=*")]
        # Few files for a small month, several for one too large for a single task.
        dealt = rows.hint("rebalance", "month").sortWithinPartitions("month", "datetime_id")
        dealt.write.partitionBy("month").parquet(f"{self.root}/load={max(loads, default=0) + 1:06d}-{kind}")

    def add(self, facts: DataFrame) -> None:
        """Add rows with the columns of ``fact_invoices``.  Months without new rows are not touched."""
        self._write(facts.select(*FACT_COLUMNS, fact_month(F.col("datetime_id")).alias("month")), "added")
        self.merge_pieces()

    def merge_pieces(self) -> None:
        """Write months anew that are read from too many loads."""
        crowded = [folder for folders in self.pieces().values() if len(folders) > self.most_pieces for folder in folders]
        if crowded:
            self._write(self._rows(crowded), "whole")
