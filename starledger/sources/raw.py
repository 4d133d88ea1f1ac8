"""Read delivered invoice CSV files: a folder tree of headed windows-1254 files.

Files are read with an explicit schema (no type guessing), doubled quotes as
the escape, blanks kept.  Each row gets the file it came from, relative to the
root, and its 1-based position among that file's data rows.  Positions are
derived without moving a file into one task: rows are numbered inside each
scanned split, and each split is offset by the rows of the earlier splits of
the same file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from starledger.functions.invoice_time import INVOICE_TIME_FORMAT, invoice_minute
from starledger.schemas import FEED_SCHEMA, LINE_ORDER, RAW_SCHEMA
from starledger.session import prepare_session

# Cell texts read as missing values, besides the empty cell.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>"]

DELIVERY_ENCODING = "windows-1254"


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def _delivered_files(spark: SparkSession, root: str) -> list[str]:
    """Qualified paths of all files under ``root``; an error if there are none.

    Spark skips files and folders whose name starts with ``_`` or ``.``, so such a
    delivery is an error too, rather than lost lines.  Checksums and markers of writers
    don't count.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listing, files = store.listFiles(path, True), []
    while listing.hasNext():
        files.append(listing.next().getPath().toString())
    below = {f: f[len(_qualified(spark, root)) + 1 :].split("/") for f in files}
    files = [f for f in files if below[f][-1] != "_SUCCESS" and not (below[f][-1][0] == "." and below[f][-1].endswith(".crc"))]
    if hidden := [f for f in files if any(part[0] in "_." for part in below[f])]:
        raise ValueError(f"deliveries with hidden names can't be read: {', '.join(sorted(hidden)[:10])}")
    if not files:
        raise FileNotFoundError(f"no delivered files under {root}")
    return files


def _literal(path: str) -> str:
    """``path`` so that Spark takes brackets, stars and the like in it as they are."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _number(text: Column, kind: DataType) -> Column:
    """A cell as ``kind``, or null; whole numbers may be written with zero decimals (17850.0)."""
    if isinstance(kind, DoubleType):
        value = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), text).try_cast("double")
        return F.when(F.abs(value) < float("inf"), value)
    return F.nullif(F.regexp_extract(text, r"^([+-]?\d+)(\.0*)?\z", 1), F.lit("")).try_cast(kind)


def read_cells(
    spark: SparkSession,
    root: str,
    encoding: str = DELIVERY_ENCODING,
    null_tokens: list[str] | None = None,
    multi_line: bool = True,
    only: str | None = None,
) -> DataFrame:
    """The cells of all CSV deliveries under ``root`` as text, missing ones null, with
    ``src_file`` and ``line_no``.  See :func:`read_raw_csv` for the options."""
    prepare_session(spark)
    reader = (
        spark.read.schema(StructType([StructField(c, StringType()) for c in RAW_SCHEMA.fieldNames()]))
        .option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
    )
    if only is None:
        _delivered_files(spark, root)
    raw = reader.csv(_literal(only or root))
    prefix = _qualified(spark, root) + "/"
    tokens = NULL_TOKENS if null_tokens is None else null_tokens

    scanned = raw.select(
        *RAW_SCHEMA.fieldNames(),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = scanned.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    # One small row per split: the lines stay where they were read.
    numbered = scanned.join(F.broadcast(splits), ["_path", "_block"])

    # Paths come percent-encoded, but with plus signs as they are.
    path_text = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    relative = F.when(path_text.startswith(prefix), F.substring(path_text, len(prefix) + 1, 1 << 30))
    line_no = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return numbered.select(
        *[F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) for c in RAW_SCHEMA.fieldNames()],
        F.coalesce(relative, path_text).alias("src_file"),
        line_no.alias("line_no"),
    )


def read_raw_csv(spark: SparkSession, root: str, **options) -> DataFrame:
    """All CSV deliveries under ``root`` (any depth, any extension) as feed
    rows: the eight declared columns plus ``src_file`` and ``line_no``.
    A missing or empty folder is an error, and so are files with hidden names.
    A number that can't be read is null; :func:`unreadable_cells` names it.

    Options: ``encoding``; ``null_tokens``, the texts of missing cells; ``multi_line``
    allows quoted fields spanning lines, each file is then read by one task, while
    without it large files are split; ``only`` reads one file under the root."""
    cells = read_cells(spark, root, **options)
    typed = [
        (F.col(f.name) if isinstance(f.dataType, StringType) else _number(F.col(f.name), f.dataType)).alias(f.name)
        for f in RAW_SCHEMA.fields
    ]
    return cells.select(*typed, *LINE_ORDER).select(*FEED_SCHEMA.fieldNames())


def _read_cells_as(time_formats: Sequence[str]) -> dict[str, Column]:
    """The value of each cell that isn't plain text, in header order."""
    kinds = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    return {
        name: invoice_minute(F.col(name), time_formats) if name == "InvoiceDate" else _number(F.col(name), kind)
        for name, kind in kinds.items()
        if name == "InvoiceDate" or not isinstance(kind, StringType)
    }


def read_loose_lines(cells: DataFrame, time_formats: Sequence[str] = (INVOICE_TIME_FORMAT,)) -> DataFrame:
    """Typed lines from loosely written ``cells`` (see :func:`read_cells`), none lost.

    ``invoice_time`` is the invoice date read by the first of ``time_formats`` that fits.
    ``bad_cells`` names the cells that are filled but can't be read, in header order, or
    is null; their values are null."""
    values = _read_cells_as(time_formats)
    bad = F.concat_ws(",", *[F.when(F.col(c).isNotNull() & v.isNull(), c) for c, v in values.items()])
    names = {"InvoiceDate": "invoice_time"}
    typed = [values.get(c, F.col(c)).alias(names.get(c, c)) for c in RAW_SCHEMA.fieldNames()]
    return cells.select(*LINE_ORDER, *typed, F.nullif(bad, F.lit("")).alias("bad_cells"))


def unreadable_cells(cells: DataFrame, time_formats: Sequence[str] = (INVOICE_TIME_FORMAT,)) -> DataFrame:
    """A row for each filled cell that can't be read: ``src_file, line_no, column_name, cell_text``."""
    bad = [
        F.when(F.col(c).isNotNull() & v.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell_text")))
        for c, v in _read_cells_as(time_formats).items()
    ]
    return cells.select(*LINE_ORDER, F.inline(F.array_compact(F.array(*bad))))


def ingest_loose_csv(spark: SparkSession, root: str, target: str, time_formats: Sequence[str] = (INVOICE_TIME_FORMAT,), **options) -> DataFrame:
    """Store the lines of loosely written deliveries in ``target``; return them as stored.

    ``target`` gets the tables ``lines`` and ``quarantine_cells``, the latter with each
    unreadable cell's file, line, column and text.  It must not hold them yet."""
    cells = read_cells(spark, root, **options)
    lines = read_loose_lines(cells, time_formats)
    unreadable_cells(cells, time_formats).write.parquet(f"{target}/quarantine_cells.parquet")
    lines.write.parquet(f"{target}/lines.parquet")
    return spark.read.schema(lines.schema).parquet(f"{target}/lines.parquet")


def read_raw_folder(spark: SparkSession, root: str, pick: str = "all", **options) -> DataFrame:
    """The deliveries under ``root``: every file (``pick="all"``) or, in the
    legacy extract mode, only the file with the greatest path (``"last"``)."""
    if pick == "all":
        return read_raw_csv(spark, root, **options)
    if pick == "last":
        return latest_delivery(spark, root, **options)
    raise ValueError("pick must be 'all' or 'last'")


def latest_delivery(spark: SparkSession, root: str, **options) -> DataFrame:
    """Legacy extract mode over a delivery folder: only the file with the
    greatest relative path is read."""
    return read_raw_csv(spark, root, only=max(_delivered_files(spark, root)), **options)
