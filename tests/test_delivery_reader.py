"""The CSV reader loses nothing: odd numbers, names and line breaks. All files are made up for the test."""

from __future__ import annotations

from pathlib import Path

import pytest

from starledger.sources.raw import ingest_loose_csv, read_raw_csv, read_raw_folder

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def _deliver(root: str, name: str, *lines: str) -> None:
    path = Path(root, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(HEADER + "".join(f"{line}\n" for line in lines), encoding="windows-1254")


def test_cells_paths_and_line_breaks(spark, scratch):
    _deliver(scratch, "a b/day+1%.csv", '1,A,"two\nlines",3.0,3/1/2022 9:15,NaN,17850.0,TR', "2,B,x,1.5,3/1/2022 9:15,2.5,abc,TR")
    rows = read_raw_csv(spark, scratch).orderBy("line_no").collect()
    assert [r.src_file for r in rows] == ["a b/day+1%.csv"] * 2
    assert (rows[0].Description, rows[0].Quantity, rows[0].UnitPrice, rows[0].CustomerID) == ("two\nlines", 3, None, 17850)
    assert (rows[1].Quantity, rows[1].UnitPrice, rows[1].CustomerID) == (None, 2.5, None)


def test_hidden_deliveries_are_named_in_an_error(spark, scratch):
    _deliver(scratch, "day.csv", "1,A,x,1,3/1/2022 9:15,1,1,TR")
    _deliver(scratch, "_late.csv", "2,A,x,1,3/1/2022 9:15,1,1,TR")
    with pytest.raises(ValueError, match="_late.csv"):
        read_raw_csv(spark, scratch)


@pytest.mark.parametrize("folder", ["_late", "2022/.old"])
def test_deliveries_in_hidden_folders_are_named_in_an_error(spark, scratch, folder):
    _deliver(scratch, "day.csv", "1,A,x,1,3/1/2022 9:15,1,1,TR")
    _deliver(scratch, f"{folder}/day.csv", "2,A,x,1,3/1/2022 9:15,1,1,TR")
    with pytest.raises(ValueError, match="hidden names"):
        read_raw_csv(spark, scratch)


def test_names_with_brackets_are_read_as_they_are(spark, scratch):
    for name in ("lines[1].csv", "lines1.csv", "lines{2,3}*.csv"):
        _deliver(scratch, f"[a]/{name}", f'1,A,"{name}",1,3/1/2022 9:15,1,1,TR')
    assert {r.src_file for r in read_raw_csv(spark, f"{scratch}/[a]").collect()} == {"lines[1].csv", "lines1.csv", "lines{2,3}*.csv"}
    assert [r.Description for r in read_raw_folder(spark, scratch, pick="last").collect()] == ["lines{2,3}*.csv"]


def test_loosely_written_cells_lose_no_line(spark, scratch):
    _deliver(
        f"{scratch}/in", "d.csv",
        "1,A,x,3.00,3/14/2022 9:15,1e2,9007199254740993.0,TR",
        "2,A,x,2.9999999,14/3/2022 9:15,1.5d,17850.5,TR",
        "3,A,x,5 pcs,2022-03-14 09:15,Infinity,NA,TR",
        "4,A,x,99999999999,2022-02-30 09:15,-.5,+7,",
        "5,A,x,,4/3/2022 9:15,,,",
    )
    formats = ("M/d/yyyy H:mm", "d/M/yyyy H:mm", "yyyy-MM-dd HH:mm")
    rows = ingest_loose_csv(spark, f"{scratch}/in", f"{scratch}/out", formats).orderBy("line_no").collect()
    times = [None if r.invoice_time is None else str(r.invoice_time)[:16] for r in rows]
    assert times == ["2022-03-14 09:15"] * 3 + [None, "2022-04-03 09:15"]
    assert [r.Quantity for r in rows] == [3, None, None, None, None]
    assert [r.UnitPrice for r in rows] == [100.0, None, None, -0.5, None]
    assert [r.CustomerID for r in rows] == [9007199254740993, None, None, 7, None]
    assert [r.bad_cells for r in rows] == [None, "Quantity,UnitPrice,CustomerID", "Quantity,UnitPrice", "Quantity,InvoiceDate", None]
    bad = spark.read.parquet(f"{scratch}/out/quarantine_cells.parquet").orderBy("line_no", "column_name").collect()
    assert [(r.src_file, r.line_no, r.column_name, r.cell_text) for r in bad] == [
        ("d.csv", 2, "CustomerID", "17850.5"), ("d.csv", 2, "Quantity", "2.9999999"), ("d.csv", 2, "UnitPrice", "1.5d"),
        ("d.csv", 3, "Quantity", "5 pcs"), ("d.csv", 3, "UnitPrice", "Infinity"),
        ("d.csv", 4, "InvoiceDate", "2022-02-30 09:15"), ("d.csv", 4, "Quantity", "99999999999"),
    ]


def test_last_reads_one_file(spark, scratch):
    for day in ("01", "02"):
        _deliver(scratch, f"2022/{day}/d.csv", f"{day},A,x,1,3/1/2022 9:15,1,1,TR")
    last = read_raw_folder(spark, scratch, pick="last")
    assert len(last.inputFiles()) == 1
    assert [(r.InvoiceNo, r.src_file) for r in last.collect()] == [("02", "2022/02/d.csv")]
