"""Hand-worked cases of offers, cancellations and product pairs."""

from __future__ import annotations

from starledger.operators import cancellations
from starledger.schemas import TABLE_SCHEMAS


def _facts(spark, rows):
    """Facts from (key, invoice, minute, product, customer)."""
    return spark.createDataFrame([(*r, 1, 1.0, 1.0) for r in rows], TABLE_SCHEMAS["fact_invoices"])


def test_cancelled_lines_find_the_latest_earlier_sale(spark):
    sales = [
        (1, "i1", "202201010900", "A", 7),
        (2, "i2", "202201020900", "A", 7),
        (3, "i3", "202201020900", "A", 7),
        (4, "C9", "202201021000", "A", 7),  # itself a cancellation
        (5, "i5", "202201030900", "A", 7),
    ]
    line = "f string, n long, InvoiceNo string, StockCode string, Quantity int, InvoiceDate string, UnitPrice double, CustomerID long"
    feed = spark.createDataFrame(
        [
            ("f", 1, "C1", "A", -1, "1/2/2022 9:00", 2.0, 7),
            ("f", 1, "C1", "A", -1, "1/2/2022 9:00", 2.0, 7),  # the same line again
            ("f", 2, "C1", "A", -1, "1/1/2022 8:59", 2.0, 7),  # before every sale
            ("f", 3, "C1", "A", -1, "1/4/2022 9:00", 2.0, None),
            ("f", 4, "C1", "a", -1, "1/4/2022 9:00", 2.0, 7),
            ("f", 5, "C1", "A", -1, "not a date", 2.0, 7),
            ("f", 6, "c1", "A", -1, "1/4/2022 9:00", 2.0, 7),
            ("f", 7, "C1", "A", -1, "1/4/2022 9:00", 2.0, 7),
        ],
        line,
    ).withColumnsRenamed({"f": "src_file", "n": "line_no"})
    got = cancellations.cancellation_matching(feed, _facts(spark, sales)).collect()
    found = {r["line_no"]: (r["sale_invoice_key"], r["sale_invoice_id"]) for r in got}
    assert len(got) == 5
    assert found == {1: (3, "i3"), 2: (None, None), 3: (None, None), 4: (None, None), 7: (5, "i5")}
