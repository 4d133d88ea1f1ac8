"""A hand-worked delivery file, from CSV text to warehouse, reports and reloads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starledger.operators import customers, sales
from starledger.operators.quality import orphan_facts
from starledger.operators.star import consolidate_lines, positive_sales
from starledger.plans import loading
from starledger.plans.loading import rebuild_warehouse, run_daily_load
from starledger.sources.raw import read_raw_csv
from starledger.sources.tables import read_feed
from starledger.sources.warehouse import WarehouseStore

# Made-up invoice lines for the test: repeats that add up, a line that nets
# off, a cancellation, a zero price, a null and a zero customer, a missing
# country and a description that changes over time.
FIXTURE = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,RED MUG,2,1/3/2011 9:15,2.50,10,France
1001,A1,RED MUG,3,1/3/2011 9:15,2.50,10,France
1001,A1,RED MUG,1,1/3/2011 9:15,3.00,10,France
1002,B2,KID'S HAT,4,1/8/2011 23:00,5.00,20,Spain
1002,B2,KID'S HAT,-1,1/8/2011 23:00,5.00,20,Spain
C1003,B2,KID'S HAT,-3,1/10/2011 10:00,5.00,20,Spain
1004,C3,SAMPLE,1,2/1/2011 12:00,0,30,Japan
1005,A1,RED MUG,6,3/1/2011 8:30,2.50,,France
1006,D4,RED MUG XL,1,4/1/2011 10:00,4.00,40,
1007,A1,RED MUG XL,4000,9/30/2011 9:15,2.50,10,Germany
1008,D4,RED MUG XL,2,10/1/2011 1:00,4.00,50,Spain
1009,B2,KID'S HAT,1,10/2/2011 11:00,5.00,0,Spain
1010,A1,damaged,1,10/5/2011 12:00,0,,France
"""


def write_delivery(root: str, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="windows-1254", newline="") as f:
        f.write(text)


@pytest.fixture()
def fixture_feed(spark, scratch):
    root = os.path.join(scratch, "deliveries")
    write_delivery(root, "incoming/2011/10/05/lines.csv", FIXTURE)
    return read_raw_csv(spark, root)


@pytest.fixture()
def fixture_wh(spark, scratch, fixture_feed):
    target = os.path.join(scratch, "warehouse")
    rebuild_warehouse(spark, fixture_feed, target)
    return WarehouseStore(spark, target).read()


def test_reader_numbers_lines_and_keeps_text(fixture_feed):
    rows = fixture_feed.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, 14))
    assert {r["src_file"] for r in rows} == {"incoming/2011/10/05/lines.csv"}
    assert rows[3]["Description"] == "KID'S HAT"
    assert rows[7]["CustomerID"] is None and rows[8]["Country"] is None


def test_dimensions(fixture_wh):
    cust = {r["customer_id"]: r["country"] for r in fixture_wh.dim_customer.collect()}
    assert cust == {0: "Spain", 10: "Germany", 20: "Spain", 30: "Japan", 50: "Spain"}
    dates = fixture_wh.dim_date.collect()
    assert len(dates) == 10
    assert max(r["datetime_id"] for r in dates) == "201110051200"
    prod = {r["product_id"]: r["description"] for r in fixture_wh.dim_product.collect()}
    assert prod == {"A1": "RED MUG XL", "B2": "KIDS HAT", "D4": "RED MUG XL"}


def test_fact_rows_and_keys(fixture_wh):
    facts = [tuple(r) for r in fixture_wh.fact_invoices.orderBy("invoice_key").collect()]
    assert facts == [
        (1, "1001", "201101030915", "A1", 10, 5, 2.5, 12.5),
        (2, "1001", "201101030915", "A1", 10, 1, 3.0, 3.0),
        (3, "1002", "201101082300", "B2", 20, 3, 5.0, 15.0),
        (4, "1007", "201109300915", "A1", 10, 4000, 2.5, 10000.0),
        (5, "1008", "201110010100", "D4", 50, 2, 4.0, 8.0),
    ]


def test_sales_reports(fixture_wh):
    total = sales.sales_totals(fixture_wh).first()
    assert (total["total_revenue"], total["number_of_invoices"]) == (10038.5, 5)
    assert [tuple(r) for r in sales.top_products_by_revenue(fixture_wh).collect()] == [
        ("RED MUG XL", 10023.5),
        ("KIDS HAT", 15.0),
    ]
    assert [tuple(r) for r in sales.top_countries_by_revenue(fixture_wh).collect()] == [
        ("Germany", 10015.5),
        ("Spain", 23.0),
    ]
    assert [tuple(r) for r in sales.busiest_weekdays(fixture_wh).collect()] == [
        ("Monday", 6),
        ("Friday", 4000),
        ("Saturday", 5),
    ]


def test_customer_report(spark, fixture_wh):
    customers.publish_report_view(customers.customer_report(fixture_wh))
    rep = {r["customer_id"]: r for r in spark.table("report_customers").collect()}
    r10 = rep[10]
    assert (r10["customer_segment"], r10["recency"], r10["lifespan"]) == ("VIP", 5, 9)
    assert (r10["total_orders"], r10["total_sales"], r10["total_quantity"]) == (2, 10015.5, 4006)
    assert (r10["avg_order_value"], r10["avg_monthly_spend"]) == (5007.75, 10015.5 / 9)
    assert (rep[20]["customer_segment"], rep[20]["recency"], rep[20]["lifespan"]) == ("New", 269, 0)
    assert (rep[50]["recency"], rep[50]["avg_monthly_spend"]) == (4, 8.0)


def test_rerun_inserts_nothing_and_append_mode_duplicates(spark, scratch, fixture_feed):
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    first = run_daily_load(store, fixture_feed)
    assert first.counts == {"dim_customer": 5, "dim_date": 10, "dim_product": 3, "fact_invoices": 5}
    again = run_daily_load(store, fixture_feed)
    assert set(again.counts.values()) == {0}
    assert store.table("fact_invoices").count() == 5
    legacy = run_daily_load(store, fixture_feed, mode="append")
    assert legacy.counts["fact_invoices"] == 5
    keys = [r["invoice_key"] for r in store.table("fact_invoices").collect()]
    assert sorted(keys) == list(range(1, 11))


def test_first_load_wins_for_dimensions(spark, scratch, fixture_feed):
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    run_daily_load(store, fixture_feed)
    moved = fixture_feed.withColumn(
        "Country", F.when(F.col("CustomerID") == 10, F.lit("Italy")).otherwise(F.col("Country"))
    )
    result = run_daily_load(store, moved)
    assert result.counts["dim_customer"] == 0
    stored = {r["customer_id"]: r["country"] for r in store.table("dim_customer").collect()}
    assert stored[10] == "Germany"


def test_width_rules_reject_and_quarantine(spark, scratch):
    root = os.path.join(scratch, "deliveries")
    long_text = "X" * 41
    write_delivery(
        root,
        "incoming/a.csv",
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        f"2001,Z9,{long_text},1,1/4/2011 10:00,1.00,10,France\n"
        "2002,A1,RED MUG,1,13/45/2011 10:00,1.00,10,France\n"
        "2003,A1,RED MUG,2,1/4/2011 10:00,1.00,10,France\n",
    )
    feed = read_raw_csv(spark, root)
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    result = run_daily_load(store, feed)
    assert result.counts["dim_product"] == 1
    assert result.counts["fact_invoices"] == 1
    rows = {tuple(r) for r in store.side_table("quarantine_rows").drop("load_run").collect()}
    assert ("dim_product", "Z9", "description_too_long") in rows
    lines = {tuple(r) for r in store.side_table("quarantine_lines").drop("load_run").collect()}
    assert lines == {("incoming/a.csv", 2, "invalid_date")}


def test_fact_load_alone_adds_no_orphan_and_explains_dropped_sales(spark, small_dir, scratch):
    root = os.path.join(scratch, "wh")
    inserted = loading.fact_load_append(spark, small_dir, warehouse_dir=root)
    store = WarehouseStore(spark, root)
    assert orphan_facts(store.read()).isEmpty()
    grain = ["invoice_id", "datetime_id", "product_id", "customer_id", "price"]
    dropped = store.side_table("quarantine_facts").select(grain).distinct()
    sales = positive_sales(consolidate_lines(read_feed(spark, small_dir)))
    assert dropped.count() > 0 and dropped.count() + inserted.count() == sales.count()
    counts = {r["table_name"]: r["rows_inserted"] for r in store.side_table("load_counts").collect()}
    assert counts == {name: rows.count() for name, rows in store.read().tables().items()}
    with pytest.raises(ValueError, match="not empty"):
        loading.warehouse_full_rebuild(spark, small_dir, root)


def test_empty_delivery_folder_is_an_error(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty"), exist_ok=True)
    with pytest.raises(Exception):
        read_raw_csv(spark, os.path.join(scratch, "empty"))


def test_quoted_fields_and_windows_1254_bytes(spark, scratch):
    root = os.path.join(scratch, "deliveries")
    # Made-up lines: a quoted field holding a comma and a doubled quote, a
    # Turkish letter stored as byte 0xDE, a blank-padded country and NA cells.
    write_delivery(
        root,
        "x/y/z.txt",
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '9001,Q1,"MUG, ""BIG""",2,1/4/2011 10:00,1.25,10,Şile \n'
        "9002,NA,N/A,,1/4/2011 10:00,,,\n",
    )
    rows = read_raw_csv(spark, root).orderBy("line_no").collect()
    assert rows[0]["Description"] == 'MUG, "BIG"'
    assert rows[0]["Country"] == "Şile "
    assert (rows[0]["Quantity"], rows[0]["UnitPrice"], rows[0]["CustomerID"]) == (2, 1.25, 10)
    assert rows[1]["StockCode"] is None and rows[1]["Description"] is None
    assert rows[1]["Quantity"] is None and rows[1]["Country"] is None
    assert rows[0]["src_file"] == "x/y/z.txt"
