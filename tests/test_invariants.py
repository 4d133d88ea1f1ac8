"""Invariants of a warehouse rebuilt from the feed and of the reports over it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starledger.operators import quality, sales, star
from starledger.plans.loading import rebuild_warehouse
from starledger.sources.tables import read_feed
from starledger.sources.warehouse import WarehouseStore
from starledger.schemas import TABLE_KEYS


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    target = str(tmp_path_factory.mktemp("run-") / "warehouse")
    rebuild_warehouse(spark, read_feed(spark, small), target)
    return WarehouseStore(spark, target).read()


def test_dimension_keys_are_unique_and_no_fact_is_an_orphan(rebuilt):
    assert quality.dimension_duplicate_keys(rebuilt).count() == 0
    assert quality.orphan_facts(rebuilt).count() == 0
    keys = [r["invoice_key"] for r in rebuilt.fact_invoices.select("invoice_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    checks = {(r["table_name"], r["reason"]): r["violations"] for r in quality.constraint_violations(rebuilt).collect()}
    assert set(checks.values()) == {0}
    assert len(checks) == 19
    for table, key in TABLE_KEYS.items():
        assert rebuilt.table(table).where(F.col(key).isNull()).count() == 0


def test_time_breakdowns_add_up_to_the_total(rebuilt):
    total = sales.sales_totals(rebuilt).first()["total_revenue"]
    for report in (sales.monthly_revenue, sales.sales_by_weekday, sales.sales_by_hour):
        col = "revenue" if report is sales.monthly_revenue else "total"
        parts = sum(r[col] for r in report(rebuilt).collect())
        assert parts == pytest.approx(total, rel=1e-9)
    units = rebuilt.fact_invoices.agg(F.sum("quantity")).first()[0]
    assert sum(r[1] for r in sales.busiest_weekdays(rebuilt).collect()) == units
    shares = [r["pct"] for r in sales.country_quantity_share(rebuilt).collect()]
    assert sum(shares) == pytest.approx(100.0)


def test_partition_count_changes_no_result(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feed = read_feed(spark, small)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, star.build_fact_invoices(feed).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, star.build_fact_invoices(feed).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
