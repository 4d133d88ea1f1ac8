"""Physical plans: pruned scans, pushed filters and no Python in the hot path."""

from __future__ import annotations

from starledger.operators import sales, star
from starledger.plans import reports
from starledger.sources.tables import read_feed, read_warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_consolidation_reads_only_the_columns_it_needs(spark, small_dir):
    plan = _plan(star.consolidate_lines(read_feed(spark, small_dir)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        assert "Description" not in scan and "Country" not in scan


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(star.build_dim_product(read_feed(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(UnitPrice), GreaterThan(UnitPrice,0.0)" in plan


def test_reports_run_without_python_workers(spark, small_dir):
    wh = read_warehouse(spark, small_dir)
    frames = [
        sales.top_products_per_country(wh),
        sales.country_quantity_share(wh),
        reports.customer_report(spark, small_dir),
        reports.rfm_segments(spark, small_dir),
    ]
    for df in frames:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "PythonRunner" not in plan


def test_invoice_times_are_read_after_equal_texts_are_merged(spark, small_dir):
    plan = _plan(star.build_dim_date(read_feed(spark, small_dir)))
    assert "timestamp(" in plan
    assert "timestamp(" not in plan.split("Exchange")[-1]
