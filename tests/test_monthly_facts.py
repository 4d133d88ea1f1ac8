"""The fact table laid out by month: nothing lost, few files, and reads of one month only."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starledger.plans import loading
from starledger.schemas import FACT_COLUMNS, FACT_INVOICES_SCHEMA
from starledger.sources.monthly_facts import MonthlyFacts
from starledger.sources.tables import read_table
from tests.conftest import data_root


def _facts(spark, rows: list[tuple[int, str | None]]):
    return spark.createDataFrame([(k, "536365", at, "85123A", None, 6, 2.5, 15.0) for k, at in rows], FACT_INVOICES_SCHEMA)


def test_months_are_read_from_the_minute_key(spark, scratch):
    keys = {"202401051230": "202401", "2024-1": None, "202413010000": None, "202400010000": None, "": None, None: None, "000112": "000112", "20241": None}
    facts = MonthlyFacts(spark, f"{scratch}/facts")
    assert facts.read().count() == 0
    facts.add(_facts(spark, list(enumerate(keys))))
    assert {r.datetime_id: r.month for r in facts.read().collect()} == keys


def test_many_loads_leave_few_pieces_and_other_months_alone(spark, scratch):
    facts = MonthlyFacts(spark, f"{scratch}/facts", most_pieces=3)
    facts.add(_facts(spark, [(0, "202312010000"), (1, None)]))
    untouched = facts.pieces()
    for k in range(2, 12):
        facts.add(_facts(spark, [(k, "202401010000")]))
        pieces = facts.pieces()
        assert len(pieces["month=202401"]) <= 3
        assert {m: pieces[m] for m in untouched} == untouched
    assert sorted(r.invoice_key for r in facts.read().collect()) == list(range(12))


def test_a_load_broken_off_does_not_count(spark, scratch):
    facts = MonthlyFacts(spark, f"{scratch}/facts")
    facts.add(_facts(spark, [(1, "202401010000")]))
    broken = f"{scratch}/facts/load=000002-added"
    _facts(spark, [(2, "202401020000")]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{broken}/month=202401")
    assert [r.invoice_key for r in facts.read().collect()] == [1]
    facts.add(_facts(spark, [(3, "202401030000")]))
    assert sorted(r.invoice_key for r in facts.read().collect()) == [1, 3]


def test_a_report_on_one_month_reads_that_month_only(spark, scratch):
    facts = MonthlyFacts(spark, f"{scratch}/facts")
    facts.add(_facts(spark, [(k, f"2024{k:02}010000") for k in range(1, 13)]))
    report = facts.read().where("month = '202403'").agg(F.sum("total"))
    assert report.collect()[0][0] == 15.0
    nodes = [report._jdf.queryExecution().executedPlan()]
    while nodes[-1].nodeName().startswith("AdaptiveSparkPlan"):
        nodes.append(nodes[-1].executedPlan())
    scan = nodes[-1].collectLeaves().head()
    while scan.nodeName().endswith("QueryStage"):
        scan = scan.plan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_and_new_facts_are_there_once(spark, scratch, folder):
    data_dir = str(data_root() / folder)
    expected = read_table(spark, data_dir, "fact_invoices").unionByName(loading.fact_load_new_only(spark, data_dir))
    rows = Counter(map(str, expected.collect()))
    for _ in range(2):
        assert Counter(map(str, loading.monthly_fact_store(spark, data_dir, f"{scratch}/facts").select(*FACT_COLUMNS).collect())) == rows
