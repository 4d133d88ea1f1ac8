"""Jobs over large feeds sort and move rows no more often than they need to."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starledger.operators import loading, reconciliation, star
from starledger.schemas import FACT_GRAIN, FACT_INVOICES_SCHEMA, FEED_SCHEMA, RAW_COLUMNS
from starledger.sources.raw import read_cells
from tests.plans import count, physical_plan

# Made-up lines: one product under two descriptions, the later one in the later file.
LINES = [
    ("1", "A", "MUG", 2, "1/5/2024 12:30", 1.5, 7, "UK", "a.csv", 1),
    ("1", "A", "MUG", 2, "1/5/2024 12:30", 1.5, 7, "UK", "a.csv", 9),
    ("2", "A", "BIG MUG", 1, "1/6/2024 12:30", 1.5, 7, "Peru", "b.csv", 3),
    ("2", "A", None, 1, "1/6/2024 12:30", 1.5, 7, None, "b.csv", 4),
]


def test_stored_grains_are_dealt_once(spark):
    facts = spark.createDataFrame([(1, "1", "202401051230", "A", 7, 2, 1.5, 3.0)], FACT_INVOICES_SCHEMA)
    new = loading.skip_stored_grains(facts.select(*FACT_GRAIN), facts.union(facts))
    assert count(new, "HashAggregate") == 0
    assert new.isEmpty()


def test_reading_deliveries_leaves_lines_where_they_were_read(spark, scratch):
    for name, texts in {"a.csv": ["MUG", "MUG"], "b.csv": ["BIG MUG", ""]}.items():
        with open(os.path.join(scratch, name), "w") as file:
            file.write("\n".join([",".join(RAW_COLUMNS), *(f"1,A,{text},2,1/5/2024 12:30,1.5,7,UK" for text in texts)]))
    cells = read_cells(spark, scratch)
    assert count(cells, "SortMergeJoin") == 0
    assert sorted((r.src_file, r.line_no, r.Description) for r in cells.collect()) == [
        ("a.csv", 1, "MUG"), ("a.csv", 2, "MUG"), ("b.csv", 1, "BIG MUG"), ("b.csv", 2, None),
    ]


def test_dimensions_sort_no_lines(spark):
    feed = spark.createDataFrame(LINES, FEED_SCHEMA)
    built = star.build_dim_product(feed)
    # The lines themselves meet in a hash table; only what is left of them is sorted.
    assert count(built, "HashAggregate") == 2
    assert [tuple(r) for r in built.collect()] == [("A", None)]
    assert [tuple(r) for r in star.build_dim_customer(feed).collect()] == [(7, "Peru")]


def test_sales_stay_in_place_when_their_keys_are_checked(spark):
    builds = loading.FeedBuilds(spark.createDataFrame(LINES, FEED_SCHEMA))
    # More customers than Spark would send to every task; all but one key of the feed is known.
    known = {**builds.dims, "dim_customer": spark.range(2_000_000).withColumnRenamed("id", "customer_id")}
    known["dim_date"] = known["dim_date"].where("day = 5")
    facts = builds.facts(builds.missing_keys(known))
    joins = physical_plan(facts).split("InMemoryRelation")[0]
    assert joins.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in joins
    assert [(r.invoice_id, r.quantity) for r in facts.collect()] == [("1", 4)]
    builds.release()


def test_loaded_groups_stay_in_place_when_lines_are_accounted_for(spark):
    feed = spark.createDataFrame(LINES, FEED_SCHEMA)
    sales = star.consolidate_lines(feed)
    stored = spark.createDataFrame([], FACT_INVOICES_SCHEMA)
    fates = reconciliation.sale_fates(sales, sales.limit(0), stored)
    assert fates.isEmpty()
    # Lines are dealt out by block, then by group; they are not sorted to be added up.
    assert count(reconciliation.line_fates(feed, fates), "SortAggregate") == 0
    assert {(r.src_file, r.fate, r.lines) for r in reconciliation.line_fates(feed, fates).collect()} == {("a.csv", "loaded", 2), ("b.csv", "loaded", 2)}
