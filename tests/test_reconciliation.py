"""Every delivered line has one fate, and the fates agree with what a load does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starledger.operators import reconciliation, star
from starledger.plans import loading
from starledger.schemas import FACT_INVOICES_SCHEMA, FEED_SCHEMA
from starledger.sources.tables import read_feed
from tests.conftest import data_root


def test_fates_of_single_lines(spark):
    # Made-up lines, one or two for each fate.
    at, nan = "1/5/2024 12:30", float("nan")
    rows = [
        ("1", "A", "new", 2, at, 1.5, 7, "UK"),
        ("1", "A", "same sale", 3, at, 1.5, 7, "UK"),
        ("2", "A", "known", 1, at, 2.0, 7, "UK"),
        ("3", "gone", "refused", 1, at, 2.0, 7, "UK"),
        ("C4", "A", "returned", -4, at, 2.5, 7, "UK"),
        ("5", "A", "no time", 1, "soon", 2.0, None, "UK"),
        ("5", "A", "no quantity", None, at, 2.0, 7, "UK"),
        ("6", "A", "nobody", 5, at, nan, None, "UK"),
        ("7", "A", "priceless", 6, at, nan, 7, "UK"),
        ("7", "A", "priceless", 6, at, float("inf"), None, "UK"),
    ]
    lines = [(*r, "f1", i) for i, r in enumerate(rows)]
    feed = spark.createDataFrame([*lines, lines[0], lines[0], lines[5]], FEED_SCHEMA)
    consolidated = star.consolidate_lines(feed)
    stored = spark.createDataFrame([(1, "2", consolidated.first().datetime_id, "A", 7, 9, 2.0, 18.0)], FACT_INVOICES_SCHEMA)
    fates = reconciliation.sale_fates(consolidated, consolidated.where("product_id = 'gone'"), stored)
    assert {r.fate: (r.lines, r.units, r.amount) for r in reconciliation.line_fates(feed, fates).collect()} == {
        "loaded": (2, 5, 7.5),
        "stored": (1, 1, 2.0),
        "rejected": (1, 1, 2.0),
        "not_a_sale": (1, -4, -10.0),
        "invalid": (2, 1, 2.0),
        "no_customer": (2, 11, 0.0),
        "no_price": (1, 6, 0.0),
        "copy": (3, 5, 8.0),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_line_is_lost_and_loaded_units_reach_the_facts(spark, folder):
    data_dir = str(data_root() / folder)
    found = loading.feed_reconciliation(spark, data_dir)
    assert found.where("fate is null").count() == 0
    assert found.agg(F.sum("lines")).first()[0] == read_feed(spark, data_dir).count()
    loaded = loading.fact_load_new_only(spark, data_dir).agg(F.sum("quantity")).first()[0]
    assert found.where("fate = 'loaded'").agg(F.sum("units")).first()[0] == loaded
