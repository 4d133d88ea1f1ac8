"""Hand-checked small inputs for box plots, per-country ranks, segments and tiers."""

from __future__ import annotations

import datetime as dt

from starledger.operators import customers, outliers, sales
from starledger.schemas import TABLE_SCHEMAS
from starledger.sources.tables import Warehouse


def _wh(spark, facts=(), customers_=(), dates=(), products=()):
    def frame(name, rows):
        return spark.createDataFrame(list(rows), TABLE_SCHEMAS[name])

    return Warehouse(
        dim_customer=frame("dim_customer", customers_),
        dim_date=frame("dim_date", dates),
        dim_product=frame("dim_product", products),
        fact_invoices=frame("fact_invoices", facts),
    )


def _date(ts: dt.datetime):
    return (
        ts.strftime("%Y%m%d%H%M"),
        ts,
        ts.year,
        (ts.month - 1) // 3 + 1,
        ts.month,
        ts.day,
        ts.hour,
        ts.minute,
        ts.strftime("%A"),
    )


def test_box_plot_of_one_to_five_and_hundred(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 100)], "price double")
    row = outliers.outlier_summary(df, columns=("price",)).first()
    assert (row["q1"], row["median"], row["q3"]) == (2.25, 3.5, 4.75)
    assert (row["whisker_lo"], row["whisker_hi"], row["outliers"]) == (1.0, 5.0, 1)
    approx = outliers.outlier_summary(df, columns=("price",), approximate=True).first()
    assert approx["min"] == 1.0 and approx["max"] == 100.0


def test_dense_rank_per_country_keeps_ties(spark):
    when = dt.datetime(2022, 3, 1, 9, 0)
    qty = [9, 9, 8, 7, 6, 5, 4]
    facts = [
        (i + 1, f"{i}", _date(when)[0], f"P{i}", 1, q, 1.0, float(q)) for i, q in enumerate(qty)
    ]
    wh = _wh(
        spark,
        facts=facts,
        customers_=[(1, "Spain")],
        dates=[_date(when)],
        products=[(f"P{i}", f"item {i}") for i in range(7)],
    )
    out = sales.top_products_per_country(wh).collect()
    assert [r["rank"] for r in out] == [1, 1, 2, 3, 4, 5]
    assert [r["product_id"] for r in out[:2]] == ["P0", "P1"]


def test_tier_boundaries_at_270_days_and_10000(spark):
    start = dt.datetime(2022, 1, 1, 10, 0)
    end = start + dt.timedelta(days=270)
    short = end - dt.timedelta(minutes=1)
    dates = [_date(start), _date(end), _date(short)]
    facts = [
        (1, "A1", _date(start)[0], "P", 1, 1, 5000.0, 5000.0),
        (2, "A2", _date(end)[0], "P", 1, 1, 5000.0, 5000.0),
        (3, "B1", _date(start)[0], "P", 2, 1, 6000.0, 6000.0),
        (4, "B2", _date(short)[0], "P", 2, 1, 6000.0, 6000.0),
        (5, "C1", _date(start)[0], "P", 3, 1, 6000.0, 6000.0),
        (6, "C2", _date(end)[0], "P", 3, 1, 6000.0, 6000.0),
    ]
    wh = _wh(spark, facts, [(1, "X"), (2, "X"), (3, "X")], dates, [("P", "thing")])
    out = {r["customer_id"]: r for r in customers.customer_report(wh).collect()}
    assert (out[1]["lifespan"], out[1]["customer_segment"]) == (9, "Regular")
    assert (out[2]["lifespan"], out[2]["customer_segment"]) == (8, "New")
    assert (out[3]["lifespan"], out[3]["customer_segment"]) == (9, "VIP")
    assert out[3]["avg_monthly_spend"] == 12000.0 / 9
    assert out[1]["recency"] == 0 and out[2]["recency"] == 0
