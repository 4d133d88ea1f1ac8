"""Invoice-time parsing agrees with a plain-Python reading of the same rule."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger.functions.invoice_time import invoice_minute, minute_key, weekday_name

RULE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$")


def expected(text: str):
    m = RULE.match(text)
    if not m:
        return None
    month, day, year, hour, minute = map(int, m.groups())
    try:
        return dt.datetime(year, month, day, hour, minute)
    except ValueError:
        return None


parts = st.tuples(
    st.integers(0, 14), st.integers(0, 33), st.integers(1999, 2031), st.integers(0, 26), st.integers(0, 62)
)
texts = st.one_of(
    parts.map(lambda p: f"{p[0]}/{p[1]}/{p[2]} {p[3]}:{p[4]:02d}"),
    parts.map(lambda p: f"{p[1]}/{p[0]}/{p[2]} {p[3]}:{p[4]}"),
    st.sampled_from(["", "N/A", "#VALUE!", "2022-13-01 09:00", " 1/3/2022 9:15", "1/3/2022 9:15 ", "001/3/2022 9:15", "1/3/+12022 9:15"]),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=300, max_size=300))
def test_parse_matches_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    ts = invoice_minute(F.col("t"))
    rows = df.select("t", ts.alias("ts"), minute_key(ts).alias("k"), weekday_name(ts).alias("d")).collect()
    for r in rows:
        want = expected(r["t"])
        assert r["ts"] == want, r["t"]
        if want is not None:
            assert r["k"] == want.strftime("%Y%m%d%H%M")
            assert r["d"] == want.strftime("%A")
