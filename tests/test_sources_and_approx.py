"""JDBC round trip, approximate box plots and the latest-file extract."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from starledger.plans import feed
from starledger.sources.tables import read_feed


def test_latest_file_extract_reads_only_the_greatest_path(spark, small_dir):
    lines = read_feed(spark, small_dir)
    last = lines.agg(F.max("src_file")).first()[0]
    out = feed.raw_latest_file_extract(spark, small_dir)
    assert {r["src_file"] for r in out.select("src_file").distinct().collect()} == {last}
    assert out.count() == lines.where(F.col("src_file") == last).dropDuplicates(["line_no"]).count()
