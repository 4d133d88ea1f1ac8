"""The distributed rank and tiles equal Spark's single-partition windows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starledger.operators.ranking import with_global_rank, with_running_total, with_tile


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 6, 7, 11, 23, 101])
def test_tiles_equal_builtin_ntile(spark, n):
    rows = [(i, i % 3) for i in range(n)]  # heavy ties on the value
    df = spark.createDataFrame(rows, "id long, v long")
    order = [F.col("v").desc(), F.col("id").asc()]
    ours = with_tile(df, order, "tile", 5, num_partitions=4)
    w = Window.orderBy(F.col("v").desc(), F.col("id").asc())
    expected = {r["id"]: r["t"] for r in df.select("id", F.ntile(5).over(w).alias("t")).collect()}
    assert {r["id"]: r["tile"] for r in ours.collect()} == expected


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 13) for i in range(500)], "id long, v long")
    ranked, n = with_global_rank(df, [F.col("v").asc(), F.col("id").asc()], num_partitions=7)
    assert n == 500
    got = [r["id"] for r in ranked.orderBy("rank").collect()]
    assert got == [r["id"] for r in df.orderBy("v", "id").collect()]
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 501))


def test_seven_equal_customers_fill_tiles_in_id_order(spark):
    df = spark.createDataFrame([(i, 1) for i in range(1, 8)], "customer_id long, m long")
    out = with_tile(df, [F.col("m").asc(), F.col("customer_id").asc()], "tile", 5)
    tiles = [r["tile"] for r in out.orderBy("customer_id").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]


def test_running_total_matches_cumulative_sum(spark):
    rows = [(float(v), c) for v, c in [(3, 2), (1, 5), (2, 1), (10, 4), (7, 7)]]
    df = spark.createDataFrame(rows, "v double, c long")
    out, total = with_running_total(df, [F.col("v").asc()], "c", "cum", num_partitions=3)
    assert total == 19
    assert [r["cum"] for r in out.orderBy("v").collect()] == [5, 6, 8, 15, 19]


def test_partition_count_changes_no_rank(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(200)], "id long, v long")
    order = [F.col("v").desc(), F.col("id").asc()]
    a = {r["id"]: r["rank"] for r in with_global_rank(df, order, num_partitions=1)[0].collect()}
    b = {r["id"]: r["rank"] for r in with_global_rank(df, order, num_partitions=13)[0].collect()}
    assert a == b
