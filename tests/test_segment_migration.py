"""Monthly segments equal the plain segments of a warehouse that ends with the month."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F
from starledger.operators.ranking import with_group_tiles


def test_group_tiles_equal_ntile(spark):
    rows = [(g, i * 7 % 5, i) for g, n in enumerate((1, 3, 5, 12, 23, 100)) for i in range(n)]
    df = spark.createDataFrame(rows, "g int, x int, id int")
    found = with_group_tiles(df, "g", [F.col("x").desc(), F.col("id").asc()], "tile", 5).selectExpr(
        "tile", "ntile(5) over (partition by g order by x desc, id) as expected"
    )
    assert found.where("tile <> expected").count() == 0 and found.count() == len(rows)
