"""Distributed global ranking and equal-count tiles.

An unpartitioned ``row_number()`` or ``ntile()`` window moves every row into
one task.  Instead the rows are range-partitioned on the full sort key (a
unique tie-breaker included, so heavy ties still spread out), sorted inside
each partition and numbered there; each partition's offset is the running
total of the earlier partitions' sizes.  Range bounds are sampled and could
change on recomputation, so the numbered rows are checkpointed before the
offsets are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.session import checkpoint_root

_PID = "_rank_partition"
_IDX = "_rank_index"
_OFF = "_rank_offset"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add a dense 1-based ``rank_col`` following ``order`` over all rows.

    ``order`` must make every row distinct (end it with a unique key).
    Returns the ranked frame and the number of rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = _partitions(df, num_partitions)
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(
            _IDX,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    sizes = sorted((r[_PID], r["count"]) for r in numbered.groupBy(_PID).count().collect())
    offsets, running = [], 0
    for pid, size in sizes:
        offsets.append((pid, running))
        running += size
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{_PID} int, {_OFF} long")
    ranked = (
        numbered.join(F.broadcast(offset_df), _PID)
        .withColumn(rank_col, F.col(_OFF) + F.col(_IDX) + F.lit(1))
        .drop(_PID, _IDX, _OFF)
    )
    return ranked, running


def tile_of_rank(rank: Column, n: int, tiles: int) -> Column:
    """``ntile(tiles)`` of a 1-based rank among ``n`` rows: the first
    ``n mod tiles`` tiles take one row more than the rest, tile 1 filling first."""
    q, m = divmod(n, tiles)
    cut = m * (q + 1)
    r = rank.cast("long")
    big = F.floor((r - 1) / F.lit(q + 1)) + 1
    small = F.lit(m) + F.floor((r - 1 - F.lit(cut)) / F.lit(max(q, 1))) + 1
    return F.when(r <= F.lit(cut), big).otherwise(small).cast("int")


def with_tile(
    df: DataFrame,
    order: list[Column],
    tile_col: str,
    tiles: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``tile_col``, the equal-count tile (1..tiles) of each row in ``order``."""
    ranked, n = with_global_rank(df, order, "_tile_rank", num_partitions)
    return ranked.withColumn(tile_col, tile_of_rank(F.col("_tile_rank"), n, tiles)).drop(
        "_tile_rank"
    )


def with_group_tiles(
    df: DataFrame,
    group: str,
    order: list[Column],
    tile_col: str,
    tiles: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the equal-count tile (1..tiles) of each row within its ``group``, for all
    groups at once.  One ranking over (group, ``order``) serves them all, so neither a
    large group nor many small ones meet in one task.  ``group`` must not be null."""
    ranked, _ = with_global_rank(df, [F.col(group).asc(), *order], "_tile_rank", num_partitions)
    sizes = ranked.groupBy(F.col(group).alias("_group")).agg(
        F.min("_tile_rank").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    rank, n = F.col("_tile_rank") - F.col("_first"), F.col("_n")
    # The first n mod tiles tiles take one row more than the rest.
    small, more = F.floor(n / tiles), n % tiles
    cut = more * (small + 1)
    tile = F.when(rank < cut, F.floor(rank / (small + 1))).otherwise(more + F.floor((rank - cut) / F.greatest(small, F.lit(1))))
    return (
        ranked.join(sizes, F.col(group) == F.col("_group"))
        .withColumn(tile_col, (tile + 1).cast("int"))
        .drop("_tile_rank", "_group", "_first", "_n")
    )


def with_running_total(
    df: DataFrame,
    order: list[Column],
    weight: str,
    total_col: str = "running_total",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``total_col``, the sum of ``weight`` over this row and every row
    before it in ``order``, computed per range partition plus the totals of
    the earlier partitions.  Returns the frame and the grand total."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = _partitions(df, num_partitions)
    tagged = (
        df.repartitionByRange(parts, *order)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = sorted(
        (r[_PID], r["w"] or 0)
        for r in tagged.groupBy(_PID).agg(F.sum(weight).alias("w")).collect()
    )
    offsets, running = [], 0
    for pid, size in sizes:
        offsets.append((pid, running))
        running += size
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{_PID} int, {_OFF} long")
    w = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = (
        tagged.join(F.broadcast(offset_df), _PID)
        .withColumn(total_col, F.col(_OFF) + F.sum(weight).over(w))
        .drop(_PID, _OFF)
    )
    return out, running
