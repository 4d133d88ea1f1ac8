"""Exact top-k search by integer inner product, pruned by MaxScore bounds.

Each dimension of a query is a term, and the vectors' components are its postings.
From the largest component in a shard follows the most that a term can add to
any score there.  Terms that together cannot reach the current k-th best score are
non-essential: only the others are traversed for all vectors, and the rest is
looked up just for vectors that can still get among the best.  Shards are
searched apart and their best rows merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.arrow_tasks import batch_of

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
_SEEDS = 512
_PROBE = 8


def scaled_floor(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, as double, rounded down; null if any is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(vector.isNotNull() & ~F.coalesce(bad, F.lit(False)), whole)


def search_shard(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query, the ids and scores of its ``k`` best vectors, best first, ties to the smaller id.

    ``ids`` must be sorted.  A vector never answers the query of its own id.
    """
    top, low = vectors.max(axis=0), vectors.min(axis=0)
    terms = np.ascontiguousarray(vectors.T)  # one row of postings per term
    bounds = np.maximum(np.maximum(queries * top, queries * low), 0)
    seeds = queries @ terms[:, :_SEEDS]
    own = np.searchsorted(ids, query_ids)
    own = np.where((own < len(ids)) & (ids[np.minimum(own, len(ids) - 1)] == query_ids), own, -1)
    out = []
    for query, bound, seed, me in zip(queries, bounds, seeds, own, strict=True):
        if 0 <= me < len(seed):
            seed = np.delete(seed, me)
        least = np.partition(seed, len(seed) - k)[len(seed) - k] if len(seed) >= k else -np.inf
        order = np.argsort(bound, kind="stable")
        rest = np.cumsum(bound[order])
        skipped = int(np.searchsorted(rest, least))  # the non-essential terms together stay below ``least``
        essential = order[skipped:]
        scores = query[essential] @ terms[essential]
        left = rest[skipped - 1] if skipped else 0
        rows = np.flatnonzero(scores + left >= least)
        scores = scores[rows]
        while skipped:
            probe, skipped = order[max(skipped - _PROBE, 0) : skipped], max(skipped - _PROBE, 0)
            scores = scores + query[probe] @ terms[np.ix_(probe, rows)]
            left = rest[skipped - 1] if skipped else 0
            fit = scores + left >= least
            rows, scores = rows[fit], scores[fit]
        if me >= 0:
            rows, scores = rows[rows != me], scores[rows != me]
        best = np.lexsort((rows, -scores))[:k]
        out.append((ids[rows[best]], scores[best]))
    return out


def _matrix(column: pa.ListScalar, width: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a packed block, sorted by id; short vectors end in zeros."""
    ids = column.values.field("id").to_numpy(zero_copy_only=False)
    lists = column.values.field("v")
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(ids), width), dtype=kind)
    row = np.repeat(np.arange(len(ids)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], out[order]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``vectors`` has ``id`` (long) and ``v`` (array of long).  Rows with a null in
    either take no part; an id that repeats counts once, with its smallest vector.
    Returns query_id, rank (from 1), id and score, ties ranked by smaller id.
    Queries and vectors meet in blocks, each pair of blocks being a task's work.
    """
    once = vectors.filter("id is not null and v is not null").groupBy("id").agg(F.min("v").alias("v"))
    size = once.agg(
        F.count("*").alias("rows"), F.count(F.when(is_query, 1)).alias("queries"), F.max(F.size("v")).alias("width"),
        F.max(F.aggregate("v", F.lit(0).cast("long"), lambda a, x: F.greatest(a, F.abs(x)))).alias("most"),
    ).first()
    shards, blocks = max(1, -(-size["rows"] // shard_rows)), max(1, -(-size["queries"] // query_rows))
    width, most = max(size["width"] or 1, 1), size["most"] or 0
    # Doubles hold these sums exactly up to 2**53, and multiply much faster than longs.
    kind = np.float64 if most * most * width < 2**52 else np.int64

    def packed(rows: DataFrame, name: str, n: int, other: str, times: int) -> DataFrame:
        return (
            rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).alias(name))
            .agg(F.collect_list(F.struct("id", "v")).alias(f"{name}_rows"))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(times - 1).cast("long"))))
        )

    pairs = packed(once, "shard", shards, "block", blocks).join(
        packed(once.filter(is_query), "block", blocks, "shard", shards), ["shard", "block"]
    )
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block in zip(batch.column("shard_rows"), batch.column("block_rows"), strict=True):
                ids, own = _matrix(shard, width, kind)
                query_ids, queries = _matrix(block, width, kind)
                found = search_shard(own, ids, queries, query_ids, k)
                yield batch_of(
                    schema,
                    [np.repeat(query_ids, [len(f[0]) for f in found])]
                    + [np.concatenate([f[i] for f in found]).astype(np.int64) for i in (0, 1)],
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        pairs.select("shard_rows", "block_rows")
        .mapInArrow(search, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
