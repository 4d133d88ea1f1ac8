"""Near-duplicate documents by a chosen-path join on word shingles.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  Sets are split recursively on tokens that they share:
a run picks a min-hash of each set, and sets with the same value stay together.
Small buckets are compared directly.  In a large one, every set is held against one of
them, the pivot, and linked to it if they have something in common.  A bucket is done once
all its sets are linked to its pivot, as they then form one candidate group.  What is close to
the pivot leaves any other bucket, because all that is similar to it is linked to the pivot
as well; so groups of copies are not carried along.  Nor are sets that lie in small buckets
in enough other runs.  The rest is split again by a random
choice of further min-hashes that depends only on the path taken so far, so similar
sets choose alike.  Several runs bring the chance of missing a pair below the
target, even if all its buckets are large and are split to the last level.  What is
found is only a candidate: every candidate group is then compared exactly, on whole
shingle sets, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrow_tasks import batch_of, free_name, keyed_texts, text_chunks
from starledger.llm.staging import components, staged
from starledger.llm.word_arrays import Words, mix, ngrams, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MISS = 1e-7
HASHES = 64
BUCKET = 512
LEVELS = 3
CLOSE = 24  # of the min-hashes; a set that differs from a pivot in no more leaves with it
BLOCK = 256
_CHANCE = 1 / (SIMILARITY * HASHES)
_DRAW = np.random.default_rng(11)
_FACTORS = _DRAW.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADDED = _DRAW.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of some texts, where each text's begin (and the end), and a key per text.

    The key is equal for texts of the same words in the same order.  A text of one
    to four words has one shingle, its key; a text without words has none.
    """
    hashes = words.hashes()
    place = np.arange(len(hashes), dtype=np.uint64) - words.first[:-1].astype(np.uint64)[words.text_of_word]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ mix(place)), dtype=np.uint64)))
    keys = mix(total[words.first[1:]] - total[words.first[:-1]])
    grams, at = ngrams(words, hashes, SHINGLE_WORDS)
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    text = np.concatenate((words.text_of_word[at], short))
    order = np.argsort(text, kind="stable")
    return np.concatenate((grams, keys[short]))[order], np.searchsorted(text[order], np.arange(len(n) + 1)), keys


def signatures(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Min-hashes of each text's shingles; all zero for texts without any."""
    out = np.zeros((len(first) - 1, HASHES), dtype=np.uint32)
    used = np.flatnonzero(np.diff(first))
    if len(used):
        for i in range(HASHES):
            values = ((grams * _FACTORS[i] + _ADDED[i]) >> np.uint64(32)).astype(np.uint32)
            out[used, i] = np.minimum.reduceat(values, first[used])
    return out


def miss_targets() -> tuple[int, int]:
    """How many min-hashes a pair must share to be linked, and the number of runs.

    Both keep the misses among pairs at the least similarity to half of ``MISS``.  Such
    a pair shares a binomial number of min-hashes.  Its chance to part is worked out for
    every number, level by level from the deepest one.  Draws count as independent.
    """
    shared = np.arange(HASHES + 1)
    share = np.array([math.comb(HASHES, int(a)) * SIMILARITY**a * (1 - SIMILARITY) ** (HASHES - a) for a in shared])
    least = int(np.searchsorted(np.cumsum(share), MISS / 2, side="right"))
    agree, none = shared / HASHES, (1 - _CHANCE) ** HASHES
    parted = np.zeros(HASHES + 1)
    for _ in range(LEVELS):
        one = 1 - agree * (1 - parted)
        # Any number of draws, where no draw is replaced by one.
        parted = (1 - _CHANCE + _CHANCE * one) ** HASHES - none + none * one
    run = 1 - agree * (1 - parted)
    runs = next((n for n in range(1, HASHES) if share[least:] @ run[least:] ** n <= MISS / 2), HASHES)
    return least, runs


def settled_runs(runs: int) -> int:
    """In how many small buckets a set must lie to need no large one.

    What tells two similar sets apart makes up a fifth of them at most, but may be all
    in their rare shingles, which lead to small buckets.  Of ``n`` small buckets they
    then still share each with a chance of at least ``1 - runs / (5 * n)``.
    """
    return next((n for n in range(1, runs) if (runs * (1 - SIMILARITY) / n) ** n <= MISS / 2 and n > runs * (1 - SIMILARITY)), runs)


def _described(docs: DataFrame) -> DataFrame:
    """Key, shingle count and signature of every document, and a hash of its exact text."""
    schema = pa.schema([("doc_id", pa.int64()), ("hash", pa.int64()), ("key", pa.int64()), ("size", pa.int64()), ("signature", pa.binary())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            grams, first, keys = shingle_sets(words_of(texts))
            rows = [r.tobytes() for r in signatures(grams, first)]
            yield batch_of(schema, [batch.column("doc_id"), batch.column("hash"), keys.view(np.int64), np.diff(first), rows])

    hashed = keyed_texts(docs).withColumn("hash", F.xxhash64("text"))
    return hashed.mapInArrow(describe, "doc_id long, hash long, key long, size long, signature binary")


def _paths(rows: DataFrame, runs: int = 0) -> DataFrame:
    """The next buckets of each set: one per run at the root, else by the path so far.

    Below the root a set follows each min-hash with the same chance, on average
    1 / similarity of them, and always at least one, so no bucket is dropped and
    similar sets are likely to meet at any depth.
    """
    schema = pa.schema([("path", pa.int64()), ("key", pa.int64())])
    chance = np.uint64(int(2**64 * _CHANCE))
    numbers = np.arange(HASHES, dtype=np.uint64)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
            if runs:
                row, which = np.repeat(np.arange(len(keys)), runs), np.tile(np.arange(runs), len(keys))
                path = mix(which.astype(np.uint64))
            else:
                seeds = batch.column("path").to_numpy().view(np.uint64)
                draws = mix(seeds[:, None] ^ mix(numbers))
                row, which = np.nonzero((draws < chance) | (draws == draws.min(axis=1, keepdims=True)))
                path = mix(seeds[row] ^ which.astype(np.uint64))
            yield batch_of(schema, [mix(path ^ values[row, which].astype(np.uint64)).view(np.int64), keys[row]])

    return rows.mapInArrow(choose, "path long, key long")


def _grouped_links(groups: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the sets of each small bucket whose signatures are alike."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    least, _ = miss_targets()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for members in batch.column("members"):
                keys = members.values.field("key").to_numpy()
                values = np.frombuffer(b"".join(members.values.field("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
                alike = np.array([(values == v).sum(axis=1) >= least for v in values])
                found += _spanning(keys, alike)
            yield batch_of(schema, [[f[0] for f in found], [f[1] for f in found]])

    return groups.mapInArrow(link, "a long, b long")


def _spanning(keys: np.ndarray, alike: np.ndarray) -> list[tuple[int, int]]:
    """Links from each member to the first of its connected group, at most one per member."""
    root = np.arange(len(keys))
    while True:
        new = np.where(alike, root, len(keys)).min(axis=1)
        new = np.minimum(new, root)
        new = new[new]
        if (new == root).all():
            break
        root = new
    own = np.flatnonzero(root != np.arange(len(keys)))
    return list(zip(keys[own].tolist(), keys[root[own]].tolist(), strict=True))


def _held_against_pivots(large: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links ``a``, ``b`` to the pivots of large buckets, and the ``path`` and ``key`` that stay in them.

    Each bucket's pivot is its ``least`` key.  Where two sets are alike, their signatures
    differ in no more than a number of places; if one also differs from the pivot in at
    most ``CLOSE``, the other differs from it in at most the sum, and is linked to the pivot.
    Nothing stays in a bucket whose sets are all linked to the pivot.
    """
    least, _ = miss_targets()
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("equal", pa.int32())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("signature", "pivot"))
            yield batch_of(schema, [batch.column("key"), batch.column("least"), (one == two).sum(axis=1)])

    pivots = sets.select(F.col("key").alias("least"), F.col("signature").alias("pivot"))
    # Most sets meet the same pivot in several runs.
    pairs = large.filter("key <> least").select("key", "least").distinct().join(sets, "key").join(pivots, "least")
    compared = staged(pairs.select("key", "signature", "least", "pivot").mapInArrow(compare, "a long, b long, equal int"), "pivots")
    held = compared.select(F.col("a").alias("key"), F.col("b").alias("least"), "equal")
    distant = large.join(held.filter(F.col("equal") < HASHES - CLOSE), ["key", "least"])
    unfinished = distant.filter(F.col("equal") < least - CLOSE).select("path").distinct()
    return compared.filter(F.col("equal") >= least - CLOSE).select("a", "b"), distant.join(unfinished, "path", "left_semi").select("path", "key")


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links between the keys of sets that some run brought together."""
    _, runs = miss_targets()
    levels, found = [staged(_paths(sets, runs), "paths")], []
    for level in range(LEVELS + 1):
        nodes = levels[-1]
        sizes = nodes.groupBy("path").agg(F.count("*").alias("n"), F.min("key").alias("least"))
        large = nodes.join(sizes.filter(F.col("n") > BUCKET), "path")
        if not level:
            # Sets that merely hold a frequent passage meet what is like them in their small buckets.
            unsettled = large.groupBy("key").count().filter(F.col("count") > runs - settled_runs(runs))
            large = large.join(unsettled.select("key"), "key", "left_semi")
        large = staged(large.select("path", "key", "least"), "large_buckets")
        if level == LEVELS:
            # Sets that still share a bucket agree in a min-hash per level: one group to compare exactly.
            found.append(large.select(F.col("key").alias("a"), F.col("least").alias("b")))
        elif large.isEmpty():
            break
        else:
            links, left = _held_against_pivots(large, sets)
            found.append(links)
            levels.append(staged(_paths(left.join(sets, "key").select("path", "key", "signature")), "paths"))
    return reduce(DataFrame.union, found, _links_in_small_buckets(reduce(DataFrame.union, levels), sets))


def _links_in_small_buckets(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between alike sets of the buckets that are compared directly."""
    sizes = nodes.groupBy("path").agg(F.count("*").alias("n")).filter(F.col("n").between(2, BUCKET))
    small = nodes.join(sizes, "path").groupBy("path").agg(F.sort_array(F.collect_set("key")).alias("keys"))
    # Most buckets come back in several runs with the same sets.
    once = small.filter(F.size("keys") > 1).select("keys").distinct()
    members = once.select(F.xxhash64("keys").alias("group"), F.explode("keys").alias("key")).join(sets, "key")
    return _grouped_links(members.groupBy("group").agg(F.collect_list(F.struct("key", "signature")).alias("members")).select("members"))


def exact_links(sets: list[np.ndarray], left: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of ``sets`` are similar, as a symmetric matrix.

    ``left`` holds 0, 1 or 2 per set: sets marked 0 meet only those marked 1; sets
    marked 2 meet each other.
    """
    n, size = len(sets), np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), size)
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    new = np.diff(values, prepend=values[:1] - np.uint64(1)) != 0
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((n, n))
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        use = slice(*np.searchsorted(column, (start, start + 4096)))
        part = np.zeros((n, 4096), dtype=np.float32)
        part[owner[use], column[use] - start] = 1
        common += part @ part.T
    union = size[:, None] + size - common
    alike = common >= similarity * union - 1e-6
    return alike & ((left[:, None] + left == 1) | (left[:, None] + left == 4)) & ~np.eye(n, dtype=bool)


def _compared(docs: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Exact links within candidate groups: per set ``a`` a linked set ``b`` and the number of linked documents."""
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    wanted = groups.join(texts, F.col("node") == F.col("key")).join(sizes, "root").select("first_id", "key", "copies", "root", "blocks")
    schema = pa.schema([("key", pa.int64()), ("copies", pa.int64()), ("root", pa.int64()), ("blocks", pa.int64()), ("grams", pa.binary())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, some in text_chunks(batches):
            grams, first, keys = shingle_sets(words_of(some))
            sets = [np.unique(g).tobytes() for g in np.split(grams, first[1:-1])]
            own = pa.array(keys.view(np.int64) == batch.column("key").to_numpy())
            columns = [*(batch.column(n).cast(pa.int64()) for n in schema.names[:-1]), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema).filter(own)

    sets = (
        keyed_texts(docs).join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id"))).drop("doc_id", "first_id")
        .mapInArrow(gather, "key long, copies long, root long, blocks long, grams binary")
        .dropDuplicates(["key"])
        .withColumn("block", F.pmod("key", "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    member = F.struct("key", "copies", "grams", F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int")).alias("side"))
    tasks = sets.groupBy("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).agg(F.collect_list(member).alias("members"))
    out = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int]] = []
            for members in batch.column("members"):
                part = members.values
                keys, copies = part.field("key").to_numpy(), part.field("copies").to_numpy()
                grams = [np.frombuffer(g, np.uint64) for g in part.field("grams").to_pylist()]
                alike = exact_links(grams, part.field("side").to_numpy(), SIMILARITY)
                counts = alike @ copies
                rows += [(a, a, n) for a, n in zip(keys.tolist(), counts.tolist(), strict=True) if n]
                rows += [(a, b, 0) for a, b in _spanning(keys, alike)]
            yield batch_of(out, [[r[i] for r in rows] for i in range(3)])

    return tasks.select("members").mapInArrow(compare, "a long, b long, n long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    Documents linked directly or through others share a class, named by its
    smallest doc_id.  ``n_links`` counts the other documents with a similarity of
    at least 0.8, equal texts included.  Texts with the same words in the same order
    are equal, so documents without words (null texts too) form one class; texts of
    one to four words match only equal ones.  Repeated rows count as documents.
    """
    return _classified(docs).select("doc_id", "class_id", "n_links")


def _classified(docs: DataFrame) -> DataFrame:
    """Class (``root`` and ``class_id``) and links of every document, with the hash of its text."""
    described = staged(_described(docs), "shingles")
    texts = staged(
        described.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("signature").alias("signature")),
        "texts",
    )
    sets = texts.filter("size > 0").select("key", "signature")
    groups = components(candidate_links(sets))
    compared = staged(_compared(docs, texts.select("key", "first_id", "copies"), groups), "compared")
    classes = components(compared.filter("n = 0").select("a", "b"))
    counts = compared.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("partners"))
    labelled = (
        texts.select("key", "first_id", "copies").join(counts, "key", "left")
        .join(classes.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    names = labelled.groupBy("root").agg(F.min("first_id").alias("class_id"))
    labelled = labelled.join(names, "root").select("key", "root", "class_id", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))
    return described.select("doc_id", "hash", "key").join(labelled, "key").drop("key")


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without near-duplicates.

    Of each class the document with the smallest id stays, and of rows that repeat
    both id and text one.
    """
    first, text = (free_name(docs, n) for n in ("first", "hash"))
    own = _classified(docs).filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
    kept = own.groupBy("root").agg(F.min(F.struct("doc_id", "hash")).alias(first)).select(first)
    hashed = docs.withColumn(text, F.xxhash64(F.coalesce("text", F.lit(""))))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(f"{first}.doc_id")) & (F.col(text) == F.col(f"{first}.hash"))
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", text]).drop(text)
