"""Packs whole documents into as few fixed windows as possible, by linear grouping and best fit.

Only documents longer than a window are cut.  Pieces are dealt into pools of a
bounded number, and each pool is planned by lengths alone: its large pieces are
sorted into groups of equal cardinality and rounded up to the largest of their
group, so that few sizes remain.  A linear programme over these sizes finds how
often to use each configuration of a window.  The actual pieces then take the places of
their sizes, and the small ones fill what is left open, each where it fits best.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrow_tasks import batch_of, keyed_texts, text_chunks
from starledger.llm.staging import staged
from starledger.llm.word_tokens import word_tokens

WINDOW = 4096
POOL = 32_768
GROUPS = 24
LARGE = 8  # pieces longer than this part of a window are grouped


def grouped(lengths: np.ndarray, groups: int = GROUPS) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rounded-up size of each group of equal cardinality, and its members, the longest first."""
    order = np.argsort(-lengths, kind="stable")
    parts = [p for p in np.array_split(order, min(groups, len(order))) if len(p)]
    sizes = np.array([lengths[p[0]] for p in parts])
    # Groups that round to one size are one.
    distinct = np.unique(-sizes)
    return -distinct, [np.concatenate([p for p, s in zip(parts, sizes, strict=True) if s == -d]) for d in distinct]


def best_configuration(sizes: np.ndarray, worth: np.ndarray, window: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a window with pieces of ``sizes``, any number of each."""
    most = window // int(sizes.min())
    value, chosen = np.zeros(window + 1), []
    for _ in range(most):
        new, which = value.copy(), np.full(window + 1, -1)
        for j, (size, gain) in enumerate(zip(sizes.tolist(), worth.tolist(), strict=True)):
            with_one = value[: window + 1 - size] + gain
            better = np.flatnonzero(with_one > new[size:] + 1e-12)
            new[size + better], which[size + better] = with_one[better], j
        value = new
        chosen.append(which)
    counts, room = np.zeros(len(sizes)), window
    for which in reversed(chosen):
        if which[room] >= 0:
            counts[which[room]] += 1
            room -= sizes[which[room]]
    return float(value[window]), counts


def configurations(sizes: np.ndarray, numbers: np.ndarray, window: int, rounds: int = 1_000) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (columns) and how often to use each, so that the fewest windows hold ``numbers`` of each size.

    The linear programme is solved by the simplex method; configurations are made as
    they are needed.  The counts are fractions.
    """
    basis = np.diag((window // sizes).astype(float))
    for _ in range(rounds):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, new = best_configuration(sizes, np.maximum(worth, 0), window)
        if value <= 1 + 1e-6:
            break
        times, step = np.linalg.solve(basis, numbers), np.linalg.solve(basis, new)
        ratio = np.where(step > 1e-9, np.maximum(times, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = new
    return basis, np.maximum(np.linalg.solve(basis, numbers), 0)


def pack_lengths(lengths: np.ndarray, window: int = WINDOW, groups: int = GROUPS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece (from 0) and its place there, so that none exceeds ``window``."""
    sequence, offset = np.full(len(lengths), -1), np.zeros(len(lengths), dtype=np.int64)
    used: list[int] = []

    def put(piece: int, at: int) -> None:
        sequence[piece], offset[piece] = at, used[at]
        used[at] += int(lengths[piece])

    for piece in np.flatnonzero(lengths == window).tolist():
        used.append(0)
        put(piece, len(used) - 1)
    large = np.flatnonzero((lengths > window // LARGE) & (lengths < window))
    opened = len(used)
    if len(large):
        sizes, members = grouped(lengths[large], groups)
        waiting = [large[m].tolist()[::-1] for m in members]
        columns, times = configurations(sizes, np.array([len(m) for m in members], dtype=float), window)
        for column, n in zip(columns.T, np.floor(times + 1e-6).astype(int).tolist(), strict=True):
            for _ in range(n):
                used.append(0)
                for j in np.repeat(np.arange(len(sizes)), column.astype(int)).tolist():
                    if waiting[j]:
                        put(waiting[j].pop(), len(used) - 1)
    # What the whole counts left over, and all small pieces: the longest first, each into the least room that holds it.
    rooms = sorted((window - used[i], i) for i in range(opened, len(used)))
    rest = np.flatnonzero(sequence < 0)
    for piece in rest[np.argsort(-lengths[rest], kind="stable")].tolist():
        place = bisect_left(rooms, (int(lengths[piece]), -1))
        if place < len(rooms):
            at = rooms.pop(place)[1]
        else:
            used.append(0)
            at = len(used) - 1
        put(piece, at)
        if used[at] < window:
            insort(rooms, (window - used[at], at))
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """The ids of every document and ``end_id``, cut only where they exceed a window; ``key`` numbers the pieces."""
    schema = pa.schema(
        [("key", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, key = word_tokens(tokenizer_path), TaskContext.get().partitionId() << 40
        for batch, texts in text_chunks(batches):
            each = [np.append(ids, np.uint32(end_id)) for ids in tokens.encode(texts)]
            number = np.array([-(-len(ids) // window) for ids in each])
            piece = np.concatenate([np.arange(n) for n in number])
            start, total = piece * window, np.repeat([len(ids) for ids in each], number)
            length = np.minimum(total - start, window)
            flat = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(length))), type=pa.int32()), pa.array(np.concatenate(each).astype(np.int32))
            )
            owner = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(each)), number)))
            yield batch_of(schema, [key + np.arange(len(piece)), owner, piece, start, length, flat])
            key += len(piece)

    return keyed_texts(docs).mapInArrow(cut, "key long, doc_id long, piece int, start long, length int, ids array<int>")


def plan_sequences(pieces: DataFrame, window: int = WINDOW, pool: int = POOL) -> DataFrame:
    """``key``, ``sequence_id`` and ``offset`` of every piece, given ``key`` and ``length``.

    Pools hold about ``pool`` pieces each, however many there are, and are dealt out by
    the order of the rows, so no value of a column can fill one alone.
    """
    schema = pa.schema([("key", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    pools = -(-pieces.count() // pool) or 1

    def plan(table: pa.Table) -> pa.Table:
        # The order in which rows arrive varies; their keys do not.
        table = table.sort_by("key")
        sequence, offset = pack_lengths(table.column("length").to_numpy(), window)
        first = table.column("pool")[0].as_py() << 32
        return pa.Table.from_arrays([table.column("key").combine_chunks(), pa.array(first + sequence), pa.array(offset)], schema=schema)

    dealt = pieces.select("key", "length", F.pmod("key", F.lit(pools)).alias("pool"))
    return dealt.groupBy("pool").applyInArrow(plan, "key long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, window: int = WINDOW, pool: int = POOL) -> DataFrame:
    """One row per piece: its document, tokens and place in a sequence of at most ``window`` tokens.

    Every document (a null text is empty) ends with ``end_id``; one that fits into a
    window stays whole, a longer one is cut into full windows and a rest.  Columns:
    doc_id, piece (from 0), start, length, ids, sequence_id, offset.  Rows that repeat,
    null ids and documents of any length are packed like all others; further columns
    are ignored, and a table without rows gives none.
    """
    pieces = staged(token_pieces(docs, tokenizer_path, end_id, window), "pieces")
    return pieces.join(plan_sequences(pieces, window, pool), "key").drop("key")
