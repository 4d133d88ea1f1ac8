"""Packs tokenised documents into fixed windows by non-negative least squares.

Each task packs the documents it reads.  Documents longer than a window fill
whole windows; what is left of them, and shorter ones, are counted by length.
Combinations of up to three lengths that fill a window are enumerated, and a
non-negative least-squares fit finds how often to repeat each so that together
they use up the histogram.  Rounded down, these counts place most pieces uncut;
the residual pieces are packed greedily, cut where a window ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starledger.llm.arrow_tasks import batch_of, keyed_texts, text_chunks
from starledger.llm.word_tokens import word_tokens

WINDOW = 2048
BINS = 256
POOL = 8_192


@lru_cache(maxsize=4)
def combinations(bins: int) -> np.ndarray:
    """All ways to fill ``bins`` with one to three lengths, as rows ending in zeros."""
    rows = [(bins, 0, 0)]
    rows += [(a, bins - a, 0) for a in range((bins + 1) // 2, bins)]
    rows += [(a, b, bins - a - b) for a in range(1, bins) for b in range(1, min(a, bins - a - 1) + 1) if bins - a - b <= b]
    return np.array(rows)


def repeat_counts(histogram: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Non-negative repeat counts of each combination that best add up to ``histogram``.

    ``histogram[n]`` is the number of pieces of length ``n`` in bins; entry 0 is
    ignored.  Accelerated projected gradient on the squared error.
    """
    parts = combinations(len(histogram) - 1)
    want = histogram.astype(float)
    want[0] = 0
    usable = ((want[parts] > 0) | (parts == 0)).all(axis=1)
    parts = parts[usable]
    out = np.zeros(len(usable))
    if not len(parts):
        return out

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(parts.ravel(), weights=np.repeat(x, 3), minlength=len(want))
        total[0] = 0
        return total

    # A bound of the largest eigenvalue: the most combinations that any length is part of, times three.
    step = 1 / (3 * np.bincount(parts[parts > 0], minlength=len(want)).max())
    x = y = np.full(len(parts), want.sum() / (3 * len(parts)))
    momentum = 1.0
    for _ in range(rounds):
        new = np.maximum(y - step * (used(y) - want)[parts].sum(axis=1), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y, x, momentum = new + (momentum - 1) / following * (new - x), new, following
    out[usable] = x
    return out


@dataclass
class Piece:
    """A run of one document's tokens."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


def plan_windows(pieces: list[Piece], window: int = WINDOW, bins: int = BINS) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows of uncut pieces by repeat counts, and the residual pieces."""
    bins = min(bins, window)
    unit = -(-window // bins)
    size = [-(-len(p.ids) // unit) for p in pieces]
    waiting: list[list[Piece]] = [[] for _ in range(bins + 1)]
    for piece, n in zip(pieces, size, strict=True):
        waiting[n].append(piece)
    histogram = np.array([len(w) for w in waiting])
    counts = repeat_counts(histogram)
    windows = []
    # Counts are rounded to the nearest, the surest combinations first, as long as pieces last.
    for i in np.argsort(-counts, kind="stable"):
        times = int(counts[i] + 0.5)
        if not times:
            break
        parts = [int(n) for n in combinations(bins)[i] if n]
        need = {n: parts.count(n) for n in parts}
        for _ in range(min([times, *(len(waiting[n]) // k for n, k in need.items())])):
            windows.append([waiting[n].pop() for n in parts])
    return windows, [p for w in reversed(waiting) for p in w]


def fill_windows(pieces: list[Piece], window: int = WINDOW) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows of ``pieces`` in order, cut where a window ends, and what is left over."""
    windows, current, room = [], [], window
    for piece in pieces:
        while len(piece.ids) >= room:
            current.append(Piece(piece.doc_id, piece.start, piece.ids[:room], piece.doc_tokens))
            piece = Piece(piece.doc_id, piece.start + room, piece.ids[room:], piece.doc_tokens)
            windows.append(current)
            current, room = [], window
        if len(piece.ids):
            current.append(piece)
            room -= len(piece.ids)
    return windows, current


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, window: int = WINDOW, pool: int = POOL) -> DataFrame:
    """One row per piece: its document, tokens, and place in a sequence of at most ``window`` tokens.

    Every document (a null text is empty) ends with ``end_id``.  Sequences are full
    but for the few slots that lengths leave open; the last tokens of a task form
    sequences whose lengths are powers of two, which need no padding.  Columns:
    doc_id, start, ids, doc_tokens, sequence_id, offset.  Repeated rows are packed
    each.  ``window`` must be a power of two.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.list_(pa.int32())), ("doc_tokens", pa.int64())]
        + [("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        next_id = TaskContext.get().partitionId() << 32

        def rows(windows: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            for at in range(0, len(windows), 256):
                some = windows[at : at + 256]
                flat = [p for w in some for p in w]
                sizes = [len(p.ids) for p in flat]
                ids = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(sizes))), type=pa.int32()),
                    pa.array(np.concatenate([p.ids for p in flat]).astype(np.int32)),
                )
                offsets = [o for w in some for o in np.cumsum([0] + [len(p.ids) for p in w[:-1]]).tolist()]
                names = np.repeat(np.arange(next_id, next_id + len(some)), [len(w) for w in some])
                next_id += len(some)
                yield batch_of(schema, [[p.doc_id for p in flat], [p.start for p in flat], ids, [p.doc_tokens for p in flat], names, offsets])

        waiting: list[Piece] = []
        rest: list[Piece] = []
        for batch, texts in text_chunks(batches, limit=4 << 20):
            full = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(texts), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                whole = len(ids) - len(ids) % window
                full += [[Piece(doc_id, i, ids[i : i + window], len(ids))] for i in range(0, whole, window)]
                if whole < len(ids):
                    waiting.append(Piece(doc_id, whole, ids[whole:].copy(), len(ids)))
            yield from rows(full)
            if len(waiting) >= pool:
                planned, left = plan_windows(waiting, window)
                filled, rest = fill_windows(rest + left, window)
                waiting = []
                yield from rows(planned + filled)
        planned, left = plan_windows(waiting, window)
        filled, rest = fill_windows(rest + left, window)
        yield from rows(planned + filled)
        size = window
        while rest:
            size //= 2
            filled, rest = fill_windows(rest, size) if sum(len(p.ids) for p in rest) >= size else ([], rest)
            yield from rows(filled)

    return keyed_texts(docs).mapInArrow(
        pack, "doc_id long, start long, ids array<int>, doc_tokens long, sequence_id long, offset long"
    )


def piece_digests(packed: DataFrame) -> DataFrame:
    """The pieces with length and CRC-32 of their little-endian ids instead of the ids."""
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum(ids.value_lengths().to_numpy())
            sizes = ids.value_lengths().to_numpy()
            sums = [zlib.crc32(flat[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
            columns = {"length": sizes, "ids_crc32": sums} | {n: batch.column(n) for n in ("doc_id", "start", "doc_tokens", "sequence_id", "offset")}
            yield batch_of(schema, [c if isinstance(c := columns[f.name], pa.Array) else np.asarray(c) for f in schema])

    return packed.mapInArrow(
        digest, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
