"""Removes passages of 100 bytes or more that occur earlier in the corpus.

Documents are dealt into shards.  Each shard sorts the suffixes of its repeated
text (Larsson-Sadakane refinement), finds common prefixes of neighbours (Kasai) and
so marks every 100-byte string that starts earlier within the shard.  Only strings
that other shards hold too go on, once per shard; they are merged by binary search
among all that may equal them.

Which strings may repeat is known beforehand.  Every 100-byte string has an anchor,
the smallest hash among its 24-byte parts; equal strings have equal anchors.  Text
whose anchors occur once needs no sorting and never leaves its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrow_tasks import batch_of, free_name, text_chunks
from starledger.llm.staging import staged
from starledger.llm.token_cache import ragged
from starledger.llm.word_arrays import mix

LENGTH = 100
_PART = 24
SHARD_BYTES = 4 << 20
_ODD = np.random.default_rng(3).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _loads(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The 8-byte integer at every byte of ``data``, which is followed by 8 spare bytes."""
    return np.ndarray((len(data) - 8,), dtype=kind, buffer=data, strides=(1,))


def _padded(texts: list[bytes], spare: int = 8) -> np.ndarray:
    return np.frombuffer(b"".join([*texts, bytes(spare)]), dtype=np.uint8)


@dataclass
class Runs:
    """Runs of neighbouring string starts with the same anchor, over several texts."""

    text: np.ndarray
    start: np.ndarray  # first start, within its text
    count: np.ndarray
    anchor: np.ndarray
    again: np.ndarray  # whether the anchor recurs within the run, as in periodic text


def anchor_runs(texts: list[bytes]) -> Runs:
    """The anchors of all 100-byte strings in ``texts``."""
    size = np.array([len(t) for t in texts], dtype=np.int64)
    data = _padded(texts, LENGTH + 16)
    loads, total = _loads(data), int(size.sum())
    low = np.zeros(total + LENGTH - _PART + 1, dtype=np.uint64)
    n = min(len(low), len(loads) - _PART + 8)
    for i in range(_PART // 8):
        low[:n] += loads[8 * i : 8 * i + n] * _ODD[i]
    low ^= low >> np.uint64(32)
    low *= _ODD[4]
    part = low
    width, parts = 1, LENGTH - _PART + 1
    while 2 * width <= parts:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: total], low[parts - width :][: total])
    text = np.repeat(np.arange(len(texts)), np.maximum(size - LENGTH + 1, 0))
    begins = np.cumsum(size) - size
    at = ragged(begins, np.maximum(size - LENGTH + 1, 0))
    anchors = low[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    # A run ends where its anchor begins, unless the anchor comes again soon.
    passed = (part[at] == anchors) & ~np.append(new[1:], True)[: len(at)]
    again = np.diff(np.append(0, np.cumsum(passed))[np.append(first, len(at))]) > 0
    return Runs(text[first], (at - begins[text])[first], np.diff(first, append=len(at)), anchors[first], again)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``data[:-8]`` in sorted order.

    Suffixes are sorted by their first 8 bytes; groups that tie are refined by the
    rank of what follows, twice as far each time, until none is left.
    """
    n = len(data) - 8
    keys = _loads(data, ">u8").astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    rank = np.zeros(n, dtype=np.int64)
    slots, new, depth = np.arange(n), np.append(True, keys[1:] != keys[:-1])[:n], 8
    while True:
        first = np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))
        rank[order[slots]] = slots[first] + 1
        tied = ~(new & np.append(new[1:], True)[: len(new)])
        slots = slots[tied]
        if not len(slots) or depth >= n:
            return order
        suffixes = order[slots]
        after = suffixes + depth
        keys = (rank[suffixes] << 32) | np.where(after < n, rank[np.minimum(after, n - 1)], 0)
        sort = np.argsort(keys, kind="stable")
        order[slots], keys = suffixes[sort], keys[sort]
        new = np.append(True, keys[1:] != keys[:-1])
        depth *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in sorted order, the length of its common prefix with the one before.

    Going from one text position to the next, a common prefix loses at most its first
    byte.  It is therefore compared only where the bytes in front differ, and all
    other lengths follow.
    """
    n = len(order)
    if not n:
        return np.zeros(0, dtype=np.int64)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    compare = (before > 0) & (at > 0)
    compare[compare] = data[at[compare] - 1] != data[before[compare] - 1]
    compare |= (before == 0) | ((at == 0) & (before >= 0))
    left = np.flatnonzero(compare)
    right, length, loads = before[left], np.zeros(len(left), dtype=np.int64), _loads(data)
    active = np.arange(len(left))
    while len(active):
        a, b = left[active] + length[active], right[active] + length[active]
        room = n - np.maximum(a, b)
        differ = loads[np.minimum(a, n - 1)] ^ loads[np.minimum(b, n - 1)]
        lowest = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(float)).astype(np.int64) // 8)
        same = np.minimum(same, np.maximum(room, 0))
        length[active] += same
        active = active[same == 8]
    reach = np.zeros(n, dtype=np.int64)
    reach[left] = left + length
    return np.maximum(np.maximum.accumulate(reach) - at, 0)[order]


def repeated_starts(segments: list[bytes], places: list[np.ndarray]) -> np.ndarray:
    """Which 100-byte strings of the segments start earlier among them.

    ``places[i]`` orders the string starts of ``segments[i]``; equal places are one
    and the same.  The result covers all starts, segment by segment.
    """
    data = _padded(segments)
    order = suffix_array(data)
    size = np.array([len(s) for s in segments])
    place = np.full(len(order), np.iinfo(np.int64).max)
    starts = ragged(np.cumsum(size) - size, size - LENGTH + 1)
    place[starts] = np.concatenate(places)
    groups = np.flatnonzero(np.append(True, common_prefixes(data, order)[1:] < LENGTH))
    earliest = np.empty(len(order), dtype=np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(place[order], groups), np.diff(groups, append=len(order)))
    return earliest[starts] < place[starts]


def _spans(text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, begin and end of the bytes covered by strings at ``start``, which is sorted within each text."""
    if not len(text):
        return text, start, start
    new = np.append(True, (text[1:] != text[:-1]) | (start[1:] > start[:-1] + LENGTH))
    first = np.flatnonzero(new)
    return text[first], start[first], start[np.append(first[1:], len(start)) - 1] + LENGTH


_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]
    + [("anchor", pa.int64()), ("bytes", pa.binary())]
)


def search_shard(doc_ids: np.ndarray, keys: np.ndarray, texts: list[bytes], shared: np.ndarray, copied: dict[str, np.ndarray]) -> pa.Table:
    """Spans of a shard that start earlier in it, and the other strings whose anchors are ``shared``.

    Texts with a key in ``copied`` equal one in a document with a smaller id, maybe in
    another shard; ``copied`` has those keys and ids.

    Rows of the first kind have no ``bytes``; in the others ``start`` is where the
    bytes begin.
    """
    order = np.lexsort((keys, doc_ids))
    doc_ids, keys, texts = doc_ids[order], keys[order], [texts[i] for i in order]
    # A copy of an earlier text goes whole, so it needs no further look.
    known = set(zip(copied["key"].tolist(), copied["doc_id"].tolist(), strict=True))
    copies = [i for i, k in enumerate(zip(keys.tolist(), doc_ids.tolist(), strict=True)) if k in known and len(texts[i]) >= LENGTH]
    own = np.ones(len(texts), dtype=bool)
    own[copies] = False
    own = np.flatnonzero(own)
    parts, size, held = [], 0, []
    for i in own.tolist():
        held.append(i)
        size += len(texts[i])
        if size >= 1 << 20 or i == own[-1]:
            runs = anchor_runs([texts[j] for j in held])
            parts.append(Runs(np.array(held)[runs.text], runs.start, runs.count, runs.anchor, runs.again))
            size, held = 0, []
    text, start, count, anchor, again = (
        np.concatenate([getattr(p, n) for p in parts]) if parts else np.zeros(0, dtype=kind)
        for n, kind in (("text", int), ("start", int), ("count", int), ("anchor", np.uint64), ("again", bool))
    )
    removed = [np.array(copies, dtype=int), np.zeros(len(copies), dtype=int), np.array([len(texts[i]) for i in copies], dtype=int)]
    distinct, which, times = np.unique(anchor, return_inverse=True, return_counts=True)
    twice = np.flatnonzero((times[which] > 1) | again)
    gone = np.zeros(int(count.sum()), dtype=bool)
    offset = np.cumsum(count) - count
    if len(twice):
        # Neighbouring runs form one segment.
        ends = start[twice] + count[twice]
        new = np.append(True, (text[twice][1:] != text[twice][:-1]) | (start[twice][1:] != ends[:-1]))
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(twice)) - 1
        segments = [
            texts[t][a : b + LENGTH - 1] for t, a, b in zip(text[twice[head]].tolist(), start[twice[head]].tolist(), ends[tail].tolist(), strict=True)
        ]
        document = np.unique(doc_ids, return_inverse=True)[1]
        places = [
            (document[t] << 32) + np.arange(a, b)
            for t, a, b in zip(text[twice[head]].tolist(), start[twice[head]].tolist(), ends[tail].tolist(), strict=True)
        ]
        gone[ragged(offset[twice], count[twice])] = repeated_starts(segments, places)
        at = np.flatnonzero(gone)
        run = np.searchsorted(offset, at, side="right") - 1
        removed = [np.concatenate(p) for p in zip(removed, _spans(text[run], start[run] + at - offset[run]), strict=True)]
    # What other shards may hold goes on, without what started earlier here.
    onward = np.flatnonzero(np.isin(anchor, shared))
    at = ragged(offset[onward], count[onward])
    at = at[~gone[at]]
    run = np.searchsorted(offset, at, side="right") - 1
    new = np.append(True, (at[1:] != at[:-1] + 1) | (run[1:] != run[:-1]))[: len(at)]
    head = np.flatnonzero(new)
    length = np.diff(head, append=len(at))
    run, begin = run[head], start[run[head]] + at[head] - offset[run[head]]
    some = [texts[t][b : b + n + LENGTH - 1] for t, b, n in zip(text[run].tolist(), begin.tolist(), length.tolist(), strict=True)]
    document = np.concatenate((removed[0], text[run])).astype(int)
    return pa.table(
        [
            doc_ids[document], keys[document], np.concatenate((removed[1], begin)), np.concatenate((removed[2], begin + length)),
            np.concatenate((np.zeros(len(removed[0]), dtype=np.int64), anchor[run].view(np.int64))),
            pa.array([None] * len(removed[0]) + some, pa.binary()),
        ],
        schema=_FOUND,
    )


def merge_shards(doc_ids: np.ndarray, starts: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Of runs of 100-byte strings from different shards, those that start earlier in another run.

    ``strings[i]`` begins at ``starts[i]`` of its document.  Returns the run and the
    start, within its document, of each such string.
    """
    size = np.array([len(s) for s in strings])
    data = _padded(strings)
    at, run = ragged(np.cumsum(size) - size, size - LENGTH + 1), np.repeat(np.arange(len(size)), size - LENGTH + 1)
    loads, prints = _loads(data), np.zeros(len(at), dtype=np.uint64)
    for i in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        prints = mix(prints ^ loads[at + i])
    start = at - (np.cumsum(size) - size)[run] + starts[run]
    order = np.lexsort((start, doc_ids[run], prints))
    first = order[np.append(True, prints[order][1:] != prints[order][:-1])]
    earliest = first[np.searchsorted(prints[first], prints)]  # binary search among the distinct strings
    later = (doc_ids[run] > doc_ids[run[earliest]]) | ((doc_ids[run] == doc_ids[run[earliest]]) & (start > start[earliest]))
    return run[later], start[later]


def _identified(docs: DataFrame, *others: Column) -> DataFrame:
    """Id (null as the smallest), a key for rows that share an id, and the text (null as empty)."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.xxhash64(text).alias("key"), text.alias("text"), *others)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (doc_id, key, start, end) of bytes in 100-byte strings that start earlier; they may overlap."""
    described = staged(docs.select("doc_id", "key", F.octet_length("text").alias("size")), "sizes")
    total = described.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-total // SHARD_BYTES))
    shard = F.pmod(F.xxhash64("doc_id", "key"), F.lit(shards)).cast("int").alias("shard")
    dealt = docs.select("*", shard)
    firsts = described.groupBy("key", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = described.join(firsts, ["key", "size"]).filter("doc_id > first").select("key", "doc_id", shard)
    pair = pa.schema([("anchor", pa.int64()), ("shard", pa.int32())])

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            runs = anchor_runs(texts)
            shard = batch.column("shard").to_numpy()[runs.text]
            order = np.lexsort((shard, runs.anchor))
            anchor, shard = runs.anchor[order], shard[order]
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (shard[1:] != shard[:-1]))[: len(anchor)]
            yield batch_of(pair, [anchor[new].view(np.int64), shard[new]])

    def in_several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("anchor").to_numpy(), b.column("shard").to_numpy()) for b in batches]
        if parts:
            anchor, shard = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.lexsort((shard, anchor))
            anchor, shard = anchor[order], shard[order]
            first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
            count = np.diff(first, append=len(anchor))
            use = np.repeat(shard[first] != shard[first + count - 1], count)
            use[1:] &= (anchor[1:] != anchor[:-1]) | (shard[1:] != shard[:-1])
            yield batch_of(pair, [anchor[use], shard[use]])

    # As many partitions as shards: each then holds about as many anchors as a shard.
    parts = max(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    kind = "anchor long, shard int"
    shared = dealt.select("shard", "text").mapInArrow(anchors, kind).repartition(parts, "anchor").mapInArrow(in_several, kind)

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        texts = [t.as_buffer().to_pybytes() for t in own["text"].cast(pa.large_string()).cast(pa.large_binary())]
        anchor, is_copy = others["anchor"].to_numpy(), others["copy"].is_valid().to_numpy()
        copied = {"key": anchor[is_copy], "doc_id": others["copy"].drop_null().to_numpy()}
        return search_shard(
            own["doc_id"].to_numpy(), own["key"].to_numpy(), texts, anchor[~is_copy].view(np.uint64), copied
        )

    # One side of the shard's search: anchors that other shards have, and keys and ids of copies.
    known = shared.withColumn("copy", F.lit(None).cast("long")).union(copies.select("key", "shard", "doc_id"))

    found = staged(
        dealt.groupBy("shard").cogroup(known.groupBy("shard"))
        .applyInArrow(search, "doc_id long, key long, start long, end long, anchor long, bytes binary"),
        "spans",
    )
    span = pa.schema([(n, pa.int64()) for n in ("doc_id", "key", "start", "end")])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if runs:
            ids, keys, starts = (runs[n].to_numpy() for n in ("doc_id", "key", "start"))
            run, start = merge_shards(ids, starts, runs["bytes"].to_pylist())
            run, start, end = _spans(run, start)
            yield batch_of(span, [ids[run], keys[run], start, end])

    # All runs that may hold equal strings meet in one partition, each shard sending a string once.
    runs = found.filter("bytes is not null").select("doc_id", "key", "start", "bytes", "anchor").repartition(parts, "anchor").drop("anchor")
    spans = found.filter("bytes is null").select("doc_id", "key", "start", "end")
    return spans.union(runs.mapInArrow(merge, "doc_id long, key long, start long, end long"))


def _with_spans(docs: DataFrame) -> DataFrame:
    """Id, text and repeated spans of every document, and its other columns as ``rest``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    whole = _identified(docs, F.struct(*others, F.lit(0).alias(free_name(docs, "_"))).alias("rest"))
    spans = repeated_spans(whole.drop("rest")).groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return whole.join(spans, ["doc_id", "key"], "left").drop("key")


def without_spans(text: bytes, spans: pa.Scalar) -> tuple[bytes, int, int]:
    """``text`` without ``spans`` (start and end, in any order), the bytes cut and the number of cuts."""
    if not spans.is_valid:
        return text, 0, 0
    begins, ends = (spans.values.field(n).to_numpy() for n in ("start", "end"))
    order = np.argsort(begins)
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, begins[1:] > reach[:-1]))
    cuts = list(zip(begins[new].tolist(), reach[np.append(new[1:], len(reach)) - 1].tolist(), strict=True))
    kept = [text[a:b] for a, b in zip([0] + [b for _, b in cuts], [a for a, _ in cuts] + [len(text)], strict=True)]
    return b"".join(kept), sum(b - a for a, b in cuts), len(cuts)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the bytes that stay (``kept``), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    A byte goes if a 100-byte string covers it that also starts earlier: in a
    document with a smaller id, or earlier in the same one.  Overlaps count, and
    strings are judged on the input.  Rows that repeat an id are one place, so they
    never remove each other; a null id comes first, and a null text is empty.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary())] + [(n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            kept = [without_spans(t, s) for t, s in zip(texts, batch.column("spans"), strict=True)]
            columns = [k[0] for k in kept], [len(t) for t in texts], [k[1] for k in kept], [k[2] for k in kept]
            yield batch_of(schema, [batch.column("doc_id"), *columns])

    return (
        _with_spans(docs.select("doc_id", "text")).select("doc_id", "text", "spans")
        .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
        .withColumn("doc_id", _given_id())
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, all other columns as they were.

    The rule is that of :func:`cut_repeats`; a character cut in part goes whole, and
    null texts become empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            kept = [without_spans(t, s)[0].decode(errors="ignore") for t, s in zip(texts, batch.column("spans"), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.string()), batch.column("rest")], names=["doc_id", "text", "rest"]
            )

    rows = _with_spans(docs).select("doc_id", "text", "spans", "rest")
    out = rows.mapInArrow(cut, rows.drop("spans").schema)
    columns = {"doc_id": _given_id().cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text": F.col("text")}
    return out.select(*[columns.get(c, F.col(f"rest.`{c}`")) for c in docs.columns])


def _given_id() -> Column:
    return F.when(F.col("doc_id") != -(2**63), F.col("doc_id"))
