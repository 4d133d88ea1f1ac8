"""Byte-level BPE with a queue of merge ranks, for pre-tokens of any length.

The bytes of many pre-tokens lie in one linked list.  For each merge rank a bucket
holds the positions of the pairs that it would join.  A bitmap in two levels marks
the buckets in use, so finding the next rank means finding the first set bit.
Taking a bucket joins all its pairs at once; pairs that changed meanwhile are
skipped as stale, and new pairs go to their buckets.  The work grows with the
number of merges, not with the square of a pre-token's length.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starledger.llm.arrow_tasks import batch_of, keyed_texts, text_chunks
from starledger.llm.token_cache import TokenCache, ragged
from starledger.llm.word_arrays import Words, words_of

#: How texts are cut into pre-tokens before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Text read before new pieces are encoded together: a run of the queue costs about the same for few and many.
GROUP_BYTES = 16 << 20
_DEAD = 1 << 30
_LEAF = 256


class RankQueue:
    """Bucketed positions by merge rank; the lowest rank in use is found by its bits."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self.leaves: dict[int, int] = defaultdict(int)
        self.summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)], strict=True):
            self.buckets[rank].append(positions[start:end])
            self.leaves[rank // _LEAF] |= 1 << rank % _LEAF
            self.summary |= 1 << rank // _LEAF

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank in use and the positions in its bucket, sorted."""
        leaf = (self.summary & -self.summary).bit_length() - 1
        bits = self.leaves[leaf]
        rank = leaf * _LEAF + (bits & -bits).bit_length() - 1
        self.leaves[leaf] = bits & (bits - 1)
        if not self.leaves[leaf]:
            self.summary &= self.summary - 1
        return rank, np.sort(np.concatenate(self.buckets.pop(rank)))


class ByteBpe:
    """Encodes and decodes by a rank file: base64 of a token's bytes and its rank, line by line."""

    def __init__(self, rank_file: str, pattern: str = PATTERN):
        with open(rank_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        self.pattern = regex.compile(pattern)
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        joins = {
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(joins), dtype=np.int64)
        self.joined = np.array([joins[p] for p in self.pairs.tolist()], dtype=np.int64)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.cache = TokenCache(self._encode_pieces)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that joins each pair, or ``_DEAD`` if none does."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.joined[at], _DEAD)

    def merge(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens end to end, and how many each has."""
        sizes = np.fromiter(map(len, pretokens), dtype=np.int64, count=len(pretokens))
        n = int(sizes.sum())
        if not n:
            return np.zeros(0, dtype=np.int64), sizes
        token = self.byte_ids[np.frombuffer(b"".join(pretokens), dtype=np.uint8)]
        # Position n ends the list; pairs across the end of a pre-token never join.
        following, before = np.arange(1, n + 2), np.arange(-1, n)
        last = np.zeros(n, dtype=bool)
        last[np.cumsum(sizes)[sizes > 0] - 1] = True
        rank = np.full(n + 1, _DEAD)
        inner = np.flatnonzero(~last)
        rank[inner] = self._pair_ranks(token[inner], token[inner + 1])
        alive = np.ones(n, dtype=bool)
        queue = RankQueue()
        live = np.flatnonzero(rank < _DEAD)
        queue.push(rank[live], live)
        while queue.summary:
            lowest, at = queue.pop()
            at = at[(rank[at] == lowest) & (np.diff(at, prepend=-1) > 0)]  # stale and repeated entries are skipped
            if not len(at):
                continue
            if len(at) > 1:
                # In a run of overlapping pairs (aaaa) every other one joins.
                free = np.concatenate(([True], at[1:] != following[at[:-1]]))
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(free, place, 0))) % 2 == 0]
            gone = following[at]
            after = following[gone]
            token[at] = lowest
            alive[gone] = False
            following[at] = after
            inside = after <= n
            before[after[inside]] = at[inside]
            last[at] = last[gone]
            rank[gone] = _DEAD
            left = before[at]
            changed = np.concatenate((at, left[left >= 0]))
            changed = changed[~last[changed]]
            rank[at] = _DEAD
            new = self._pair_ranks(token[changed], token[following[changed]])
            rank[changed] = new
            live = new < _DEAD
            queue.push(new[live], changed[live])
        count = np.concatenate(([0], np.cumsum(alive)))
        ends = np.cumsum(sizes)
        return token[alive], count[ends] - count[ends - sizes]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode runs of text that begin and end between pre-tokens."""
        place: dict[str, int] = {}
        cut = [[place.setdefault(t, len(place)) for t in self.pattern.findall(p.decode())] for p in pieces]
        ids, sizes = self.merge([t.encode() for t in place])
        parts = np.array([t for c in cut for t in c], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        total = np.concatenate(([0], np.cumsum(sizes[parts])))
        ends = np.cumsum([len(c) for c in cut])
        return ids[ragged(starts[parts], sizes[parts])], np.diff(total[np.concatenate(([0], ends))])

    def pieces(self, texts: list[bytes]) -> Words:
        """Runs of text that no pre-token reaches across, in order.

        Texts are cut before the last blank in front of each word.  Longer white
        space forms a piece of its own, unless white space beyond ASCII may continue
        it; such a text is one piece.
        """
        words = words_of(texts)
        text, all_texts = words.text_of_word, np.arange(len(texts))
        ends = words.text_starts[1:] - 1
        starts = words.starts - (words.starts > words.text_starts[text])
        # The gaps: from the text's start or a word's end to the next piece or the text's end.
        opens = np.insert(words.ends, words.first[:-1], words.text_starts[:-1])
        stops = np.insert(starts, words.first[1:], ends)
        gap_text = np.insert(text, words.first[:-1], all_texts)
        gap = np.flatnonzero(stops > opens)
        whole = [i for i in np.unique(gap_text[gap]).tolist() if _WIDE_SPACE.search(texts[i].decode())]
        word, gap = ~np.isin(text, whole), gap[~np.isin(gap_text[gap], whole)]
        first = np.concatenate((starts[word], opens[gap], words.text_starts[whole]))
        last = np.concatenate((words.ends[word], stops[gap], ends[whole]))
        order = np.argsort(first, kind="stable")
        return replace(
            words, starts=first[order], ends=last[order], first=np.searchsorted(first[order], words.text_starts)
        )

    def learn(self, groups: list[list[bytes]]) -> None:
        """Encode all pieces of the texts that are new, in one run of the queue."""
        new: dict[int, bytes] = {}
        for texts in groups:
            pieces = self.pieces(texts)
            new |= self.cache.unknown(pieces.data, pieces.starts, pieces.ends, pieces.hashes())
        self.cache.learn(new)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text; each distinct piece is encoded once."""
        pieces = self.pieces(texts)
        ids, sizes = self.cache.ids(pieces.data, pieces.starts, pieces.ends, pieces.hashes())
        return np.split(ids, np.cumsum(pieces.sums(sizes))[:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return self.token_bytes[ragged(self.token_starts[ids], self.token_sizes[ids])].tobytes()


_OPEN: dict[str, ByteBpe] = {}


def byte_bpe(rank_file: str) -> ByteBpe:
    """The vocabulary of ``rank_file``, read once per Python worker."""
    if rank_file not in _OPEN:
        _OPEN[rank_file] = ByteBpe(rank_file)
    return _OPEN[rank_file]


def _grouped(chunks: Iterator[tuple[pa.RecordBatch, list[bytes]]], limit: int = GROUP_BYTES) -> Iterator[list]:
    group, size = [], 0
    for batch, texts in chunks:
        group.append((batch, texts))
        size += sum(map(len, texts))
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every document; a null text is empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_file)
        for group in _grouped(text_chunks(batches)):
            bpe.learn([texts for _, texts in group])
            for batch, texts in group:
                ids = bpe.encode(texts)
                ends = pa.array(np.concatenate(([0], np.cumsum([len(i) for i in ids]))), type=pa.int32())
                flat = pa.array(np.concatenate(ids).astype(np.int32))
                yield batch_of(schema, [batch.column("doc_id"), pa.ListArray.from_arrays(ends, flat)])

    return keyed_texts(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_digests(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``ids`` and return doc_id, n_tokens and the SHA-256 of the ids and of the decoded bytes.

    Ids are hashed as little-endian unsigned 32-bit integers; null ids count as none.
    """
    names = ("ids_sha256", "decoded_sha256")
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())] + [(n, pa.string()) for n in names])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_file)
        for batch in batches:
            lists = batch.column("ids")
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ids = np.split(lists.flatten().to_numpy(), np.cumsum(sizes)[:-1])
            hashes = [[hashlib.sha256(x).hexdigest() for x in (i.astype("<u4").tobytes(), bpe.decode(i))] for i in ids]
            yield batch_of(schema, [batch.column("doc_id"), sizes, [h[0] for h in hashes], [h[1] for h in hashes]])

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
