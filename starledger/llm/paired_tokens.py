"""Texts encoded by two tokenizers at once, and how their tokens overlap.

The first is a byte-level BPE (``tokenizers`` file), the second a BPE on characters
with byte fallback (``sentencepiece`` model) that puts a blank in front of a text.
Neither joins anything across the end of a word, so texts are cut there and each
distinct run is encoded once.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np

from starledger.llm.token_cache import TokenCache, ragged
from starledger.llm.word_arrays import Words, words_of

# In the cache, ids of the second tokenizer stand above those of the first.
_SECOND, _UNREADABLE = 1 << 24, 1 << 30


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies print each byte as a character; those without one follow from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Where no token can span: before a blank or line feed behind a visible character, and
    before a full stop or comma between a letter and one of these.

    Beyond ASCII only characters of two bytes from U+00C0 on count as visible for sure.
    """
    before, second = data[1:-1], data[:-2]
    visible = ((before > 32) & (before < 127)) | ((before >= 128) & (second >= 0xC3) & (second < 0xE0))
    white = (data == 32) | (data == 10)
    folded = before | 32
    stop = ((data[2:] == 46) | (data[2:] == 44)) & (folded > 96) & (folded < 123)
    stop &= np.append(white[3:], False)
    return np.flatnonzero((white[2:] & visible) | stop) + 2


@dataclass
class Tokens:
    """Ids by the first and the second tokenizer over the same bytes."""

    a: np.ndarray
    b: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate((self.a, other.a)), np.concatenate((self.b, other.b)))


@dataclass
class Overlaps:
    """All groups of some bytes whose tokens begin and end together, in order."""

    links: np.ndarray  # per pair of overlapping tokens: a * (size of b's vocabulary) + b
    link_ends: np.ndarray  # the byte where each pair ceases to overlap
    group_ends: np.ndarray  # the bytes where tokens of both end
    a_in_group: np.ndarray
    b_in_group: np.ndarray


class PairedTokenizer:
    """Both tokenizers, with the byte length of each of their tokens."""

    def __init__(self, first_path: str, second_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(first_path)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=second_path)
        byte = byte_of_character()
        names = sorted(self.first.get_vocab(with_added_tokens=False).items(), key=lambda x: x[1])
        self.first_bytes = {i: bytes(byte[c] for c in name) for name, i in names}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        if any(re.search("[^▁]▁|[A-Za-z][.,]|\n", p) for p in pieces):
            raise ValueError(f"{second_path} has pieces that span words")
        self.a_sizes = np.zeros(max(self.first_bytes) + 1, dtype=np.int64)
        self.a_sizes[list(self.first_bytes)] = [len(t) for t in self.first_bytes.values()]
        self.b_sizes = np.array([len(t) for t in self.second_bytes])
        self.b_starts, self.b_pool = np.cumsum(self.b_sizes) - self.b_sizes, np.frombuffer(b"".join(self.second_bytes), dtype=np.uint8)
        self.cache = TokenCache(self.encode_runs)

    def encode_runs(self, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each run by both, the second's raised by ``_SECOND``, and how many it has.

        A run that the second doesn't restore is marked by its ids.
        """
        texts = [r.decode() for r in runs]
        first = [e.ids for e in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        # Behind a line feed a run is read as inside a text; that feed and the blank put before it are two tokens.
        second = self.second.encode(["\n" + t for t in texts], num_threads=1)
        (a, a_sizes), (b, b_sizes) = ((np.fromiter(chain.from_iterable(x), dtype=np.uint32), np.array([len(i) for i in x])) for x in (first, second))
        b_starts = np.cumsum(b_sizes) - b_sizes
        b = np.delete(b, np.concatenate((b_starts, b_starts + 1)))
        b_sizes = b_sizes - 2
        sizes = a_sizes + b_sizes
        starts = np.cumsum(sizes) - sizes
        ids = np.empty(int(sizes.sum()), dtype=np.uint32)
        ids[ragged(starts, a_sizes)], ids[ragged(starts + a_sizes, b_sizes)] = a, b + np.uint32(_SECOND)

        lengths = np.array([len(r) for r in runs])
        total = np.concatenate(([0], np.cumsum(self.b_sizes[b])))[np.concatenate(([0], np.cumsum(b_sizes)))]
        wrong = np.diff(total) != lengths
        restored = self.b_pool[ragged(self.b_starts[b], self.b_sizes[b])]
        if not wrong.any():
            unequal = np.flatnonzero(restored != np.frombuffer(b"".join(runs), dtype=np.uint8))
            wrong[np.searchsorted(total, unequal, side="right") - 1] = True
        else:
            whole = restored.tobytes()
            wrong = np.array([whole[x:y] != r for x, y, r in zip(total.tolist(), total[1:].tolist(), runs, strict=False)])
        ids[np.repeat(wrong, sizes)] = _UNREADABLE
        return ids, sizes

    def runs(self, texts: list[bytes]) -> Words:
        """The texts, each with a blank put in front, cut wherever it is safe."""
        words = words_of([b" " + t for t in texts])
        edges, ends = words.text_starts[:-1], words.text_starts[1:] - 1
        inside = np.ones(words.text_starts[-1], dtype=bool)
        inside[ends] = False
        cuts = safe_cuts(words.data[: len(inside)])
        starts = np.sort(np.concatenate((edges, cuts[inside[cuts]])))
        first = np.searchsorted(starts, words.text_starts)
        stops = np.append(starts[1:], 0)
        stops[first[1:] - 1] = ends
        return replace(words, starts=starts, ends=stops, first=first)

    def encode(self, texts: list[bytes]) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all texts end to end; per text the numbers of both, and whether it can be read.

        Texts that are empty or that either tokenizer doesn't restore have no tokens.
        """
        runs = self.runs(texts)
        ids, sizes = self.cache.ids(runs.data, runs.starts, runs.ends, runs.hashes())
        total = np.concatenate(([0], np.cumsum(runs.sums(sizes))))
        owner = np.repeat(np.arange(len(texts)), np.diff(total))
        readable = np.array([len(t) > 0 for t in texts])
        readable[owner[ids == _UNREADABLE]] = False
        kept = readable[owner]
        ids, owner = ids[kept].astype(np.int64), owner[kept]
        second = ids >= _SECOND
        a, b = ids[~second], ids[second] - _SECOND
        return Tokens(a, b), np.bincount(owner[~second], minlength=len(texts)), np.bincount(owner[second], minlength=len(texts)), readable

    def overlaps(self, tokens: Tokens) -> Overlaps:
        """How tokens overlap that begin and end at the same bytes.

        Between two neighbouring token ends lies exactly one pair of overlapping tokens.
        """
        a_ends, b_ends = np.cumsum(self.a_sizes[tokens.a]), np.cumsum(self.b_sizes[tokens.b])
        size = int(a_ends[-1]) if len(a_ends) else 0
        in_a, in_b = np.zeros(size + 1, dtype=bool), np.zeros(size + 1, dtype=bool)
        in_a[a_ends], in_b[b_ends] = True, True
        ends = np.flatnonzero(in_a | in_b)
        from_a, from_b = in_a[ends], in_b[ends]
        a_at, b_at = np.cumsum(from_a), np.cumsum(from_b)
        both = np.flatnonzero(from_a & from_b)
        return Overlaps(
            tokens.a[a_at - from_a] * len(self.b_sizes) + tokens.b[b_at - from_b],
            ends,
            ends[both],
            np.diff(a_at[both], prepend=0),
            np.diff(b_at[both], prepend=0),
        )

    def written(self, tokens: Tokens, overlaps: Overlaps) -> tuple[np.ndarray, np.ndarray]:
        """The groups as text, ``a1,a2|b1;`` each, and how many characters each group takes."""
        a_total, b_total = np.cumsum(overlaps.a_in_group), np.cumsum(overlaps.b_in_group)
        ids = np.zeros(len(tokens.a) + len(tokens.b), dtype=np.int64)
        mark = np.full(len(ids), ord(","), dtype=np.uint8)
        # Tokens of a group stand together: first those of a, then those of b.
        ids[np.arange(len(tokens.a)) + np.repeat(b_total - overlaps.b_in_group, overlaps.a_in_group)] = tokens.a
        ids[np.arange(len(tokens.b)) + np.repeat(a_total, overlaps.b_in_group)] = tokens.b
        mark[a_total + b_total - overlaps.b_in_group - 1] = ord("|")
        mark[a_total + b_total - 1] = ord(";")
        most = len(str(max(len(self.a_sizes), len(self.b_sizes))))
        powers = 10 ** np.arange(most)[::-1]
        digits = np.empty((len(ids), most + 1), dtype=np.uint8)
        digits[:, :most] = ids[:, None] // powers % 10 + 48
        digits[:, most] = mark
        used = np.ones(digits.shape, dtype=bool)
        used[:, : most - 1] = ids[:, None] >= powers[:-1]
        sizes = np.concatenate(([0], np.cumsum(used.sum(axis=1))))
        return digits[used], np.diff(sizes[a_total + b_total], prepend=0)


class Grown:
    """An array that rows are appended to; it moves only when its room doubles."""

    def __init__(self, width: tuple[int, ...] = ()):
        self.room = np.zeros((1024, *width), dtype=np.int64)
        self.size = 0

    @property
    def rows(self) -> np.ndarray:
        return self.room[: self.size]

    def append(self, new: np.ndarray) -> None:
        end = self.size + len(new)
        if end > len(self.room):
            room = np.zeros((max(end, 2 * len(self.room)), *self.room.shape[1:]), dtype=np.int64)
            room[: self.size] = self.rows
            self.room = room
        self.room[self.size : end] = new
        self.size = end


class RunTable:
    """What each distinct run of text adds to the document that holds it.

    Tokens of both tokenizers end with a run, so its groups and links are complete.
    ``totals`` has a row per run: tokens of both, groups, links, best links and their
    counts (see :meth:`score`), and 1 if it can't be read.
    """

    def __init__(self, tokenizer: PairedTokenizer, limit: int = 1_000_000):
        self.tokenizer = tokenizer
        self.cache = TokenCache(self._learn, limit)
        self.counts = (np.array([np.iinfo(np.int64).max]), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=bool))
        self._clear()

    def _clear(self) -> None:
        self._totals, self._links = Grown((7,)), Grown()
        self.texts: list[bytes] = []

    @property
    def totals(self) -> np.ndarray:
        return self._totals.rows

    @property
    def links(self) -> np.ndarray:
        """The links of all runs, in the order of the runs."""
        return self._links.rows

    def _learn(self, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.cache.keys) and len(self.texts):
            self._clear()
        ids, sizes = self.tokenizer.encode_runs(runs)
        run, ids = np.repeat(np.arange(len(runs)), sizes), ids.astype(np.int64)
        read, second = ids < _UNREADABLE, ids >= _SECOND
        tokens = Tokens(ids[~second], ids[second & read] - _SECOND)
        new = np.zeros((len(runs), 7), dtype=np.int64)
        new[:, 0] = np.bincount(run[~second], minlength=len(runs))
        new[:, 1] = np.bincount(run[second & read], minlength=len(runs))
        new[run[~read], 6] = 1
        found = self.tokenizer.overlaps(tokens)
        ends = np.concatenate(([0], np.cumsum(self.tokenizer.a_sizes[tokens.a])))[np.cumsum(new[:, 0])]
        groups, links = (np.searchsorted(e, ends, side="right") for e in (found.group_ends, found.link_ends))
        new[:, 2], new[:, 3] = np.diff(groups, prepend=0), np.diff(links, prepend=0)
        letters, letter_sizes = self.tokenizer.written(tokens, found)
        stops, text = np.concatenate(([0], np.cumsum(letter_sizes)))[groups].tolist(), letters.tobytes()
        self.texts += [text[a:b] for a, b in zip([0, *stops], stops, strict=False)]
        new[:, 4:6] = self._scores(found.links, new[:, 3])
        self._links.append(found.links)
        self._totals.append(new)
        return np.arange(len(self.texts) - len(runs), len(self.texts)), np.ones(len(runs), dtype=np.int64)

    def _scores(self, links: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per run the number of links that are the best of their second token, and the sum of all counts."""
        pairs, n, best = self.counts
        at = np.searchsorted(pairs, links)
        known = pairs[at] == links
        values = np.stack((best[at] & known, np.where(known, n[at], 0)), axis=1)
        total = np.concatenate((np.zeros((1, 2), dtype=np.int64), np.cumsum(values, axis=0, dtype=np.int64)))
        return np.diff(total[np.cumsum(sizes)], axis=0, prepend=0)

    def score(self, pairs: np.ndarray, n: np.ndarray, best: np.ndarray) -> None:
        """Use these counts (sorted by pair, the last one above all links) from now on."""
        self.counts = (pairs, n, best)
        self.totals[:, 4:6] = self._scores(self.links, self.totals[:, 3])

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The runs of all texts end to end, where each text's begin (and the end), and totals per text.

        Texts that are empty or can't be read have no runs.
        """
        cut = self.tokenizer.runs(texts)
        run = self.cache.ids(cut.data, cut.starts, cut.ends, cut.hashes())[0].astype(np.int64)
        bad = cut.sums(self.totals[run, 6]) > 0
        bad |= np.array([not t for t in texts], dtype=bool)
        size = np.where(bad, 0, np.diff(cut.first))
        run = run[~np.repeat(bad, np.diff(cut.first))]
        first = np.concatenate(([0], np.cumsum(size)))
        total = np.concatenate((np.zeros((1, 6), dtype=np.int64), np.cumsum(self.totals[run, :6], axis=0)))
        return run, first, np.diff(total[first], axis=0)


_OPEN: dict[tuple[str, str], PairedTokenizer] = {}


def paired_tokenizer(first_path: str, second_path: str) -> PairedTokenizer:
    """Both tokenizers, opened once per Python worker."""
    key = (first_path, second_path)
    if key not in _OPEN:
        _OPEN[key] = PairedTokenizer(*key)
    return _OPEN[key]


_TABLES: dict[tuple[str, str], RunTable] = {}


def run_table(first_path: str, second_path: str) -> RunTable:
    """The runs that this Python worker has met so far."""
    key = (first_path, second_path)
    if key not in _TABLES:
        _TABLES[key] = RunTable(paired_tokenizer(*key))
    return _TABLES[key]
