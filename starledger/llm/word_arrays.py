"""Words, word hashes and n-gram hashes of many texts at once, as numpy arrays."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

# ASCII white space; every other byte belongs to a word.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LONG_WORD = 64
_M1, _M2, _M3 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = x + _M3
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts laid end to end, each text ended by a line feed."""

    data: np.ndarray  # bytes, padded by 8
    text_starts: np.ndarray  # per text, and the end of the last
    starts: np.ndarray  # per word
    ends: np.ndarray
    first: np.ndarray  # per text, its first word; and the number of words

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, the same wherever the word stands."""
        starts, lengths = self.starts, self.ends - self.starts
        loads = np.ndarray((len(self.data) - 7,), dtype="<u8", buffer=self.data, strides=(1,))

        def part(at: np.ndarray, left: np.ndarray) -> np.ndarray:
            drop = (8 - np.minimum(left, 8)).astype(np.uint64) * np.uint64(8)
            return (loads[at] << drop) >> drop

        out = mix(part(starts, lengths) ^ (lengths.astype(np.uint64) << np.uint64(56)))
        longer, done = np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD)), 8
        while len(longer):
            out[longer] = mix(out[longer] ^ part(starts[longer] + done, lengths[longer] - done))
            done += 8
            longer = longer[lengths[longer] > done]
        for i in np.flatnonzero(lengths > _LONG_WORD):
            digest = hashlib.blake2b(self.data[self.starts[i] : self.ends[i]].tobytes(), digest_size=8)
            out[i] = int.from_bytes(digest.digest(), "little")
        return out

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text; 0 for texts without words."""
        total = np.concatenate(([0], np.cumsum(per_word, dtype=np.int64 if per_word.dtype.kind in "biu" else float)))
        return total[self.first[1:]] - total[self.first[:-1]]

    def byte_sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a small value per byte over each text."""
        total = np.concatenate(([0], np.cumsum(per_byte, dtype=np.int64)))
        return total[self.text_starts[1:]] - total[self.text_starts[:-1]]


def words_of(texts: list[bytes]) -> Words:
    """Split UTF-8 texts into runs of bytes other than ASCII white space."""
    sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    data = np.frombuffer(b"\n".join(texts) + b"\n" + bytes(8), dtype=np.uint8)
    text_starts = np.concatenate(([0], np.cumsum(sizes)))
    inside = np.zeros(text_starts[-1] + 1, dtype=np.int8)
    inside[1:] = ~_SPACE[data[: text_starts[-1]]]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def ngrams(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the word each starts at."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    out = hashes[:count].copy()
    for k in range(1, n):
        out = mix(out) ^ hashes[k : k + count]
    text = words.text_of_word
    at = np.flatnonzero(text[:count] == text[n - 1 :])
    return mix(out[at]), at


def repeated_window_words(words: Words, hashes: np.ndarray, n: int = 5) -> np.ndarray:
    """Per text, the words lying in an ``n``-word window that the text holds twice or more."""
    grams, at = ngrams(words, hashes, n)
    covered = np.zeros(len(hashes) + 1, dtype=np.int32)
    if len(grams):
        keys = mix(grams ^ mix(words.text_of_word[at].astype(np.uint64)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        np.add.at(covered, at[twice], 1)
        np.add.at(covered, at[twice] + n, -1)
    return words.sums(np.cumsum(covered)[:-1] > 0)
