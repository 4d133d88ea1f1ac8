"""A cache from word hashes to token ids, so that each worker encodes a word once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

EncodeMany = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class TokenCache:
    """Token ids of words, kept in flat arrays and found by the words' 64-bit hashes."""

    def __init__(self, encode_many: EncodeMany, limit: int = 3_000_000):
        """``encode_many`` gives the ids of some words end to end, and how many each has."""
        self.encode_many = encode_many
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int32)
        self.pool = np.zeros(0, dtype=np.uint32)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands or would stand, and whether it is known."""
        place = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == hashes[inside]
        return place, known

    def unknown(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> dict[int, bytes]:
        """The distinct words ``data[start:end]`` not in the cache yet, by hash."""
        distinct, first = np.unique(hashes, return_index=True)
        new = np.flatnonzero(~self._place(distinct)[1])
        whole, at = data.tobytes(), first[new]
        return {
            h: whole[a:b] for h, a, b in zip(distinct[new].tolist(), starts[at].tolist(), ends[at].tolist(), strict=True)
        }

    def learn(self, words: dict[int, bytes]) -> None:
        """Encode new words, given by hash; best many at a time."""
        if len(self.keys) > self.limit:
            self._clear()
        if not words:
            return
        hashes = np.fromiter(words, dtype=np.uint64, count=len(words))
        ids, sizes = self.encode_many(list(words.values()))
        at = len(self.pool) + np.cumsum(sizes) - sizes
        self.pool = np.concatenate((self.pool, ids.astype(np.uint32)))
        order = np.argsort(hashes)
        place = self._place(hashes[order])[0]
        self.keys = np.insert(self.keys, place, hashes[order])
        self.at = np.insert(self.at, place, at[order])
        self.size = np.insert(self.size, place, sizes[order])

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words ``data[start:end]`` end to end, and the number of each word."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        place, known = self._place(distinct)
        if not known.all():
            at = first[~known]
            self.learn(self.unknown(data, starts[at], ends[at], hashes[at]))
            place, known = self._place(distinct)
            if not known.all():  # the cache was full and began anew
                self.learn(self.unknown(data, starts, ends, hashes))
                place, known = self._place(distinct)
        size = self.size[place][inverse].astype(np.int64)
        return self.pool[ragged(self.at[place][inverse], size)], size


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of runs of ``sizes`` elements from ``starts``, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))
