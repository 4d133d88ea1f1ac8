"""Token ids of whole texts from a word-level BPE tokenizer file."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable

import numpy as np

from starledger.llm.token_cache import TokenCache
from starledger.llm.word_arrays import words_of

# Byte-level tokenizers write bytes without a printable character as characters from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _PRINTED]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class WordTokens:
    """Encodes texts with a ``tokenizers`` file whose tokens never span white space.

    Such a tokenizer drops white space, so a text's ids are those of its words in
    order, and each distinct word needs encoding only once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.cache = TokenCache(self._encode_many)

    def _encode_many(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [self._word(w.decode("utf-8", "replace")) for w in words]
        return np.array([i for ids in found for i in ids], dtype=np.uint32), np.array([len(i) for i in found])

    def _word(self, word: str) -> list[int]:
        """Letters alone go straight to the BPE model; all else takes the tokenizer's full way."""
        if len(word) > 1 and word[-1] in ".," and word[-2].isascii() and word[-2].isalnum():
            return self._word(word[:-1]) + self._word(word[-1])
        if word.isalpha():
            if word.isascii():
                return [t.id for t in self.model.tokenize(word.lower())]
            lower = word.lower()
            if "Σ" not in word and lower.isalpha() and unicodedata.is_normalized("NFC", word):
                return [t.id for t in self.model.tokenize(lower.encode().decode("latin-1").translate(_BYTE_CHARS))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, texts: list[bytes]) -> Iterable[np.ndarray]:
        """The ids of each UTF-8 text."""
        words = words_of(texts)
        ids, sizes = self.cache.ids(words.data, words.starts, words.ends, words.hashes())
        return np.split(ids, np.cumsum(words.sums(sizes))[:-1])


_OPEN: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """The tokenizer of ``path``, opened once per Python worker."""
    if path not in _OPEN:
        _OPEN[path] = WordTokens(path)
    return _OPEN[path]
