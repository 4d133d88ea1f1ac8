"""Quality rules: plain counts per document, then a likelihood ratio of its n-grams.

Two multinomial distributions over hashed words and word pairs are counted: one
over documents known to be good (the target), one over the whole corpus (raw).
A document's mean log ratio of the two tells whether it reads like the target.
The same fixed threshold decides every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrow_tasks import batch_of, keyed_texts, text_chunks
from starledger.llm.word_arrays import Words, ngrams, repeated_window_words, words_of

BUCKETS = 1 << 16
LEAST_RATIO = -0.15
PRIOR_PER_BUCKET = 0.05
BLOCK_IDS = 1 << 20
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_BREAKS = b" \t\n\r\x0b\x0c"


def hashed_ngrams(words: Words, hashes: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and the text it belongs to."""
    pairs, at = ngrams(words, hashes, 2)
    text = words.text_of_word
    keys = np.concatenate((hashes, pairs)) % np.uint64(buckets)
    return keys.astype(np.int64), np.concatenate((text, text[at]))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each hashed n-gram occurs over all ``docs``.

    Every task sends one sparse vector, Spark adds them up, and at most
    ``buckets`` sums reach the driver.
    """
    schema = pa.schema([("bucket", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for _, texts in text_chunks(batches):
            words = words_of(texts)
            total += np.bincount(hashed_ngrams(words, words.hashes(), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield batch_of(schema, [used, total[used]])

    rows = (
        keyed_texts(docs).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    out = np.zeros(buckets, dtype=np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def trusted_documents(docs: DataFrame, labels: DataFrame, block_ids: int = BLOCK_IDS) -> list[DataFrame]:
    """All ``docs`` that ``labels`` (doc_id, quality) marks as good, in parts by the hash of doc_id.

    A part has about ``block_ids`` labels, few enough to broadcast whatever the size
    of the corpus, so the texts stay where they are.  Each part reads ``docs`` once.
    """
    good = labels.filter("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"))
    parts = max(1, math.ceil(good.count() / block_ids))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    return [keyed_texts(docs).join(F.broadcast(good.filter(part == i)), "doc_id", "left_semi") for i in range(parts)]


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability per bucket, smoothed towards their mixture.

    The target gets added counts in proportion to the raw shares, so a bucket
    that neither side saw often tells little.  Without a target all ratios are 0
    and nothing is rejected.
    """
    if not target.sum() or not raw.sum():
        return np.zeros(len(raw))
    share = (raw + 1) / (raw.sum() + len(raw))
    added = PRIOR_PER_BUCKET * len(raw)
    return np.log((target + added * share) / (target.sum() + added) / share)


def rule_columns(texts: list[bytes], ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> list[np.ndarray]:
    """The columns after doc_id of :func:`apply_rules`, for some texts."""
    words = words_of(texts)
    hashes = words.hashes()
    data = words.data[: words.text_starts[-1]]
    n_words = np.diff(words.first)
    breaks = np.isin(data, np.frombuffer(_BREAKS, dtype=np.uint8))
    chars = words.byte_sums(((data & 0xC0) != 0x80) & ~breaks)
    symbols = words.byte_sums(_SYMBOLS[data])
    copies = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        lines = [line for line in text.split(b"\n") if line.strip(_BREAKS)]
        copies[i] = len(lines) - len(set(lines))
    repeated = repeated_window_words(words, hashes)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    keys, text = hashed_ngrams(words, hashes, len(ratios))
    grams = np.maximum(np.bincount(text, minlength=len(texts)), 1)
    mean = np.bincount(text, weights=ratios[keys], minlength=len(texts)) / grams
    # Rounded, so that the order of summation never decides a document.
    mean = np.round(mean, 9)
    return [n_words, chars, symbols, copies, repeated, failed, ~failed & (mean >= least_ratio), mean]


def apply_rules(docs: DataFrame, target: DataFrame | list[DataFrame], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Counts and verdict per document.

    ``target`` holds the trusted documents (a ``text`` column), whole or in parts that
    are counted one after the other.  A null text has no words and fails the base
    rules, as do texts of under 10 words and texts in which over a fifth of the words
    lie in repeated five-word windows.
    ``log_ratio`` is the mean log ratio per n-gram, 0 without words.
    """
    parts = [target] if isinstance(target, DataFrame) else target
    trusted = np.sum([bucket_counts(part) for part in parts], axis=0)
    ratios = log_ratios(trusted, bucket_counts(docs))
    schema = pa.schema(
        [(n, pa.int64()) for n in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("log_ratio", pa.float64())]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            yield batch_of(schema, [batch.column("doc_id"), *rule_columns(texts, ratios, least_ratio)])

    return keyed_texts(docs).mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, log_ratio double",
    )
