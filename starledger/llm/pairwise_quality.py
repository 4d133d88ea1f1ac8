"""Quality scores learnt from preference pairs by a Bradley-Terry model.

A labelled good document should beat a labelled bad one.  The model gives each
document a strength, a weighted sum of text features, and the chance that one
beats another is the logistic function of the difference of their strengths.
Fitting needs only feature differences of such pairs.  A quantile of the
strengths then separates good from bad: the share of bad documents among the
labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrow_tasks import batch_of, keyed_texts, text_chunks
from starledger.llm.word_arrays import repeated_window_words, words_of

SAMPLE_ROWS = 20_000
PAIRS = 60_000

_KINDS = np.zeros(256, dtype=np.uint8)
for _name, _bytes in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?", b"!", b"#*$%&|<>@^~=+_\\/[]{}"), 1
):
    _KINDS[list(_bytes)] = _name
FEATURES = 14


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of shape and repetition features per text; all zero without words."""
    words = words_of(texts)
    hashes = words.hashes()
    n_words = np.diff(words.first)
    kinds = _KINDS[words.data[: words.text_starts[-1]]]
    lower, upper, digits, stops, bangs, symbols = (words.byte_sums(kinds == k) for k in range(1, 7))
    lines = words.byte_sums(words.data[: words.text_starts[-1]] == 10)
    text = words.text_of_word
    same_as_last = np.zeros(len(hashes), dtype=bool)
    same_as_last[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((hashes, text))
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    lengths = words.ends - words.starts
    last = kinds[words.ends - 1] if len(lengths) else kinds[:0]
    n = np.maximum(n_words, 1)
    letters = np.maximum(lower + upper, 1)
    size = np.maximum(words.sums(lengths), 1)
    columns = (
        np.log1p(n_words),
        np.log1p(words.sums(lengths) / n),
        upper / letters,
        digits / size,
        stops / n,
        np.sqrt(bangs / n),
        np.sqrt(symbols / n),
        words.sums(last == 6) / n,
        words.sums((lengths == 1) & (last == 6)) / n,
        words.sums(same_as_last) / n,
        words.sums(new) / n,
        repeated_window_words(words, hashes) / n,
        np.log1p(n_words / np.maximum(lines, 1)),
        words.sums(lengths > 30) / n,
    )
    return np.where(n_words[:, None] > 0, np.column_stack(columns), 0.0)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the strength at which a document counts as good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1; 0.5 at the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.strengths(features) - self.threshold, -500, 500)))


def fit_preferences(features: np.ndarray, labels: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3) -> QualityModel:
    """Fit the strengths to pairs of one good (label 1) and one bad (label 0) row.

    Every row takes part in about equally many pairs.  With only one label
    present there is no preference: all weights are 0, and every score lies on
    the side of that label (0.5 without any label).
    """
    width = features.shape[1]
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        side = 0.0 if len(good) or not len(labels) else 1.0
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), side)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = (features - mean) / scale
    draw = np.random.default_rng(7)
    pairs = max(pairs, len(good), len(bad))
    better = np.resize(draw.permutation(good), pairs)
    worse = np.resize(draw.permutation(bad), pairs)
    differences = x[draw.permutation(better)] - x[worse]
    weights = np.zeros(width)
    for _ in range(50):  # Newton's method
        chance = 1 / (1 + np.exp(-np.clip(differences @ weights, -500, 500)))
        slope = differences.T @ (chance - 1) / pairs + penalty * weights
        curve = (differences * (chance * (1 - chance))[:, None]).T @ differences / pairs + penalty * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    ranked = np.sort(x @ weights)
    cut = min(max(len(bad), 1), len(ranked) - 1)
    return QualityModel(mean, scale, weights, float((ranked[cut - 1] + ranked[cut]) / 2))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality), at most ``sample_rows`` of them.

    The sample is the same for the same labels: the smallest hashes of doc_id.
    Labels that are null or that lack a document are left out.
    """
    chosen = (
        labels.filter(F.col("quality").isin(0, 1))
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )
    schema = pa.schema([("quality", pa.int32()), ("features", pa.list_(pa.float64()))])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            yield batch_of(schema, [batch.column("quality").cast(pa.int32()), list(text_features(texts))])

    rows = (
        keyed_texts(docs)
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(features, "quality int, features array<double>")
        .toArrow()
    )
    x = np.array(rows["features"].to_pylist(), dtype=float).reshape(-1, FEATURES)
    y = np.array(rows["quality"].to_pylist(), dtype=int)
    order = np.lexsort((*x.T, y))  # rows arrive in any order
    return fit_preferences(x[order], y[order])


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, good from 0.5) of every document.

    A null text counts as empty; repeated rows are scored each.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            yield batch_of(schema, [batch.column("doc_id"), model.scores(text_features(texts))])

    return keyed_texts(docs).mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least 0.5."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            keep = model.scores(text_features(texts)) >= 0.5
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(good, docs.schema)
