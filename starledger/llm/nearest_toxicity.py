"""Toxicity scores by vote of the most similar labelled examples.

Texts are compared by the cosine of their TF-IDF vectors.  The terms are words
and word beginnings that labelled toxic texts use far more often than others;
beginnings catch inflected forms never seen before.  The examples lie in an
inverted index cut into blocks.  For each block the index knows the largest
weight of every term, so a search skips blocks that cannot hold a neighbour and
still finds exactly the nearest ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrow_tasks import batch_of, keyed_texts, text_chunks

SAMPLE_ROWS = 20_000
NEIGHBOURS = 15
BLOCK = 64
LEAST_EVIDENCE = 30.0
MOST_TERMS = 4_000
STEMS = range(4, 9)

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def folded_words(text: bytes) -> list[bytes]:
    """Words with ASCII letters in lower case, cut at ASCII punctuation."""
    return text.translate(_FOLD).split()


def terms_of_word(word: bytes) -> list[bytes]:
    """The word (marked by a blank behind it) and its beginnings of 4 to 8 bytes."""
    return [word + b" ", *(word[:n] for n in STEMS if n <= len(word))]


class ToxicityIndex:
    """Labelled examples as TF-IDF vectors in a block-max inverted index."""

    def __init__(self, idf: dict[bytes, float], examples: list[tuple[int, int, dict[bytes, int]]]):
        """``examples``: doc_id, label and term counts of each labelled text."""
        self.column = {term: i for i, term in enumerate(sorted(idf))}
        self.idf = np.array([idf[t] for t in sorted(idf)], dtype=float)
        self.starts = {t[:4] for t in idf}
        plain = [label for _, label, counts in examples if not counts]
        #: What a text without any term scores: the share of toxic among such examples.
        self.base = (sum(plain) + 0.05) / (len(plain) + 1)
        rows = [(self.vector(counts), doc_id, label) for doc_id, label, counts in examples if counts]
        # Examples that share their heaviest term stand together, which keeps block bounds tight.
        rows.sort(key=lambda r: (int(r[0][0][np.argmax(r[0][1])]), r[1], r[2]))
        self.doc_ids = np.array([r[1] for r in rows], dtype=np.int64)
        self.labels = np.array([r[2] for r in rows], dtype=float)
        n, width = len(rows), len(self.column)
        posting = [(t, i, w) for i, r in enumerate(rows) for t, w in zip(*r[0], strict=True)]
        term = np.array([p[0] for p in posting], dtype=np.int64)
        order = np.argsort(term, kind="stable")
        self.row = np.array([p[1] for p in posting], dtype=np.int64)[order]
        self.weight = np.array([p[2] for p in posting], dtype=float)[order]
        self.first = np.searchsorted(term[order], np.arange(width + 1))
        self.block_max = np.zeros((width, -(-n // BLOCK)))
        np.maximum.at(self.block_max, (term[order], self.row // BLOCK), self.weight)
        self.known: dict[tuple, tuple[float, list[int]]] = {}

    def counts(self, text: bytes) -> dict[bytes, int]:
        """How often ``text`` has each term of the index."""
        starts, column = self.starts, self.column
        hits = [w for w in folded_words(text) if w[:4] in starts or (len(w) < 4 and w + b" " in column)]
        return Counter(t for w in hits for t in terms_of_word(w) if t in column)

    def vector(self, counts: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        terms = sorted((self.column[t], n) for t, n in counts.items())
        at = np.array([t for t, _ in terms], dtype=np.int64)
        weight = (1 + np.log([n for _, n in terms])) * self.idf[at]
        return at, weight / np.sqrt((weight**2).sum())

    def nearest(self, counts: dict[bytes, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` most similar examples, ties to the earlier row."""
        terms, weights = self.vector(counts)
        bounds = weights @ self.block_max[terms]
        blocks = np.argsort(-bounds, kind="stable")
        found_rows, found = np.zeros(0, dtype=np.int64), np.zeros(0)
        for group in np.array_split(blocks, range(4, len(blocks), 4)):
            least = found[k - 1] if len(found) >= k else 1e-12
            group = group[bounds[group] >= least - 1e-9]
            if not len(group):
                break
            scores = np.zeros((len(group), BLOCK))
            place = np.full(self.block_max.shape[1], -1)
            place[group] = np.arange(len(group))
            for t, w in zip(terms, weights, strict=True):
                rows = self.row[self.first[t] : self.first[t + 1]]
                at = place[rows // BLOCK]
                use = at >= 0
                scores[at[use], rows[use] % BLOCK] += w * self.weight[self.first[t] : self.first[t + 1]][use]
            hit = scores > 0
            found_rows = np.concatenate((found_rows, (group[:, None] * BLOCK + np.arange(BLOCK))[hit]))
            found = np.round(np.concatenate((found, scores[hit])), 9)
            order = np.lexsort((found_rows, -found))[:k]
            found_rows, found = found_rows[order], found[order]
        return found_rows, found

    def score(self, text: bytes) -> tuple[float, list[int]]:
        """Chance of being toxic, and the doc_ids of the nearest examples."""
        counts = self.counts(text)
        if not counts or not len(self.labels):
            return self.base, []
        key = tuple(sorted(counts.items()))
        if key not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            rows, cosine = self.nearest(counts)
            votes = 1 / (1.1 - cosine)
            share = (votes @ self.labels[rows] + self.base) / (votes.sum() + 1)
            self.known[key] = float(share), self.doc_ids[rows[:3]].tolist()
        return self.known[key]


def _evidence(toxic: int, other: int, all_toxic: int, all_other: int) -> float:
    """Log-likelihood ratio that a term's toxic share differs from the overall share."""
    share = all_toxic / (all_toxic + all_other)
    own = toxic / (toxic + other)
    return 2 * (toxic * math.log(own / share) + (other * math.log((1 - own) / (1 - share)) if other else 0.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityIndex:
    """Index at most ``sample_rows`` labelled documents, chosen by the hash of their id.

    ``labels`` has doc_id and toxic (0 or 1; other values are left out).  Equal
    texts count once when terms are chosen.
    """
    chosen = (
        labels.filter(F.col("toxic").isin(0, 1))
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(sample_rows)
    )
    examples = keyed_texts(docs).join(F.broadcast(chosen), "doc_id")
    schema = pa.schema([("term", pa.binary()), ("toxic", pa.int64()), ("other", pa.int64())])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(texts, batch.column("toxic").to_pylist(), strict=True):
                counts[toxic].update({t for w in set(folded_words(text)) for t in terms_of_word(w)} | {b""})
            terms = list(counts[1])  # only terms of toxic texts can be chosen
            others = [counts[0][t] for t in terms]
            yield batch_of(schema, [terms, [counts[1][t] for t in terms], others])
            rest = [t for t in counts[0] if t not in counts[1]]
            yield batch_of(schema, [rest, [0] * len(rest), [counts[0][t] for t in rest]])

    kind = "term binary, toxic long, other long"
    once = examples.dropDuplicates(["text", "toxic"])
    sums = once.mapInArrow(tally, kind).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # Fewer than five toxic texts never make strong evidence, and a term of mostly clean texts isn't a sign.
    sums = sums.filter("term = X'' or (toxic >= 5 and toxic >= other)")
    table = {bytes(r["term"]): (r["toxic"], r["other"]) for r in sums.orderBy(F.desc("toxic"), "term").limit(20 * MOST_TERMS).collect()}
    toxic, other = table.pop(b"", (0, 0))
    strength = {t: _evidence(a, b, toxic, other) for t, (a, b) in table.items()} if toxic and other else {}
    best = sorted((t for t, s in strength.items() if s >= LEAST_EVIDENCE), key=lambda t: (-strength[t], t))[:MOST_TERMS]
    idf = {t: math.log((toxic + other + 1) / (sum(table[t]) + 1)) + 1 for t in best}
    finder = ToxicityIndex(idf, [])
    row = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32()), ("terms", pa.list_(pa.binary())), ("counts", pa.list_(pa.int32()))])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            found = [finder.counts(t) for t in texts]
            yield batch_of(row, [batch.column("doc_id"), batch.column("toxic"), [list(c) for c in found], [list(c.values()) for c in found]])

    got = examples.mapInArrow(vectors, "doc_id long, toxic int, terms array<binary>, counts array<int>").toArrow().to_pylist()
    return ToxicityIndex(idf, [(r["doc_id"], r["toxic"], dict(zip(r["terms"], r["counts"], strict=True))) for r in got])


def toxicity_scores(docs: DataFrame, index: ToxicityIndex) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (nearest examples) per document.

    A null text counts as empty.  Texts without any term get the share of toxic
    texts among such examples.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            found = [index.score(t) for t in texts]
            yield batch_of(schema, [batch.column("doc_id"), [f[0] for f in found], [f[1] for f in found]])

    return keyed_texts(docs).mapInArrow(score, "doc_id long, score double, evidence array<long>")
