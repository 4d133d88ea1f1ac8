"""Main text of web pages by a linear-chain conditional random field.

A page is a chain of text blocks, each either main text or not.  A block's
features are the elements around it and the shape of its text; how often the two
labels follow each other is learnt as well.  The likeliest labelling of the whole
chain decides which blocks stay.  The field is trained on labelled pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrow_tasks import batch_of, text_chunks
from starledger.llm.labelled_pages import labelled_pages
from starledger.llm.page_blocks import Block, leaf_blocks

_CORE = ("article", "main")


@lru_cache(maxsize=100_000)
def _element_features(elements: tuple[str, ...], core: bool) -> tuple[str, ...]:
    """Each open tag and name part once, the innermost tag, and whether the page's article encloses it."""
    parts = {("tag " if i == 0 else "name ") + part for e in elements for i, part in enumerate(e.split(" "))}
    parts -= {"tag html", "tag body", "tag div", "tag b", "tag i", "tag span"}
    inner = next((e.split(" ")[0] for e in reversed(elements) if e.split(" ")[0] not in ("b", "i", "a", "span", "em", "strong")), "")
    within = any(e.split(" ")[0] in _CORE for e in elements)
    return (*sorted(parts), f"inner {inner}", *([f"article {within}"] if core else []))


def block_features(blocks: list[Block]) -> list[tuple[str, ...]]:
    """Features of each block of one page."""
    core = any(e.split(" ")[0] in _CORE for b in blocks for e in b.elements)
    out = []
    for b in blocks:
        n = len(b.text)
        links = "most" if 2 * b.link_chars > n else "some" if b.link_chars else "none"
        size = "short" if n < 25 else "medium" if n < 120 else "long"
        sign = next((s for s in ("©", "cookie", "Cookie") if s in b.text[:200]), "")
        out.append((*_element_features(b.elements, core), f"links {links}", f"size {size}", f"sign {sign}", "any"))
    return out


class PageField:
    """Weights of a two-label chain: per feature, and per pair of neighbouring labels."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights = weights  # for the label "main" against "other"
        self.steps = steps

    def labels(self, blocks: list[Block]) -> list[bool]:
        """Whether each block is main text, by the likeliest chain (Viterbi)."""
        (oo, om), (mo, mm) = self.steps.tolist()
        weight = self.weights.get
        other, main, back = 0.0, 0.0, []
        for i, features in enumerate(block_features(blocks)):
            own = sum(weight(f, 0.0) for f in features)
            if i:
                from_main = mo + main > oo + other, mm + main > om + other
                other, main = max(oo + other, mo + main), max(om + other, mm + main)
                back.append(from_main)
            main += own
        label, out = main > other, []
        for from_main in reversed(back):
            out.append(label)
            label = from_main[label]
        return [*([label] if blocks else []), *reversed(out)]


def fit_field(pages: list[tuple[list[Block], list[bool]]], rounds: int = 200, penalty: float = 2e-3) -> PageField:
    """Fit the field to labelled pages by gradient steps on the chains' log-likelihood."""
    pages = [p for p in pages if p[0]]
    rows = [block_features(blocks) for blocks, _ in pages]
    column = {f: i for i, f in enumerate(sorted({f for page in rows for b in page for f in b}))}
    length = max(map(len, rows))
    size = np.array([len(r) for r in rows])
    live = np.arange(length) < size[:, None]
    features = np.array([column[f] for page in rows for b in page for f in b])
    block = np.repeat(np.flatnonzero(live), [len(b) for page in rows for b in page])
    gold = np.zeros(live.shape, dtype=int)
    gold[live] = [int(x) for _, labels in pages for x in labels]
    pairs = live[:, 1:]
    weights, steps = np.zeros(len(column)), np.zeros((2, 2))
    speed = [np.zeros(len(column)), np.zeros((2, 2))]
    scale = [np.zeros(len(column)), np.zeros((2, 2))]
    gold_steps = np.zeros((2, 2))
    np.add.at(gold_steps, (gold[:, :-1][pairs], gold[:, 1:][pairs]), 1)
    for turn in range(1, rounds + 1):
        own = np.zeros((*live.shape, 2))
        own[..., 1] = np.bincount(block, weights=weights[features], minlength=live.size).reshape(live.shape)
        forward, backward = np.zeros_like(own), np.zeros_like(own)
        forward[:, 0] = own[:, 0]
        for t in range(1, length):
            new = own[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1)
            forward[:, t] = np.where(live[:, t, None], new, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            new = np.logaddexp.reduce(steps + (own[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(live[:, t + 1, None], new, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        chance = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])
        missing = np.where(live, gold - chance, 0).ravel()
        joint = np.exp(
            forward[:, :-1, :, None] + steps + (own[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]
        )
        slopes = [
            np.bincount(features, weights=missing[block], minlength=len(column)) / len(pages) - penalty * weights,
            (gold_steps - joint[pairs].sum(axis=0)) / len(pages) - penalty * steps,
        ]
        for i, (value, slope) in enumerate(zip((weights, steps), slopes, strict=True)):  # Adam
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            scale[i] = 0.99 * scale[i] + 0.01 * slope**2
            value += 0.1 * (speed[i] / (1 - 0.9**turn)) / (np.sqrt(scale[i] / (1 - 0.99**turn)) + 1e-8)
    return PageField({f: float(weights[i]) for f, i in column.items()}, steps)


def main_text(field: PageField, page: str) -> str:
    """The main text of ``page``, one line per block; empty if it has none."""
    blocks = leaf_blocks(page)
    return "\n".join(b.text for b, keep in zip(blocks, field.labels(blocks), strict=True) if keep)


def extract_pages(pages: DataFrame, field: PageField | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; null html is an empty page.

    Without a ``field``, one is fitted to the built-in labelled pages.
    """
    field = field or fit_field(labelled_pages())
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sources in text_chunks(batches, text="html"):
            texts = [main_text(field, s.decode()) for s in sources]
            yield batch_of(schema, [batch.column("page_id"), batch.column("url").cast(pa.string()), texts, list(map(len, texts))])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )
