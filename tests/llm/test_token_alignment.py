"""Corresponding tokens of two tokenizers, against a plain version on whole texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm.paired_tokens import Tokens, paired_tokenizer
from starledger.llm.token_alignment import align_documents, fragment_of
from tests.llm.conftest import words

PATHS = tuple(f"{os.environ['TOKENIZER_DIR']}/{n}" for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = ["a▁b", "<|endoftext|> </s><0x41>", "x  y 　 z", "tab\t two  blanks \n\n line ", " lead and trail  ", "é" * 700, "\x00 \r\n", "日本語 のテキスト и слова"]


def plain(text: str) -> tuple[list, list, list, list]:
    """Ids of both, links as pairs, and groups, from one encoding of the whole text."""
    pair, whole = paired_tokenizer(*PATHS), (" " + text).encode()
    a = pair.first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = pair.second.encode(text) if text else []
    spans = []
    for ids, of in ((a, pair.first_bytes), (b, pair.second_bytes)):
        if b"".join(of[i] for i in ids) != whole:
            return [], [], [], []
        ends = np.cumsum([len(of[i]) for i in ids]).tolist()
        spans.append([(i, s, e) for i, s, e in zip(ids, [0, *ends], ends, strict=False)])
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    groups, at = [], [0, 0]
    for end in sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}):
        inside = [[i for i, s, e in span if start <= s and e <= end] for span, start in zip(spans, at, strict=True)]
        groups.append("|".join(",".join(map(str, ids)) for ids in inside))
        at = [end, end]
    return a, b, links, groups


@pytest.mark.parametrize(("range_bytes", "block"), [(1 << 16, 1 << 20), (90, 50)])
def test_alignment_matches_the_plain_version(spark, range_bytes, block):
    texts = [None, "", *ODD, words(5, 120), words(5, 120), words(6, 300) + "▁", words(7, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("links", F.lit("x"))
    found = {r.doc_id: r for r in align_documents(docs, *PATHS, range_bytes, block).collect()}
    expected = [plain(t or "") for t in texts]
    counts = Counter(link for _, _, links, _ in expected for link in links)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    assert len(found) == len(texts)
    for i, (a, b, links, groups) in enumerate(expected):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (len(a), len(b), len(groups), len(links), ";".join(groups))
        assert r.count_sum == sum(counts[x] for x in links)
        assert r.n_best == sum(counts[x] == most[x[1]] for x in links)


def test_composing_fragments_is_associative():
    pair, text = paired_tokenizer(*PATHS), words(9, 60).encode()
    tokens, _, _, _ = pair.encode([text])
    a_ends, b_ends = np.cumsum(pair.a_sizes[tokens.a]), np.cumsum(pair.b_sizes[tokens.b])
    whole = fragment_of(pair, tokens, a_ends, b_ends)
    draw = np.random.default_rng(2)
    for _ in range(20):
        edges = np.concatenate(([0], np.sort(draw.integers(1, len(text), 12)), [len(text) + 1]))
        a, b = (np.searchsorted(e, edges, side="right") for e in (a_ends, b_ends))
        parts = [
            fragment_of(pair, Tokens(tokens.a[a[i] : a[i + 1]], tokens.b[b[i] : b[i + 1]]), a_ends[a[i] : a[i + 1]], b_ends[b[i] : b[i + 1]])
            for i in range(len(edges) - 1)
        ]
        left = reduce(lambda x, y: x.compose(y, pair), parts)
        right = reduce(lambda x, y: y.compose(x, pair), reversed(parts))
        for one in (left, right):
            assert one.groups.text == whole.groups.text and one.groups.links.tolist() == whole.groups.links.tolist()
            assert one.prefix.a.tolist() == whole.prefix.a.tolist() and not len(one.suffix.a)


def test_no_documents_have_no_alignment(no_docs):
    assert align_documents(no_docs, *PATHS).count() == 0
