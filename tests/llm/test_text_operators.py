"""Operators on single documents, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from starledger.llm import likelihood_rules, nearest_toxicity, pairwise_quality, rank_queue_bpe, window_packing
from starledger.llm.labelled_pages import labelled_pages
from starledger.llm.page_crf import extract_pages, fit_field, main_text
from tests.llm.conftest import words

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"


def texts_of(docs) -> list[str]:
    return [r.text or "" for r in docs.select("text").collect()]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents; every third is shouted junk and insults."""
    rows = [(i, words(i, 60) if i % 3 else (words(i, 60).upper().replace(" ", "!! ") + " nastyword")) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 == 0)) for i in range(120)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_quality_on_held_out_documents(labelled, odd_docs, no_docs):
    docs, labels = labelled
    model = pairwise_quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in pairwise_quality.quality_scores(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(120, 150))
    assert pairwise_quality.quality_scores(odd_docs, model).count() == odd_docs.count()
    assert pairwise_quality.keep_good(docs, model).count() == 100
    assert pairwise_quality.keep_good(odd_docs, model).columns == odd_docs.columns
    empty = pairwise_quality.fit_quality(no_docs, labels)
    assert {r.score for r in pairwise_quality.quality_scores(odd_docs, empty).collect()} == {0.5}


def test_toxicity_on_held_out_documents(labelled, odd_docs, no_docs):
    docs, labels = labelled
    index = nearest_toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in nearest_toxicity.toxicity_scores(docs, index).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(120, 150))
    assert nearest_toxicity.toxicity_scores(odd_docs, index).count() == odd_docs.count()
    assert nearest_toxicity.toxicity_scores(odd_docs, nearest_toxicity.fit_toxicity(no_docs, labels)).count() == odd_docs.count()


def test_nearest_examples_match_brute_force():
    draw = np.random.default_rng(1)
    terms = [b"term%02d" % i for i in range(12)]
    examples = [(i, i % 2, {terms[t]: int(draw.integers(1, 4)) for t in draw.choice(12, 3, replace=False)}) for i in range(700)]
    index = nearest_toxicity.ToxicityIndex({t: 1 + i / 9 for i, t in enumerate(terms)}, examples)
    dense = np.zeros((700, 12))
    for term in range(12):
        part = slice(index.first[term], index.first[term + 1])
        dense[index.row[part], term] = index.weight[part]
    for _, _, counts in examples[:40]:
        at, weight = index.vector(counts)
        cosine = np.round(dense[:, at] @ weight, 9)
        best = np.lexsort((np.arange(700), -cosine))[:15]
        assert np.allclose(index.nearest(counts)[1], cosine[best])


def test_rule_counts_match_plain_counts(odd_docs, no_docs):
    rows = likelihood_rules.apply_rules(odd_docs, odd_docs).collect()
    expected = Counter()
    for text in texts_of(odd_docs):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(found) < 10 or 100 * repeated > 20 * len(found)
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        expected[len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), repeated, failed] += 1
    assert Counter((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows) == expected
    assert not any(r.kept and r.base_failed for r in rows)
    assert likelihood_rules.apply_rules(no_docs, no_docs).count() == 0


def test_byte_bpe_equals_tiktoken(spark, odd_docs):
    bpe = rank_queue_bpe.ByteBpe(RANKS)
    plain = tiktoken.Encoding("plain", pat_str=rank_queue_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    odd = ["aaaa" * 99, "a  b\n\n c\t", "\xa0  b", "a\xa0  b", "it's 3.14,<|endoftext|>", "\x00\x1c 你好 ﬁ", " " * 50, "ab" * 3000]
    texts = texts_of(odd_docs) + odd
    for text, ids in zip(texts, bpe.encode([t.encode() for t in texts]), strict=True):
        assert ids.tolist() == plain.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
    rows = rank_queue_bpe.decode_digests(rank_queue_bpe.encode_texts(odd_docs, RANKS), RANKS).collect()
    assert sorted(r.decoded_sha256 for r in rows) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in texts_of(odd_docs))


def test_packed_pieces_restore_every_document(odd_docs, no_docs):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = odd_docs.dropDuplicates(["doc_id"]).filter("doc_id is not null")
    pieces = window_packing.pack_documents(docs, path).collect()
    for row in docs.collect():
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == row.doc_id)
        assert [i for _, ids in own for i in ids] == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
    by_sequence: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + len(p.ids)
    assert max(by_sequence.values()) <= 2048
    assert window_packing.pack_documents(no_docs, path).count() == 0


def test_repeat_counts_use_up_the_histogram():
    histogram = np.zeros(257, dtype=int)
    histogram[[100, 156, 64, 128]] = 500, 500, 400, 300
    counts = window_packing.repeat_counts(histogram)
    used = np.bincount(window_packing.combinations(256).ravel(), weights=np.repeat(counts, 3), minlength=257)
    assert (counts >= 0).all() and np.abs(used - histogram)[1:].max() < 25


def test_main_text_of_pages(spark):
    field = fit_field(labelled_pages())
    held_out = labelled_pages(100, seed=77)
    right = [a == b for blocks, labels in held_out for a, b in zip(field.labels(blocks), labels, strict=True)]
    assert np.mean(right) > 0.98
    page = (
        "<nav><a href='/'>Home</a></nav><article><h1>Title &amp; more</h1><p>First  <b>bold</b>\ntext<br>here.<p>Second.</article>"
        "<div id=comments><p>Nice one, thanks for this.</p></div><script>var x='<p>';</script><footer>© someone</footer>"
    )
    assert main_text(field, page) == "Title & more\nFirst bold text here.\nSecond."
    # However many elements are open, the article is found and what follows it stays out.
    for many in (250, 5_000):
        assert main_text(field, "<div>" * many + page) == main_text(field, page)
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<<p <!-- x")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in extract_pages(pages, field).collect()}[2] == 0


def test_trusted_documents_are_all_the_good_ones(spark):
    docs = spark.createDataFrame([(i, f"text {i}" if i else None) for i in range(6)], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(0, 1), (1, 1), (2, 0), (3, None), (4, 1), (9, 1), (None, 1)], "doc_id long, quality int"
    )
    for block_ids, parts in ((10, 1), (2, 2), (1, 4)):
        got = likelihood_rules.trusted_documents(docs, labels, block_ids)
        assert len(got) == parts
        assert sorted(r.doc_id for part in got for r in part.collect()) == [0, 1, 4]
    assert [part.count() for part in likelihood_rules.trusted_documents(docs, labels.limit(0))] == [0]


def test_verdicts_do_not_depend_on_the_parts_of_the_target(labelled):
    docs, labels = labelled
    whole = likelihood_rules.apply_rules(docs, docs.join(labels.filter("quality = 1"), "doc_id", "left_semi"))
    parts = likelihood_rules.apply_rules(docs, likelihood_rules.trusted_documents(docs, labels, 15))
    assert sorted(parts.collect()) == sorted(whole.collect())
