"""Operators across documents or vectors, against brute force over small rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import chosen_path_join, maxscore_search, site_spread_lines, suffix_dedup
from starledger.llm.staging import components
from tests.llm.conftest import words


def test_vector_search_matches_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = [(i, [float(x) for x in draw.normal(size=8).round(1)]) for i in range(300)]
    rows += [(300, None), (320, [1.0, None]), (340, [float("nan")] * 8), (360, [float("inf")] * 8), (20, rows[20][1])]
    vectors = spark.createDataFrame(rows, "id long, e array<float>").select("id", maxscore_search.scaled_floor(F.col("e"), 64).alias("v"))
    whole = {r.id: np.array(r.v) for r in vectors.collect() if r.v is not None}
    found = maxscore_search.top_matches(vectors, F.col("id") % 20 == 0, k=7, shard_rows=64, query_rows=4).collect()
    expected = {
        (q, rank, i, -score)
        for q in whole if q % 20 == 0
        for rank, (score, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7], 1)
    }
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert maxscore_search.top_matches(vectors.limit(0), F.col("id") % 20 == 0).count() == 0


def _linked(texts: list[str]) -> list[int]:
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets.append({tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))})
    return [sum(5 * len(a & b) >= 4 * len(a | b) for b in sets) - 1 for a in sets]


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs):
    copies = [(100 + i, " ".join(w if (k * 7 + i) % 211 else f"new{i}" for k, w in enumerate(words(8, 400).split()))) for i in range(300)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id long, text string"))
    rows = docs.collect()
    found = chosen_path_join.near_duplicates(docs).collect()
    assert Counter(r.n_links for r in found) == Counter(_linked([r.text or "" for r in rows]))
    kept = chosen_path_join.keep_one_per_class(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r.class_id for r in chosen_path_join.near_duplicates(odd_docs).collect()})
    assert chosen_path_join.near_duplicates(no_docs).count() == 0


def test_stages_keep_columns_named_like_their_own(odd_docs):
    names = ("_", "_cut", "_first", "_text", "_lines", "_row", "first", "hash", "spans", "rest", "key")
    docs = odd_docs.withColumns({n: F.lit("x") for n in names})
    for stage in (site_spread_lines.drop_boilerplate, chosen_path_join.keep_one_per_class, suffix_dedup.drop_repeats):
        out = stage(docs).select(*docs.columns).collect()
        assert out and all(r[n] == "x" for r in out for n in names)


@pytest.mark.parametrize("copies", [1_000, 3_000])
def test_groups_of_copies_leave_large_buckets(spark, copies):
    base = words(8, 300).split()
    texts = [(i, " ".join(w if k != i % 300 else f"new{i}" for k, w in enumerate(base))) for i in range(copies)]
    texts += [(10_000 + i, words(100 + i, 60)) for i in range(150)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    sets = chosen_path_join._described(docs).select("key", "signature").cache()
    _, runs = chosen_path_join.miss_targets()
    nodes = chosen_path_join._paths(sets, runs)
    sizes = nodes.groupBy("path").agg(F.count("*").alias("n"), F.min("key").alias("least")).filter(F.col("n") > chosen_path_join.BUCKET)
    links, left = chosen_path_join._held_against_pivots(nodes.join(sizes, "path"), sets)
    # Of every large bucket hardly more than the pivot goes on, and all copies hang together.
    assert left.count() < 0.05 * copies * runs
    assert components(links).groupBy("root").count().agg(F.max("count")).first()[0] == copies


def test_large_buckets_of_half_similar_texts_are_not_split_again(spark):
    draw, base = np.random.default_rng(6), words(8, 300).split()
    texts = [(i, " ".join(f"new{i}_{k}" if new else w for k, (w, new) in enumerate(zip(base, draw.random(300) < 0.04, strict=True)))) for i in range(1_200)]
    sets = chosen_path_join._described(spark.createDataFrame(texts, "doc_id long, text string")).select("key", "signature").cache()
    nodes = chosen_path_join._paths(sets, 20)
    sizes = nodes.groupBy("path").agg(F.count("*").alias("n"), F.min("key").alias("least")).filter(F.col("n") > chosen_path_join.BUCKET)
    large = nodes.join(sizes, "path").cache()
    links, left = chosen_path_join._held_against_pivots(large, sets)
    assert large.count() > 5_000 and left.count() == 0
    assert components(links).count() == large.select("key").distinct().count()
    assert components(links).select("root").distinct().count() == 1


def test_near_copies_among_texts_with_a_frequent_passage_are_found(spark):
    """Every text holds one passage, from a tenth to nearly all of it; each has a near copy."""
    passage, rows = words(3, 60), []
    for i in range(400):
        own = words(1_000 + i, (540, 90, 40, 15)[i % 4]).split()
        rows += [(2 * i, f"{passage} {' '.join(own)}"), (2 * i + 1, f"{passage} {' '.join(own[:-1])} changed{i}")]
    found = {r.doc_id: r for r in chosen_path_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = _linked([text for _, text in rows])
    assert [found[i].n_links for i, _ in rows] == expected and min(expected) > 0


def test_no_large_bucket_is_dropped(spark):
    signature = bytes(4 * chosen_path_join.HASHES)
    nodes = spark.createDataFrame([(i, i, signature) for i in range(500)], "path long, key long, signature binary")
    assert chosen_path_join._paths(nodes).select("key").distinct().count() == 500


def test_misses_stay_below_the_target_at_every_level():
    least, runs = chosen_path_join.miss_targets()
    draw = np.random.default_rng(5)
    shared = draw.binomial(chosen_path_join.HASHES, chosen_path_join.SIMILARITY, 2_000_000)
    assert (shared >= least).all()
    # Paths that a pair still shares, run by run, when every bucket is split to the last level.
    agree = shared[:20_000, None] / chosen_path_join.HASHES
    paths = draw.binomial(1, np.broadcast_to(agree, (20_000, runs)))
    for _ in range(chosen_path_join.LEVELS):
        chosen = draw.binomial(chosen_path_join.HASHES * paths, chosen_path_join._CHANCE)
        paths = draw.binomial(np.maximum(chosen, paths > 0), agree)
    assert paths.any(axis=1).all()


def test_components_are_whole_or_fail(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")
    assert {r.root for r in components(chain).collect()} == {0}
    with pytest.raises(RuntimeError, match="still change"):
        components(chain, most_rounds=2)


def test_boilerplate_stays_once(spark, odd_docs, no_docs):
    rows = [(i, f"own line number {i}\n  Shared by all sites \n \nLog in", f"s{i}") for i in range(12)]
    rows += [(20 + i, f"Shared by nine sites\ntext {i}", f"s{i % 9}") for i in range(30)] + [(99, None, None)]
    out = {r.doc_id: r for r in site_spread_lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out[0].text == rows[0][1] and out[5].text == "own line number 5\n "
    assert all(out[20 + i]._removed == 0 for i in range(30)) and out[99].text is None
    assert site_spread_lines.drop_boilerplate(odd_docs).count() == odd_docs.count()
    assert site_spread_lines.drop_boilerplate(no_docs).count() == 0


def _cut(rows: list[tuple[int, bytes]]) -> Counter:
    first: dict[bytes, tuple[int, int]] = {}
    for doc_id, text in rows:
        for i in range(len(text) - 99):
            first[text[i : i + 100]] = min(first.get(text[i : i + 100], (1 << 62, 0)), (doc_id, i))
    out: Counter = Counter()
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if first[text[i : i + 100]] < (doc_id, i):
                gone[i : i + 100] = b"\1" * 100
        out[doc_id, bytes(b for b, g in zip(text, gone, strict=True) if not g)] += 1
    return out


def test_repeated_passages_match_brute_force(spark, odd_docs, no_docs, monkeypatch):
    passage = words(5, 40)
    rows = [(200 + i, f"{words(50 + i, 20)} {passage[i:]} {words(90 + i, 9)}") for i in range(40)]
    docs = odd_docs.filter("doc_id != 6 or doc_id is null").select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    plain = [(-(2**63) if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    for size in (1 << 20, 3000):  # one shard, then several
        monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", size)
        found = suffix_dedup.cut_repeats(docs).collect()
        assert Counter((-(2**63) if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in found) == _cut(plain)
    kept = suffix_dedup.drop_repeats(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert suffix_dedup.cut_repeats(no_docs).count() == 0


def test_suffix_array_and_common_prefixes():
    text = b"banana bandana " * 9 + b"cabana"
    data = np.frombuffer(text + bytes(8), dtype=np.uint8)
    order = suffix_dedup.suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    lengths = suffix_dedup.common_prefixes(data, order)
    for k in range(1, len(text)):
        a, b = text[order[k - 1] :], text[order[k] :]
        assert lengths[k] == next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
