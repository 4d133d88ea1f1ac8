"""Whole documents in few sequences: round trip, bounds and odd rows."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starledger.llm.best_fit_packing import best_configuration, configurations, pack_documents, pack_lengths

PATH = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


@pytest.mark.parametrize("pool", [7, 30_000])
def test_every_token_lies_in_one_piece_and_short_documents_stay_whole(odd_docs, pool):
    tokenizer = Tokenizer.from_file(PATH)
    texts = [r.text or "" for r in odd_docs.select("text").collect()]
    expected = sorted(tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts)
    pieces = pack_documents(odd_docs, PATH, window=512, pool=pool).collect()
    whole, sequences = [], defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r.doc_id or -1, r.piece)):
        assert r.start == 512 * r.piece and r.length == len(r.ids) <= 512
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.piece:
            # Only one document here needs several pieces.
            whole[next(i for i, ids in enumerate(whole) if len(ids) == r.start)].extend(r.ids)
        else:
            whole.append(list(r.ids))
    assert sorted(whole) == expected
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1].tolist()]
        assert sum(n for _, n in parts) <= 512


def test_no_documents_give_no_pieces(no_docs):
    assert pack_documents(no_docs, PATH).count() == 0


def test_the_number_of_sequences_is_close_to_the_least_possible():
    draw = np.random.default_rng(3)
    mixed = np.minimum(np.exp(draw.normal(6.3, 1.1, 20_000)).astype(int) + 1, 4096)
    sequence, _ = pack_lengths(mixed, 4096)
    assert sequence.max() + 1 <= 1.002 * -(-mixed.sum() // 4096) + 1
    thirds = np.repeat([2048, 1365, 1366, 1365], 300)
    assert pack_lengths(thirds, 4096)[0].max() + 1 == 450
    assert pack_lengths(np.full(9, 2049), 4096)[0].max() + 1 == 9


def test_configurations_solve_the_linear_programme():
    value, counts = best_configuration(np.array([60, 40, 35]), np.array([0.6, 0.3, 0.35]), 100)
    assert counts.tolist() == [1, 0, 1] and value == pytest.approx(0.95)
    # 10 x 60 and 10 x 40 fill ten windows; 6 x 33 fill two.
    _, times = configurations(np.array([60, 40, 33]), np.array([10.0, 10.0, 6.0]), 100)
    assert times.sum() == pytest.approx(12)
