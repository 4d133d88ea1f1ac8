"""Repaired conversations against a search over all edits, and odd rows.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from starledger.llm.conversation_repair import audit_conversations, conversation_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def plain(rows: list[tuple]) -> tuple:
    """Counts, cost, audit and repaired lines of one conversation, by trying edits from the cheapest on."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    roles = "".join(r[:1] or " " for _, r, _ in rows)
    illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in ("", "a"):
            return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, list(lines)
        fitting = "assistant" if state == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", at, fitting[0], (*lines, f"{fitting}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, lines))
            if faults[at] in ("", "truncated"):
                more = cost + (faults[at] == "truncated")
                heapq.heappush(heap, (more + 2, audit + "R", at + 1, fitting[0], (*lines, f"{fitting}:{text}")))
                if role[:1] == fitting[0] or (role[:1] == "s" and not state):
                    heapq.heappush(heap, (more, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))


def repaired(turns) -> dict:
    audits = audit_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(turns, audits)).collect()}
    none = hashlib.sha256(b"").hexdigest()
    return {r.conv_id: (*r[1:], digests.get(r.conv_id, none)) for r in audits.collect()}


@pytest.mark.parametrize("batch_rows", [10_000, 3])
def test_repairs_match_a_search_over_all_edits(spark, batch_rows):
    draw = random.Random(5)
    texts = ["Yes.", "No!", "and then", "", " \n", None, "Why? \t", "Sure.", "One more.", "Cut here,"]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None, ""]
    conversations = {i: [(t, draw.choice(roles), draw.choice(texts)) for t in sorted(draw.sample(range(14), draw.randint(1, 9)))] for i in range(200)}
    conversations[None] = [(None, "user", "Hello."), (2, "assistant", "Hi."), (5, "user", "Hello."), (5, "user", "Hello.")]
    conversations[500] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3_000)]
    rows = [(i, *row, "x") for i, c in conversations.items() for row in c]
    draw.shuffle(rows)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = repaired(spark.createDataFrame(rows, SCHEMA))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found.keys() == conversations.keys()
    for i, c in conversations.items():
        *expected, lines = plain(c)
        assert found[i] == (*expected, hashlib.sha256("\n".join(lines).encode()).hexdigest()), (i, c)


def test_no_conversations_give_no_rows(spark):
    assert repaired(spark.createDataFrame([], SCHEMA)) == {}
