"""Repairs the structure of conversations: missing, empty, repeated and misattributed turns.

A repaired conversation may begin with a system turn and then alternates between user
and assistant, ending with the assistant.  Rows without a visible character and rows that
repeat the role and text of an earlier one are always deleted.  Among the cheapest
edits the one with the least audit is taken (see ``least_repairs``).

Texts are shuffled once, for the repaired turns.  The edits are planned on a few bytes
for each row, so a very long conversation costs a task little more than its audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrow_tasks import batch_of
from starledger.llm.least_repairs import INITIALS, least_audits

_BLANK = r"[\x20\x09-\x0D]"
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_AUDITS = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in _COUNTS), ("audit", pa.string())])
_TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
_BATCH_CHARS = 1 << 22


def _ordered(turns: DataFrame) -> DataFrame:
    """The rows with their order: by turn (nulls first), then role and a digest of the text."""
    text, role = (F.coalesce(F.col(c), F.lit(" ")) for c in ("text", "role"))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("order"),
        role.alias("role"),
        F.unhex(F.md5(text)).alias("digest"),
        text.alias("text"),
    )


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults, least cost and least audit of every conversation in ``conv_id, turn, role, text``.

    ``gaps`` counts the turn numbers missing between the smallest and the largest.  Each row
    counts for its first fault: blank, duplicate or truncated (the last visible character
    isn't one of ``.!?``).  ``illegal`` counts neighbours whose roles can't follow each other.
    ``audit`` has an initial for each edit in order: delete (cost 3), insert an empty turn (2),
    keep (0), give another role (2); a truncated row that stays costs 1 more.  Null roles
    and texts read as one blank; rows with a null conv_id form one conversation; rows that
    tie in turn are taken in the order of role and text digest.  Further columns are ignored.
    """
    rows = _ordered(turns).select(
        "conv_id", "order", "role", "digest",
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?]{_BLANK}*\z")).alias("truncated"),
    )
    copies = rows.groupBy("conv_id", "order", "role", "digest", "blank", "truncated").agg(F.count("*").alias("n"))
    earliest = copies.groupBy(F.col("conv_id").alias("of"), F.col("role").alias("as"), F.col("digest").alias("same")).agg(F.min("order").alias("earliest"))
    marked = copies.join(earliest, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("as")) & (F.col("digest") == F.col("same"))).select(
        "conv_id", "order", "role", "digest",
        F.when(F.col("role") != "", F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1).otherwise(-1).alias("initial"),
        "blank", "truncated", (F.col("order") > F.col("earliest")).alias("repeated"), "n",
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("order", "initial", "blank", "truncated", "repeated", "n")
        held: list[pa.RecordBatch] = []
        for batch in batches:
            ids = batch.column("conv_id")
            # All but the last conversation of a batch are complete.
            same = ids.is_null() if not ids[-1].is_valid else pa.compute.fill_null(pa.compute.equal(ids, ids[-1]), False)
            start = int(np.argmax(same.to_numpy(zero_copy_only=False)))
            if start or (held and held[-1].column("conv_id")[-1] != ids[-1]):
                yield _planned(pa.Table.from_batches([*held, batch.slice(0, start)]), names)
                held = []
            held.append(batch.slice(start))
        if held:
            yield _planned(pa.Table.from_batches(held), names)

    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "order", "role", "digest").drop("role", "digest")
    return ordered.mapInArrow(plan, ", ".join(["conv_id long", *(f"{n} long" for n in _COUNTS), "audit string"]))


def _planned(table: pa.Table, names: tuple[str, ...]) -> pa.RecordBatch:
    """Audits of the whole conversations in ``table``, whose rows stand for ``n`` copies each."""
    ids = table.column("conv_id").combine_chunks()
    order, initial, blank, truncated, repeated, n = (table.column(c).to_numpy() for c in names)
    known, value = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (known[1:] != known[:-1])
    begins = np.flatnonzero(new)

    numbered = order > -(1 << 63)
    distinct = numbered & (new | np.concatenate(([True], order[1:] != order[:-1])))
    last = order[np.append(begins[1:], len(ids)) - 1]
    least = np.minimum.reduceat(np.where(numbered, order, np.iinfo(np.int64).max), begins)
    gaps = np.where(last > -(1 << 63), last - least + 1, 0) - np.add.reduceat(distinct.astype(np.int64), begins)

    row = np.repeat(np.arange(len(ids)), n)
    copy = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    first = np.concatenate(([0], np.cumsum(np.add.reduceat(n, begins))))
    is_blank = blank[row]
    duplicate = ~is_blank & (repeated[row] | (copy > 0))
    cut = ~is_blank & ~duplicate & truncated[row]
    role = np.where(initial[row] < 0, 3, initial[row])
    # Allowed neighbours: system and user, user and assistant, assistant and user.
    allowed = np.isin(role[:-1] * 4 + role[1:], [1, 6, 9])
    allowed[first[1:-1] - 1] = True
    illegal = np.append(~allowed, False)
    cost, audits = least_audits(role, is_blank | duplicate, cut.astype(np.int64), first)
    sums = [np.add.reduceat(x.astype(np.int64), first[:-1]) for x in (is_blank, duplicate, cut, illegal)]
    return batch_of(_AUDITS, [ids.take(pa.array(begins)), gaps, *sums, cost, audits])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``conv_id, place, role, text`` and the ``edit`` that made them.

    ``audits`` comes from :func:`audit_conversations` on the same rows.  The turns of a
    conversation follow each other in one partition.  Conversations that lose all
    rows have none.
    """
    plans = audits.select("conv_id", F.lit(None).cast("long").alias("order"), F.lit("").alias("role"), F.lit(None).cast("binary").alias("digest"), F.col("audit").alias("text"))
    stream = plans.union(_ordered(turns)).repartition("conv_id").sortWithinPartitions("conv_id", "order", "role", "digest").drop("digest")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = place = 0
        conv_id, audit, at, before = None, "", 0, ""

        def insert() -> None:
            """The turns to insert before the next row or the end."""
            nonlocal at, place, before
            while at < len(audit) and audit[at] == "I":
                before = "assistant" if before == "user" else "user"
                rows.append((conv_id, place, before, "", "insert"))
                place, at = place + 1, at + 1

        for batch in batches:
            for key, order, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "order", "role", "text")), strict=True):
                if order is None:
                    conv_id, audit, at, place, before = key, text, 0, 0, ""
                else:
                    action, at = audit[at], at + 1
                    if action != "D":
                        kept = action == "K"
                        name = role if kept else "assistant" if before == "user" else "user"
                        before = {"u": "user", "a": "assistant"}.get(name[0], "")
                        rows.append((conv_id, place, name, text, "keep" if kept else "role"))
                        place, size = place + 1, size + len(text)
                insert()
                if size > _BATCH_CHARS:
                    yield batch_of(_TURNS, list(zip(*rows, strict=True)))
                    rows, size = [], 0
        if rows:
            yield batch_of(_TURNS, list(zip(*rows, strict=True)))

    return stream.mapInArrow(edit, "conv_id long, place long, role string, text string, edit string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its lines ``role:text``, joined by line feeds.

    ``turns`` comes from :func:`repaired_turns`.  A digest is worked out as the
    turns pass by, so no conversation is held whole.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
                if not place:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            if done:
                yield batch_of(schema, list(zip(*done, strict=True)))
        if state:
            yield batch_of(schema, [[current], [state.hexdigest()]])

    return turns.mapInArrow(digest, "conv_id long, sha256 string")
