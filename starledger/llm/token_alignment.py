"""How the tokens of two tokenizers correspond, over a whole corpus.

A group is a run of bytes at whose end tokens of both end, with none such inside.
Short documents are aligned in the task that reads them.  Longer ones are spread
over tasks by byte ranges.  What a range knows is a fragment: an open prefix of
tokens up to the first common end, closed groups, and an open suffix.  Joining
fragments is associative, so a tree of tasks composes them, whatever the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrow_tasks import batch_of, keyed_texts, text_chunks
from starledger.llm.paired_tokens import PairedTokenizer, Tokens, paired_tokenizer, run_table, safe_cuts
from starledger.llm.staging import staged
from starledger.llm.token_cache import ragged

RANGE_BYTES = 1 << 16
FAN = 16
BLOCK_PAIRS = 1 << 20
CHUNK_BYTES = 1 << 22

_INTS, _LONGS = pa.list_(pa.int32()), pa.list_(pa.int64())
_NUMBERS = ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_ALIGNED = pa.schema([*((n, pa.int64()) for n in _NUMBERS), ("groups", pa.string())])
_ALIGNED_DDL = ", ".join([*(f"{n} long" for n in _NUMBERS), "groups string"])
_PARTS = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("at", pa.int64()), ("readable", pa.bool_()), ("closed", pa.bool_())]
    + [(n, _INTS) for n in ("prefix_a", "prefix_b", "suffix_a", "suffix_b")]
    + [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.binary()), ("links", _LONGS)]
)
_PARTS_DDL = (
    "row long, doc_id long, part long, at long, readable boolean, closed boolean, prefix_a array<int>, prefix_b array<int>, "
    "suffix_a array<int>, suffix_b array<int>, n_a long, n_b long, n_groups long, groups binary, links array<long>"
)


@dataclass
class Groups:
    """Closed groups, in order: how many tokens and groups, the groups as text and their links."""

    n_a: int
    n_b: int
    n_groups: int
    text: bytes
    links: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        links = np.concatenate((self.links, other.links))
        return Groups(self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups, self.text + other.text, links)


def closed_groups(tokenizer: PairedTokenizer, tokens: Tokens) -> Groups:
    """The groups of tokens that begin and end together."""
    overlaps = tokenizer.overlaps(tokens)
    text, _ = tokenizer.written(tokens, overlaps)
    return Groups(len(tokens.a), len(tokens.b), len(overlaps.group_ends), text.tobytes(), overlaps.links)


@dataclass
class Fragment:
    """What a byte range of a text knows of its groups.

    Tokens belong to the range where they end.  Without a common end (``closed`` is
    false) all of them are prefix.
    """

    prefix: Tokens
    groups: Groups
    suffix: Tokens
    closed: bool

    def compose(self, following: Fragment, tokenizer: PairedTokenizer) -> Fragment:
        """The fragment of both ranges together; associative."""
        if not self.closed:
            return Fragment(self.prefix + following.prefix, following.groups, following.suffix, following.closed)
        if not following.closed:
            return Fragment(self.prefix, self.groups, self.suffix + following.prefix, True)
        between = closed_groups(tokenizer, self.suffix + following.prefix)
        return Fragment(self.prefix, self.groups + between + following.groups, following.suffix, True)


def fragment_of(tokenizer: PairedTokenizer, tokens: Tokens, a_ends: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of tokens with the given ends, which may begin and stop anywhere."""
    none = Tokens(tokens.a[:0], tokens.b[:0])
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    if not len(common):
        return Fragment(tokens, closed_groups(tokenizer, none), none, False)
    (a, c), (b, d) = (np.searchsorted(e, common[[0, -1]], side="right") for e in (a_ends, b_ends))
    inner = closed_groups(tokenizer, Tokens(tokens.a[a:c], tokens.b[b:d]))
    return Fragment(Tokens(tokens.a[:a], tokens.b[:b]), inner, Tokens(tokens.a[c:], tokens.b[d:]), True)


def _part(row: int, doc_id: int | None, part: int, at: int, readable: bool, fragment: Fragment) -> dict:
    groups = fragment.groups
    return {
        "row": row, "doc_id": doc_id, "part": part, "at": at, "readable": readable, "closed": fragment.closed,
        "prefix_a": fragment.prefix.a, "prefix_b": fragment.prefix.b, "suffix_a": fragment.suffix.a, "suffix_b": fragment.suffix.b,
        "n_a": groups.n_a, "n_b": groups.n_b, "n_groups": groups.n_groups, "groups": groups.text, "links": groups.links,
    }


def _fragment(part: dict) -> Fragment:
    numbers = {n: np.array(part[n], dtype=np.int64) for n in ("prefix_a", "prefix_b", "suffix_a", "suffix_b", "links")}
    groups = Groups(part["n_a"], part["n_b"], part["n_groups"], part["groups"], numbers["links"])
    return Fragment(
        Tokens(numbers["prefix_a"], numbers["prefix_b"]), groups, Tokens(numbers["suffix_a"], numbers["suffix_b"]), part["closed"]
    )


def long_parts(docs: DataFrame, paths: tuple[str, str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """A fragment for each byte range of long texts; ``row`` tells texts apart and ``at`` orders their parts.

    Texts are encoded in runs of at least ``range_bytes`` that end where no token can
    span, each run in any task; fragments end at multiples of ``range_bytes``.
    """
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int64()), ("text", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), texts, strict=True):
                whole = b" " + text
                data, starts = np.frombuffer(whole, np.uint8), [0]
                cuts = safe_cuts(data)
                cuts = cuts[(data[cuts] == 32) & (cuts < len(data) - 1)]
                while (place := int(np.searchsorted(cuts, starts[-1] + range_bytes))) < len(cuts):
                    starts.append(int(cuts[place]))
                runs = [whole[a + 1 : b] for a, b in zip(starts, [*starts[1:], len(whole)], strict=True)]
                for at, run in zip(starts, runs, strict=True):
                    yield batch_of(schema, [[row], [doc_id], [at], [run]])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = paired_tokenizer(*paths)
        for batch in batches:
            for run in batch.to_pylist():
                tokens, _, _, readable = tokenizer.encode([run["text"]])
                a_ends = run["at"] + np.cumsum(tokenizer.a_sizes[tokens.a])
                b_ends = run["at"] + np.cumsum(tokenizer.b_sizes[tokens.b])
                parts = []
                for part in range(run["at"] // range_bytes, (run["at"] + len(run["text"])) // range_bytes + 1):
                    edges = part * range_bytes, (part + 1) * range_bytes
                    (a, c), (b, d) = (np.searchsorted(e, edges, side="right") for e in (a_ends, b_ends))
                    fragment = fragment_of(tokenizer, Tokens(tokens.a[a:c], tokens.b[b:d]), a_ends[a:c], b_ends[b:d])
                    parts.append(_part(run["row"], run["doc_id"], part, max(run["at"], edges[0]), bool(readable[0]), fragment))
                yield pa.RecordBatch.from_pylist(parts, schema=_PARTS)

    runs = docs.mapInArrow(cut, "row long, doc_id long, at long, text binary").repartition("row", "at")
    return runs.mapInArrow(split, _PARTS_DDL)


def composed(parts: DataFrame, paths: tuple[str, str], fan: int = FAN) -> DataFrame:
    """One part per text: up to ``fan`` neighbouring ranges are joined at a time, level by level."""

    def join(table: pa.Table) -> pa.Table:
        tokenizer = paired_tokenizer(*paths)
        rows = sorted(table.to_pylist(), key=lambda r: r["at"])
        whole = reduce(lambda x, y: x.compose(y, tokenizer), map(_fragment, rows))
        first = rows[0]
        readable = all(r["readable"] for r in rows)
        return pa.Table.from_pylist([_part(first["row"], first["doc_id"], first["part"] // fan, first["at"], readable, whole)], schema=_PARTS)

    parts = staged(parts, "fragments")
    left = parts.agg(F.max("part")).first()[0]
    while left is not None:
        parts = parts.groupBy("row", F.floor(F.col("part") / fan).alias("next")).applyInArrow(join, _PARTS_DDL)
        left = left // fan or None
    return staged(parts, "alignments")


@dataclass
class Counts:
    """Some of the corpus's links: sorted pairs, the number of each, and which are best for their second token."""

    pairs: np.ndarray
    n: np.ndarray
    best: np.ndarray


def align_documents(docs: DataFrame, first_path: str, second_path: str, range_bytes: int = RANGE_BYTES, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    Columns: doc_id, the numbers of tokens, groups and links (``n_a``, ``n_b``,
    ``n_groups``, ``n_links``), ``n_best``, ``count_sum`` and the ``groups`` themselves as
    ``a1,a2|b1;a3|b2,b3``.  A link is a pair of overlapping tokens; its count is the
    number of such links in all documents.  ``n_best`` counts the links for whose second token
    no other first token has a higher count.

    A text is read with a blank in front.  Null and empty texts, and texts that one of
    the tokenizers doesn't restore, have no tokens and no groups.  Rows that repeat are
    aligned each; further columns are ignored.

    The counts reach the tasks in blocks of about ``block_pairs``.  Vocabularies rarely
    need a second one; each takes another pass over the texts.
    """
    paths = (first_path, second_path)
    texts, size = keyed_texts(docs).withColumn("row", F.monotonically_increasing_id()), F.octet_length("text")
    short = texts.filter(size <= range_bytes)
    long = composed(long_parts(texts.filter(size > range_bytes), paths, range_bytes), paths)

    counts = staged(link_counts(short, long, paths), "links")
    blocks = -(-counts.count() // block_pairs) or 1
    passes = []
    for block in range(blocks):
        some = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toArrow().sort_by("pair")
        # The last entry lies above all links, which spares a test for the end.
        columns = [np.append(some.column(c).to_numpy(), end) for c, end in (("pair", np.iinfo(np.int64).max), ("n", 0), ("best", False))]
        passes.append(_scored(short, long, paths, Counts(*columns), written=not block))
    if blocks > 1:
        rows = reduce(DataFrame.union, passes)
        once = [F.max(c).alias(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
        sums = [F.sum(c).alias(c) for c in ("n_best", "count_sum")]
        passes = [rows.groupBy("row").agg(*once, *sums, F.max("groups").alias("groups"))]
    return passes[0].drop("row")


def link_counts(short: DataFrame, long: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """``pair`` of first and second token, its number ``n`` of links, and whether it is the ``best`` of its second token."""
    schema = pa.schema([("pair", pa.int64()), ("n", pa.int64())])

    def summed(pairs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        distinct, place = np.unique(pairs, return_inverse=True)
        total = np.zeros(len(distinct), dtype=np.int64)
        np.add.at(total, place, times)
        return batch_of(schema, [distinct, total])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = run_table(*paths)
        for batch in batches:
            for _, texts in text_chunks([batch], limit=CHUNK_BYTES):
                run, times = np.unique(table.read(texts)[0], return_counts=True)
                sizes = table.totals[:, 3]
                links = table.links[ragged((np.cumsum(sizes) - sizes)[run], sizes[run])]
                yield summed(links, np.repeat(times, sizes[run]))

    def count_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                links = _whole(part, paths).links
                yield summed(links, np.ones(len(links), dtype=np.int64))

    found = short.mapInArrow(count, "pair long, n long").union(long.mapInArrow(count_long, "pair long, n long"))
    counts = staged(found.groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    second = F.col("pair") % len(paired_tokenizer(*paths).b_sizes)
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counts.join(most, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _whole(part: dict, paths: tuple[str, str]) -> Groups:
    """All groups of a composed text; it begins where tokens of both do, so its prefix is a group."""
    if not part["readable"]:
        return Groups(0, 0, 0, b"", np.zeros(0, dtype=np.int64))
    fragment = _fragment(part)
    return closed_groups(paired_tokenizer(*paths), fragment.prefix) + fragment.groups


def _scored(short: DataFrame, long: DataFrame, paths: tuple[str, str], counts: Counts, written: bool) -> DataFrame:
    """A row for each document, its links scored by ``counts``; without ``groups`` unless ``written``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = run_table(*paths)
        table.score(counts.pairs, counts.n, counts.best)
        for batch, texts in text_chunks(batches, limit=CHUNK_BYTES):
            run, first, totals = table.read(texts)
            groups = [b""] * len(texts)
            if written:
                run = run.tolist()
                groups = [b"".join([table.texts[i] for i in run[a:b]])[:-1] for a, b in zip(first.tolist(), first[1:].tolist(), strict=False)]
            yield batch_of(_ALIGNED, [batch.column("row"), batch.column("doc_id"), *totals.T, pa.array(groups, pa.binary()).cast(pa.string())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                whole = _whole(part, paths)
                at = np.searchsorted(counts.pairs, whole.links)
                known = counts.pairs[at] == whole.links
                numbers = [whole.n_a, whole.n_b, whole.n_groups, len(whole.links), (counts.best[at] & known).sum(), counts.n[at][known].sum()]
                yield batch_of(_ALIGNED, [[x] for x in (part["row"], part["doc_id"], *map(int, numbers), whole.text[:-1].decode() if written else "")])

    return short.mapInArrow(align, _ALIGNED_DDL).union(long.mapInArrow(finish, _ALIGNED_DDL))
