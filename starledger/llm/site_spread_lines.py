"""Removal of boilerplate: lines that many different sites carry.

How many sites carry a line is estimated with HyperLogLog sketches, which merge
by plain aggregation, so a line or a site holding much of the corpus is reduced
before any shuffle.  Lines whose estimate lies near the threshold are counted
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrow_tasks import free_name

LEAST_SITES = 10
SKETCH_BITS = 10
#: Estimates this far from the threshold, as a share of it, are settled by exact counts.
MARGIN = 0.25


def _key() -> list[Column]:
    """Tells documents apart even where ids repeat or are null."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("_id"), F.xxhash64("text").alias("_hash")]


def document_lines(docs: DataFrame) -> DataFrame:
    """Lines that aren't blank: document key, position, site and a hash of the trimmed line."""
    line = F.trim(F.col("_line"))
    return (
        docs.select(*_key(), F.coalesce("source", F.lit("")).alias("_site"), F.posexplode(F.split("text", "\n")).alias("_at", "_line"))
        .filter(line.rlike(r"\S"))
        .select("_id", "_hash", "_at", "_site", F.xxhash64(line, F.length(line)).alias("_key"))
    )


def boilerplate_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Hashes of lines found on ``least_sites`` sites or more, with their first place."""
    spread = lines.groupBy("_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_site", F.lit(SKETCH_BITS))).alias("_sites"),
        F.min(F.struct("_id", "_hash", "_at")).alias("_first"),
    )
    low, high = least_sites * (1 - MARGIN), least_sites * (1 + MARGIN)
    spread = spread.filter(F.col("_sites") >= low)
    near = spread.filter(F.col("_sites") <= high)
    exact = (
        lines.join(near.select("_key"), "_key", "left_semi")
        .select("_key", "_site")
        .distinct()
        .groupBy("_key")
        .count()
        .filter(F.col("count") >= least_sites)
    )
    return spread.filter(F.col("_sites") > high).unionByName(near.join(exact.select("_key"), "_key", "left_semi")).drop("_sites")


def drop_boilerplate(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, all other columns as they were.

    A line found on ``least_sites`` sites (column ``source``, null being one site)
    stays only where it stands first: in the document with the smallest id, at its
    first place there.  So no text vanishes from the corpus.  Lines are compared
    without blanks around them; blank lines always stay.  A
    document may end up empty; null texts stay null.  Two helper columns follow:
    ``_lines`` and ``_removed`` count its lines and those cut (with a further ``_`` where
    the table has such a column).
    """
    lines = document_lines(docs)
    cut = (
        lines.join(boilerplate_lines(lines, least_sites), "_key")
        .filter(F.struct("_id", "_hash", "_at") != F.col("_first"))
        .groupBy("_id", "_hash")
        .agg(F.collect_set("_at").alias("_cut"))
        .select(F.col("_id").alias("_cut_id"), F.col("_hash").alias("_cut_hash"), F.map_from_arrays("_cut", "_cut").alias("_cut"))
    )
    identity, text_hash = _key()
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.map_contains_key("_cut", at))
    # In a struct, no column of the table can clash with those added here.
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return rows.join(cut, (identity == F.col("_cut_id")) & (text_hash == F.col("_cut_hash")), "left").select(
        *[text if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias(free_name(docs, "_lines")),
        F.coalesce(F.size("_cut"), F.lit(0)).alias(free_name(docs, "_removed")),
    )
