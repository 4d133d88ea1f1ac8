"""Corpus jobs of ``(spark, data_dir)`` over the tables ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import (
    best_fit_packing,
    chosen_path_join,
    likelihood_rules,
    maxscore_search,
    nearest_toxicity,
    page_crf,
    pairwise_quality,
    rank_queue_bpe,
    site_spread_lines,
    suffix_dedup,
    token_alignment,
    window_packing,
)
from starledger.llm.arrow_tasks import ids_crc32


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int):
    """A document's fold: the CRC-32 of its id's digits, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by preference pairs; fold 1 of 3 is held out."""
    docs = _table(spark, data_dir, "documents")
    model = pairwise_quality.fit_quality(docs, _table(spark, data_dir, "labels").filter(_fold(3) != 1))
    return pairwise_quality.quality_scores(docs, model).select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document; documents labelled good are the target."""
    docs = _table(spark, data_dir, "documents")
    trusted = likelihood_rules.trusted_documents(docs, _table(spark, data_dir, "labels"))
    return likelihood_rules.apply_rules(docs, trusted)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by its nearest examples; fold 0 of 5 is held out."""
    docs = _table(spark, data_dir, "documents")
    index = nearest_toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").filter(_fold(5) != 0))
    return nearest_toxicity.toxicity_scores(docs, index).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def document_lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sites share, and how many went."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return site_spread_lines.drop_boilerplate(docs).select(
        "doc_id", "text", F.col("_lines").alias("n_lines"), F.col("_removed").alias("n_removed")
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece with a digest of its ids."""
    path = f"{_tokenizers(tokenizer_dir)}/word_bpe_49k.json"
    return window_packing.piece_digests(window_packing.pack_documents(_table(spark, data_dir, "documents"), path))


def whole_documents_packed(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in as few sequences of at most 4096 tokens as possible, cut only if longer; a digest per piece."""
    path = f"{_tokenizers(tokenizer_dir)}/word_bpe_49k.json"
    return best_fit_packing.pack_documents(_table(spark, data_dir, "documents"), path).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def tokenizers_aligned(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual their links are in the corpus."""
    folder, docs = _tokenizers(tokenizer_dir), _table(spark, data_dir, "documents")
    aligned = token_alignment.align_documents(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)


def _tokenizers(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every 20th vector with all others, in 64ths rounded down."""
    vectors = _table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), maxscore_search.scaled_floor(F.col("embedding"), 64).alias("v")
    )
    return maxscore_search.top_matches(vectors, F.col("id") % 20 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, with digests of both."""
    path = f"{_tokenizers(tokenizer_dir)}/byte_bpe_multi_50k.tiktoken"
    encoded = rank_queue_bpe.encode_texts(_table(spark, data_dir, "documents"), path)
    return rank_queue_bpe.decode_digests(encoded, path)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts, notices and comments."""
    return page_crf.extract_pages(_table(spark, data_dir, "pages"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return chosen_path_join.near_duplicates(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes kept and removed of every document once passages of 100 bytes that start earlier are gone."""
    return suffix_dedup.cut_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
