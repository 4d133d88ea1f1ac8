"""Prepares a text corpus for training: good documents, no copies, packed into windows.

``STAGES`` run in order, each on all that the one before kept.  Every stage but the
last returns the columns it was given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import chosen_path_join, pairwise_quality, site_spread_lines, suffix_dedup, window_packing
from starledger.llm.staging import staged


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rank among the bad ones, as learnt from the table ``labels``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return pairwise_quality.keep_good(docs, pairwise_quality.fit_quality(docs, labels))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that ten or more sites carry, all but their first occurrence."""
    return _counted(site_spread_lines.drop_boilerplate(docs).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return chosen_path_join.keep_one_per_class(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier in the corpus."""
    return _counted(suffix_dedup.drop_repeats(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 2048 tokens."""
    return window_packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("passages", drop_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
