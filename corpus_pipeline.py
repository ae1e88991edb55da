"""Corpus preprocessing pipeline: language ID, quality filtering, exact and near deduplication, sequence packing.

Each stage takes ``(spark, docs, sf_dir)``. Every stage except packing returns a subset of its input rows with
all columns preserved, regardless of their names. The first stage drops texts that are null or contain no letters,
and the third drops duplicate rows. Nulls in other columns pass through, long texts are not truncated, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staytrace.llm.corpus import read_table
from staytrace.llm.exact_dedup import drop_exact_duplicates
from staytrace.llm.language_id import filter_by_language, train_language_model
from staytrace.llm.near_dedup import drop_near_duplicates
from staytrace.llm.quality_rules import filter_by_quality
from staytrace.llm.queries import packing_layout
from staytrace.llm.steps import store


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and keep the documents in a recognised language."""
    return filter_by_language(docs, train_language_model(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the minimum length, repetition and per-language perplexity filters."""
    return filter_by_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per document segment."""
    return packing_layout(docs)


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = store(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
