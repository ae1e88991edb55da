"""Helpers for reading document tables and filtering them by separately computed row keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from staytrace.llm.steps import store


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def sanitize_utf8_text() -> Column:
    """Replace invalid UTF-8 in ``text`` with U+FFFD. Spark tolerates invalid bytes, but Python does not."""
    return make_valid_utf8("text").alias("text")


def row_key(docs: DataFrame, *content_columns: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``content_columns``, since ids may be null or duplicated."""
    hash_inputs = [
        expr for name in content_columns for expr in (docs[name], docs[name].isNull())
    ]
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(*hash_inputs).alias("content")
    )


def exclude_rows_by_key(
    docs: DataFrame, key: Column, excluded_df: DataFrame
) -> DataFrame:
    """Drop the ``docs`` whose ``key`` is a ``row_key`` in ``excluded_df``. Only a large key set shuffles the texts."""
    keys_df = store(excluded_df.select("row_key").distinct()).for_join()
    return docs.join(keys_df, key == keys_df["row_key"], "left_anti")


def select_one_row_per_key(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one matching row of ``docs`` for each ``row_key`` in ``keys_df``."""
    temp_column = f"key_{uuid.uuid4().hex}"
    matched_df = docs.join(keys_df, key == keys_df["row_key"], "left_semi")
    return (
        matched_df.withColumn(temp_column, key)
        .dropDuplicates([temp_column])
        .drop(temp_column)
    )
