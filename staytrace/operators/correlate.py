"""Correlate responses with requests on the join key (``dcx_id``, ``seq_nb``).

Only the request indicates whether a response belongs to a single-hotel search. The join has no time
bound and placeholders match like any other value, so all messages without a key fall on two very hot keys.
Those two are always salted, and other hot keys are split when Spark detects the skew. The request side is
reduced to one row per key first. Drop ``line`` from the responses beforehand to keep the shuffle small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from staytrace.functions.fields import NO_SEQUENCE, PLACEHOLDERS
from staytrace.operators.extract import KEY, select_fields, with_fields
from staytrace.scale.joins import salted_lookup


def distinct_keys(messages_df: DataFrame) -> DataFrame:
    """Return the distinct correlation keys in ``messages_df``."""
    return select_fields(messages_df, *KEY).distinct()


def _join_on_key(responses_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    is_missing_key = col("dcx_id").isin(*PLACEHOLDERS["dcx_id"]) & (
        col("seq_nb") == NO_SEQUENCE
    )
    return salted_lookup(
        with_fields(responses_df, *KEY), lookup_df, KEY, is_missing_key, how
    )


def single_responses(
    responses_df: DataFrame, single_requests_df: DataFrame
) -> DataFrame:
    """Return responses whose key matches a single-hotel request. Duplicate requests do not cause fan-out."""
    return _join_on_key(responses_df, distinct_keys(single_requests_df), "left_semi")


def multi_responses(
    responses_df: DataFrame, single_requests_df: DataFrame
) -> DataFrame:
    """Return responses with no matching single-hotel request, including those whose request was never logged."""
    return _join_on_key(responses_df, distinct_keys(single_requests_df), "left_anti")


def route_responses(responses_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Flag whether the key matches any request (``has_request``) and any single-hotel request (``answers_single``)."""
    request_flags_df = (
        select_fields(requests_df, *KEY, "is_single")
        .groupBy(*KEY)
        .agg(F.max("is_single").alias("answers_single"))
    )
    return _join_on_key(responses_df, request_flags_df, "left").withColumns(
        {
            "has_request": col("answers_single").isNotNull(),
            "answers_single": coalesce("answers_single", lit(False)),
        }
    )
