"""Select the source responses of the two offer exports, for jobs that need only a subset of their fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from staytrace.functions.fields import PROPERTY
from staytrace.operators.correlate import (
    multi_responses,
    route_responses,
    single_responses,
)
from staytrace.operators.extract import KEY, flag_condition, select_fields
from staytrace.operators.messages import (
    complete_responses,
    response_lines,
    sellable_responses,
    single_request_lines,
)


def room_offer_responses(logs_df: DataFrame, *field_names: str) -> DataFrame:
    """Return the correlation key and requested fields of each response with room offers. Duplicates are kept."""
    responses_df = select_fields(
        sellable_responses(response_lines(logs_df)), *KEY, *field_names, "room_count"
    )
    return single_responses(
        responses_df.filter(col("room_count") > 0).drop("room_count"),
        single_request_lines(logs_df),
    )


def hotel_offer_responses(logs_df: DataFrame, *field_names: str) -> DataFrame:
    """Return the correlation key and requested fields of each response with hotel offers. Duplicates are kept."""
    responses_df = select_fields(
        complete_responses(response_lines(logs_df)), *KEY, *field_names
    )
    return multi_responses(responses_df, single_request_lines(logs_df))


def offered_rooms(logs_df: DataFrame, *field_names: str) -> DataFrame:
    """Return one row per room offer with its room codes, key and requested response fields. Duplicates are kept."""
    return (
        room_offer_responses(logs_df, *field_names, "rooms")
        .select(*KEY, *field_names, inline("rooms"))
        .drop("is_open")
    )


def listed_hotels(logs_df: DataFrame, *field_names: str) -> DataFrame:
    """Return one row per hotel offer with its hotel codes, key and requested response fields. Duplicates are kept."""
    return hotel_offer_responses(logs_df, *field_names, "hotels").select(
        *KEY, *field_names, inline("hotels")
    )


def offered_hotels(logs_df: DataFrame, *field_names: str) -> DataFrame:
    """Return the hotels of both offer exports in one pass, distinguished by ``answers_single``. Duplicates are kept."""
    responses_df = response_lines(logs_df).filter(
        flag_condition(logs_df, "is_sellable") | flag_condition(logs_df, "is_complete")
    )
    parsed_df = select_fields(
        responses_df,
        *KEY,
        *field_names,
        *PROPERTY,
        "is_sellable",
        "room_count",
        "is_complete",
        "hotels",
    )
    hotels_if_single = when(
        col("is_sellable") & (col("room_count") > 0), array(struct(*PROPERTY))
    )
    hotels_if_multi = when(col("is_complete"), col("hotels"))
    candidates_df = parsed_df.select(
        *KEY,
        *field_names,
        hotels_if_single.alias("as_single"),
        hotels_if_multi.alias("as_multi"),
    )
    selected_hotels = when(col("answers_single"), col("as_single")).otherwise(
        col("as_multi")
    )
    return route_responses(candidates_df, single_request_lines(logs_df)).select(
        *KEY, *field_names, "answers_single", inline(selected_hotels)
    )
