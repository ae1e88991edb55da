"""Filter the front-end log to relevant lines and classify them by message type.

Types are not mutually exclusive: a line can count as both a request and a booking line.
Every ``logs_df`` parameter accepts either raw lines or the output of :func:`parse_messages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staytrace.functions import fields, markers
from staytrace.operators.extract import (
    FLAGS,
    KEY,
    flag_condition,
    select_fields,
    with_fields,
)

KINDS = ("is_request", "is_response", "is_booking")
ENVELOPE = (
    "simple_info",
    *KEY,
    "office_id",
    "organization",
    "country",
    *fields.SAP,
    "sign_value",
    "generate_time",
)
BODY = (
    *fields.GUESTS,
    *fields.STAY,
    *fields.PROPERTY,
    *fields.CONFIRMATION,
    "hotels",
    "rooms",
)
LIST_METRICS = (
    "hotel_count",
    "room_count",
    "open_rooms",
    "closed_rooms",
    "lowest_price",
)
STORED_FIELDS = (*FLAGS, *ENVELOPE, *BODY, *LIST_METRICS, "time", "fingerprint")


def select_messages(logs_df: DataFrame) -> DataFrame:
    """Filter to availability requests, availability responses and booking lines.

    A DataFrame that has all three message type flags is assumed to be filtered already.
    """
    if set(KINDS) <= set(logs_df.columns):
        return logs_df
    return logs_df.filter(markers.is_message(col("line")))


def route_messages(messages_df: DataFrame) -> DataFrame:
    """Add the three independent flags ``is_request``, ``is_response`` and ``is_booking``."""
    return with_fields(messages_df, *KINDS)


def classify_requests(requests_df: DataFrame) -> DataFrame:
    """Add ``is_single``: whether the request specifies exactly one hotel."""
    return with_fields(requests_df, "is_single")


def remaining_requests(requests_df: DataFrame) -> DataFrame:
    """Filter to requests for a city, an area, multiple hotels or no hotel. Duplicates are kept."""
    return requests_df.filter(~flag_condition(requests_df, "is_single"))


def sellable_responses(responses_df: DataFrame) -> DataFrame:
    """Filter to responses with a room list and at least one room for sale."""
    return responses_df.filter(flag_condition(responses_df, "is_sellable"))


def complete_responses(responses_df: DataFrame) -> DataFrame:
    """Filter to responses with a complete hotel list and stay dates."""
    return responses_df.filter(flag_condition(responses_df, "is_complete"))


def filter_messages_by_flags(logs_df: DataFrame, *flags: str) -> DataFrame:
    """Return the messages for which all the given flags are true."""
    messages_df = select_messages(logs_df)
    for flag in flags:
        messages_df = messages_df.filter(flag_condition(logs_df, flag))
    return messages_df


def request_lines(logs_df: DataFrame) -> DataFrame:
    """Return all availability requests, single-hotel or otherwise."""
    return filter_messages_by_flags(logs_df, "is_request")


def single_request_lines(logs_df: DataFrame) -> DataFrame:
    """Return the requests that specify exactly one hotel."""
    return filter_messages_by_flags(logs_df, "is_single")


def response_lines(logs_df: DataFrame) -> DataFrame:
    """Return the availability responses."""
    return filter_messages_by_flags(logs_df, "is_response")


def booking_lines(logs_df: DataFrame) -> DataFrame:
    """Return booking, modification and cancellation lines. These are always messages, so no prefilter is needed."""
    return logs_df.filter(flag_condition(logs_df, "is_booking"))


def distinct_lines(messages_df: DataFrame) -> DataFrame:
    """Deduplicate identical lines and drop ``fingerprint``. Expects that column plus other fields derived from the line."""
    return messages_df.distinct().drop("fingerprint")


def parse_messages(logs_df: DataFrame) -> DataFrame:
    """Parse all flags and text fields so the messages can be stored once and queried repeatedly."""
    return with_fields(select_messages(logs_df), *STORED_FIELDS)


def parsed_messages(logs_df: DataFrame) -> DataFrame:
    """Return one row per message with its type flags, correlation key and envelope fields."""
    return select_fields(
        select_messages(logs_df), "line_id", *KINDS, "is_single", *ENVELOPE
    )
