"""Export table definitions. All columns are strings, in the same order as in the output files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from staytrace.functions.fields import CONFIRMATION, PROPERTY, ROOM, SAP, STAY, known
from staytrace.operators import messages
from staytrace.operators.blobs import Paths, match_bookings, sells
from staytrace.operators.correlate import multi_responses, single_responses
from staytrace.operators.extract import (
    KEY,
    flag_condition,
    select_fields,
    with_fields,
    with_fields_where,
)
from staytrace.scale.nesting import NestedArraySpec
from staytrace.scale.projection import compute_once

SINGLE_KIND = "isSingleRQ"
MULTI_KIND = "isNotSingleRQ"

_MARKET = ("office_id", "organization", "country")
_CHANNEL = (*SAP, "sign_value")
SOLD_COLUMNS = (
    "property_city",
    "property_code",
    "office_id",
    "booking_code",
    "product_code",
    "rate_code",
)

REQUEST_FIELDS = (*KEY, "guest_count", *_MARKET, *_CHANNEL, "generate_time")
REQUEST_COLUMNS = (*REQUEST_FIELDS, "request_kind")
HOTEL_OFFER_COLUMNS = (*KEY, *_MARKET, *PROPERTY, *STAY, *_CHANNEL, "generate_time")
ROOM_OFFER_COLUMNS = (
    *KEY,
    *_MARKET,
    *PROPERTY,
    *STAY,
    *_CHANNEL,
    *ROOM,
    "generate_time",
)
BOOKING_EVENT_COLUMNS = ("dcx_id", *CONFIRMATION, *_CHANNEL, "generate_time")
RESERVATION_COLUMNS = (
    "dcx_id",
    "booking_chain_code",
    *SOLD_COLUMNS,
    *_CHANNEL,
    "generate_time",
)

# Few responses share a key and timestamp, but any number can be missing them, which can cause skew.
_has_key_and_time = partial(known, *KEY, "generate_time")
ROOMS = NestedArraySpec("rooms", tuple(ROOM), _has_key_and_time)
HOTELS = NestedArraySpec("hotels", tuple(PROPERTY), _has_key_and_time)

_COMMON_FIELDS = (*messages.KINDS, *KEY, *_MARKET, *_CHANNEL, "generate_time")
_FIELDS_BY_KIND = {
    "is_request": ("is_single", "guest_count"),
    "is_booking": tuple(CONFIRMATION),
    "is_response": ("is_sellable", "is_complete", *STAY, *PROPERTY, "hotels", "rooms"),
}


def export_fields(logs: DataFrame) -> DataFrame:
    """Select the message fields used by the exports. Cache the result to build all exports from one scan."""
    return _select_fields_by_kind(messages.select_messages(logs), _FIELDS_BY_KIND)


def all_offer_fields(logs: DataFrame) -> DataFrame:
    """Like :func:`export_fields`, but limited to the room and hotel offer fields. Requests keep only their key.

    The message kind flags reflect why each message was selected, so ``is_booking`` is always false.
    """
    is_response = flag_condition(logs, "is_response")
    flags = {
        "is_single": flag_condition(logs, "is_single"),
        "is_sellable": is_response & flag_condition(logs, "is_sellable"),
        "is_complete": is_response & flag_condition(logs, "is_complete"),
    }
    flagged_df = compute_once(
        messages.select_messages(logs),
        {f"_{name}": expr for name, expr in flags.items()},
    )
    lines = flagged_df.drop(*flags).withColumnsRenamed(
        {f"_{name}": name for name in flags}
    )
    is_single_request = col("is_single")
    is_offer_response = col("is_sellable") | col("is_complete")
    kind_flags = {
        "is_request": is_single_request,
        "is_response": is_offer_response,
        "is_booking": lit(False),
    }
    keyed_df = with_fields(lines.filter(is_single_request | is_offer_response), *KEY)
    names = (*HOTEL_OFFER_COLUMNS, "hotels", "rooms")
    return (
        with_fields_where(keyed_df, is_offer_response, *names)
        .select(*flags, *names)
        .withColumns(kind_flags)
    )


def room_offer_fields(logs: DataFrame) -> DataFrame:
    """Like :func:`export_fields`, but limited to the messages and fields needed for room offers."""
    return _select_offer_fields(logs, "is_sellable", *PROPERTY, "rooms")


def hotel_offer_fields(logs: DataFrame) -> DataFrame:
    """Like :func:`export_fields`, but limited to the messages and fields needed for hotel offers."""
    return _select_offer_fields(logs, "is_complete", "hotels")


def _select_offer_fields(logs: DataFrame, offer_flag: str, *names: str) -> DataFrame:
    lines = messages.select_messages(logs).filter(
        flag_condition(logs, offer_flag) | flag_condition(logs, "is_single")
    )
    return _select_fields_by_kind(
        lines, {"is_request": ["is_single"], "is_response": [offer_flag, *STAY, *names]}
    )


def _select_fields_by_kind(
    lines: DataFrame, fields_by_kind: Mapping[str, Sequence[str]]
) -> DataFrame:
    parsed_df = with_fields(lines, *_COMMON_FIELDS)
    for kind, names in fields_by_kind.items():
        parsed_df = with_fields_where(parsed_df, col(kind), *names)
    return parsed_df.select(
        *_COMMON_FIELDS, *(name for names in fields_by_kind.values() for name in names)
    )


def distinct_rows(df: DataFrame, nesting: NestedArraySpec | None = None) -> DataFrame:
    """Deduplicate rows. Export rows include the timestamp, so otherwise identical rows a second apart are kept.

    With ``nesting``, both input and output rows are nested in arrays, which greatly reduces the shuffle size.
    """
    return nesting.distinct(df) if nesting else df.distinct()


def request_rows(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one export row per request line, with ``extra_cols`` prepended."""
    kind = when(col("is_single"), SINGLE_KIND).otherwise(MULTI_KIND)
    parsed_df = select_fields(
        messages.classify_requests(requests), *extra_cols, *REQUEST_FIELDS, "is_single"
    )
    return parsed_df.select(*extra_cols, *REQUEST_FIELDS, kind.alias("request_kind"))


def single_requests(logs: DataFrame) -> DataFrame:
    """Return requests that specify exactly one hotel. Duplicates are preserved."""
    requests = messages.single_request_lines(logs)
    return select_fields(requests, *REQUEST_FIELDS).withColumn(
        "request_kind", lit(SINGLE_KIND)
    )


def multi_requests(logs: DataFrame) -> DataFrame:
    """Return all requests other than single-hotel requests. Duplicates are preserved."""
    requests = messages.remaining_requests(messages.request_lines(logs))
    return select_fields(requests, *REQUEST_FIELDS).withColumn(
        "request_kind", lit(MULTI_KIND)
    )


def room_lists(logs: DataFrame) -> DataFrame:
    """Return one row per sellable response, with its response-level fields and ``rooms`` array."""
    return select_fields(
        messages.sellable_responses(messages.response_lines(logs)),
        *HOTEL_OFFER_COLUMNS,
        "rooms",
    )


def hotel_lists(logs: DataFrame) -> DataFrame:
    """Return one row per complete hotel list response, with its response-level fields and ``hotels`` array."""
    response_cols = [name for name in HOTEL_OFFER_COLUMNS if name not in PROPERTY]
    return select_fields(
        messages.complete_responses(messages.response_lines(logs)),
        *response_cols,
        "hotels",
    )


def room_rows(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``rooms`` into export rows, with ``extra_cols`` appended. Duplicates are preserved."""
    return ROOMS.rows(responses).select(*ROOM_OFFER_COLUMNS, *extra_cols)


def hotel_rows(responses: DataFrame) -> DataFrame:
    """Explode ``hotels`` into export rows. Duplicates are preserved."""
    return HOTELS.rows(responses).select(*HOTEL_OFFER_COLUMNS)


def room_offers(logs: DataFrame) -> DataFrame:
    """Return one row per room offered in response to a single-hotel request, including closed-out rooms.

    Complete room entries in a truncated response are still included.
    """
    return room_rows(
        distinct_rows(
            single_responses(room_lists(logs), messages.single_request_lines(logs)),
            ROOMS,
        )
    )


def hotel_offers(logs: DataFrame) -> DataFrame:
    """Return one row per hotel in responses with no matching single-hotel request. Truncated lists are skipped."""
    return hotel_rows(
        distinct_rows(
            multi_responses(hotel_lists(logs), messages.single_request_lines(logs)),
            HOTELS,
        )
    )


def booking_events(logs: DataFrame) -> DataFrame:
    """Return distinct booking confirmations with their conversation ID and channel."""
    return distinct_rows(
        select_fields(messages.booking_lines(logs), *BOOKING_EVENT_COLUMNS)
    )


def reservations(
    logs: DataFrame, blobs: DataFrame, blob_paths: Paths = None
) -> DataFrame:
    """Join sell transactions to booking events on confirmation number, returning one row per matching pair.

    The chain comes from the log and the office from the dump. Duplicate blobs produce duplicate rows.
    """
    sells_df = sells(blobs, blob_paths).select("confirmation_number", *SOLD_COLUMNS)
    return match_bookings(sells_df, booking_events(logs)).select(*RESERVATION_COLUMNS)
