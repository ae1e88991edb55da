"""Extract named fields from a DataFrame of log lines.

Jobs request the fields they need by name, and existing columns are not recomputed. The same job can
therefore run on raw lines, where it parses only the requested fields, or on the stored message table,
where it reads a few Parquet columns and skips the raw text entirely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    concat_ws,
    datediff,
    lit,
    nullif,
    posexplode,
    replace,
    sha2,
    struct,
    substring_index,
    transform,
    unhex,
    when,
)

from staytrace.functions import fields, fragments, markers, times
from staytrace.scale.projection import compute_once

KEY = ("dcx_id", "seq_nb")
# Codegen puts a step's extractions in one Java method, and the JVM does not JIT-compile methods over 8,000 bytes.
_FIELDS_PER_STEP = 8


class _ColumnSpec(NamedTuple):
    """Expression builder and input columns for a derived column."""

    build: Callable[..., Column]
    inputs: tuple[str, ...] = ("line",)


def _contains(marker: str) -> _ColumnSpec:
    return _ColumnSpec(lambda line: line.contains(marker))


def _text_before(marker: str) -> _ColumnSpec:
    return _ColumnSpec(lambda line: substring_index(line, marker, 1))


def _text_if_contains(marker: str) -> _ColumnSpec:
    return _ColumnSpec(lambda line: when(line.contains(marker), line).otherwise(""))


def _field_spec(field: fields.RegexField, leading_text_col: str) -> _ColumnSpec:
    return _ColumnSpec(field.find_in_line, (leading_text_col, "line"))


def _field_group_specs(
    field_group: Mapping[str, fields.RegexField], text: str
) -> dict[str, _ColumnSpec]:
    return {
        name: _ColumnSpec(field.find, (text,)) for name, field in field_group.items()
    }


def _extract_fields(
    piece: Column, field_group: Mapping[str, fields.RegexField]
) -> list[Column]:
    return [field.find(piece).alias(name) for name, field in field_group.items()]


def _parse_hotel(piece: Column) -> Column:
    return struct(*_extract_fields(piece, fields.PROPERTY))


def _parse_room(piece: Column) -> Column:
    return struct(
        *_extract_fields(piece, fields.ROOM),
        piece.contains(markers.FOR_SALE).alias("is_open"),
    )


def _min_available_price(piece: Column) -> Column:
    nightly_prices = fields.NIGHT_PRICE.find_all(piece).cast("array<double>")
    return when(piece.contains(markers.FOR_SALE), array_min(nightly_prices))


def _count_rooms_with_marker(marker: str) -> _ColumnSpec:
    return _ColumnSpec(
        lambda rooms: array_size(F.filter(rooms, lambda room: room.contains(marker))),
        ("room_pieces",),
    )


def _digest(*texts: Column) -> Column:
    return unhex(sha2(concat_ws(",", *texts), 256))


def _parse_timestamp(text: Column) -> Column:
    return when(text != fields.LOG_TIME.placeholder, times.parse_timestamp(text))


# Cheap string predicates. Filters on them can be pushed down to the scan.
_FLAG_SPECS = {
    "is_request": _contains(markers.REQUEST),
    "is_response": _contains(markers.RESPONSE),
    "is_booking": _contains(markers.BOOKING),
    "is_single": _ColumnSpec(markers.is_single_request),
    "is_sellable": _ColumnSpec(markers.is_sellable),
    "is_complete": _ColumnSpec(markers.is_complete),
    "opens_rooms": _contains(markers.ROOM_LIST_START),
    "closes_rooms": _contains(markers.ROOM_LIST_END),
    "opens_hotels": _contains(markers.HOTEL_START),
    "closes_hotels": _contains(markers.HOTEL_LIST_END),
}

_COLUMN_SPECS = {
    **_FLAG_SPECS,
    # Narrow the regex input: substrings to search first, and an empty string for lines that cannot match.
    "envelope": _text_before(markers.BODY_START),
    "heading": _text_before(markers.TIME_SPAN_END),
    "confirmation_text": _text_if_contains(markers.CONFIRMATION_START),
    # String fields, with placeholders for missing values.
    "prefix": _field_spec(fields.PREFIX, "envelope"),
    "simple_info": _ColumnSpec(fields.simple_info, ("prefix",)),
    "dcx_id": _ColumnSpec(fields.conversation_id, ("prefix",)),
    "seq_nb": _ColumnSpec(fields.sequence_number, ("prefix",)),
    "logged_time": _field_spec(fields.LOG_TIME, "envelope"),
    "generate_time": _ColumnSpec(
        lambda text: replace(text, lit("/"), lit("-")), ("logged_time",)
    ),
    "declared_length": _field_spec(fields.DECLARED_LENGTH, "envelope"),
    "message_length": _ColumnSpec(
        lambda digits: digits.try_cast("int"), ("declared_length",)
    ),
    "sap_element": _field_spec(fields.SAP_ELEMENT, "envelope"),
    **{
        name: _field_spec(field, "envelope")
        for name, field in fields.POINT_OF_SALE.items()
    },
    **{
        name: _field_spec(field, "heading")
        for name, field in (fields.SERVICE | fields.STAY | fields.PROPERTY).items()
    },
    **_field_group_specs(fields.SAP, "sap_element"),
    **_field_group_specs(fields.GUESTS, "line"),
    **_field_group_specs(fields.CONFIRMATION, "confirmation_text"),
    # Hotels are parsed only if the hotel list has its end marker; rooms are parsed from any room list.
    "hotel_list": _ColumnSpec(
        lambda line, has_end_marker: when(has_end_marker, fragments.hotel_list(line)),
        ("line", "closes_hotels"),
    ),
    "hotel_pieces": _ColumnSpec(fragments.hotel_pieces, ("hotel_list",)),
    "hotels": _ColumnSpec(
        lambda hotel_fragments: transform(hotel_fragments, _parse_hotel),
        ("hotel_pieces",),
    ),
    "room_list": _ColumnSpec(fragments.room_list),
    "room_pieces": _ColumnSpec(fragments.room_pieces, ("room_list",)),
    "rooms": _ColumnSpec(
        lambda room_fragments: transform(room_fragments, _parse_room), ("room_pieces",)
    ),
    "hotel_count": _ColumnSpec(array_size, ("hotel_pieces",)),
    "room_count": _ColumnSpec(array_size, ("room_pieces",)),
    "open_rooms": _count_rooms_with_marker(markers.FOR_SALE),
    "closed_rooms": _count_rooms_with_marker(markers.CLOSED_OUT),
    "lowest_price": _ColumnSpec(
        lambda room_fragments: array_min(
            transform(room_fragments, _min_available_price)
        ),
        ("room_pieces",),
    ),
    # Typed columns, null if the source string is missing or invalid.
    "time": _ColumnSpec(_parse_timestamp, ("generate_time",)),
    "second": _ColumnSpec(times.to_seconds, ("time",)),
    "day": _ColumnSpec(lambda timestamp: timestamp.cast("date"), ("time",)),
    "is_late": _ColumnSpec(times.is_late, ("time", "delivered_at")),
    "checkin": _ColumnSpec(times.real_date, ("checkin_date",)),
    "checkout": _ColumnSpec(times.real_date, ("checkout_date",)),
    "nights": _ColumnSpec(times.valid_nights, ("checkin", "checkout")),
    "lead_days": _ColumnSpec(datediff, ("checkin", "day")),
    "guests": _ColumnSpec(
        lambda count: nullif(count.cast("int"), lit(-1)), ("guest_count",)
    ),
    # Hashes for deduplication: one of the full line, and one of the export columns shared by its offers.
    "fingerprint": _ColumnSpec(_digest),
    "offer_context": _ColumnSpec(
        _digest, (*fields.POINT_OF_SALE, *fields.SAP, *fields.STAY, "generate_time")
    ),
}

FLAGS = tuple(_FLAG_SPECS)
# Higher-order array functions disable codegen for their step, so these columns share a separate final step.
_PER_FRAGMENT_COLUMNS = {
    name
    for name, spec in _COLUMN_SPECS.items()
    if spec.inputs in (("hotel_pieces",), ("room_pieces",))
}


@cache
def _build_expression(name: str) -> Column:
    spec = _COLUMN_SPECS[name]
    return spec.build(*map(col, spec.inputs))


def _resolve_missing_columns(
    field_names: Iterable[str], existing_columns: list[str]
) -> list[str]:
    """Return the requested columns that are missing, plus their missing dependencies, in dependency order."""
    missing_columns = []
    for name in field_names:
        if name not in existing_columns:
            if name not in _COLUMN_SPECS:
                raise ValueError(
                    f"column {name!r} is needed, but the table has only {existing_columns}"
                )
            missing_columns += [
                *_resolve_missing_columns(_COLUMN_SPECS[name].inputs, existing_columns),
                name,
            ]
    return list(dict.fromkeys(missing_columns))


def select_fields(df: DataFrame, *field_names: str) -> DataFrame:
    """Select the requested fields, computing any that are missing from ``df``. Never shuffles."""
    pending = _resolve_missing_columns(field_names, df.columns)
    if flags := [name for name in pending if name in _FLAG_SPECS]:
        df = df.withColumns({name: _build_expression(name) for name in flags})
        pending = [name for name in pending if name not in flags]
    while pending:
        ready = [
            name
            for name in pending
            if set(_COLUMN_SPECS[name].inputs).isdisjoint(pending)
        ]
        ready = [name for name in ready if name not in _PER_FRAGMENT_COLUMNS][
            :_FIELDS_PER_STEP
        ] or ready
        df = compute_once(df, {name: _build_expression(name) for name in ready})
        pending = [name for name in pending if name not in ready]
    return df.select(*dict.fromkeys(field_names))


def with_fields(df: DataFrame, *field_names: str) -> DataFrame:
    """Append the requested fields that are missing from ``df``, keeping all existing columns."""
    return select_fields(df, *df.columns, *field_names)


def with_fields_where(df: DataFrame, condition: Column, *field_names: str) -> DataFrame:
    """Like :func:`with_fields`, but skip parsing for lines that fail ``condition`` and treat them as empty."""
    if set(field_names) <= set(df.columns):
        return df
    # A null line yields the same placeholders as an empty one, without the regex setup cost.
    masked_df = df.withColumns(
        {"_line": col("line"), "line": when(condition, col("line"))}
    )
    flags = [
        name for name in field_names if name in _FLAG_SPECS and name not in df.columns
    ]
    return (
        with_fields(masked_df, *field_names)
        .fillna(False, flags)
        .drop("line")
        .withColumnRenamed("_line", "line")
    )


def flag_condition(df: DataFrame, name: str) -> Column:
    """Return the flag's column if ``df`` has it, otherwise the equivalent predicate on the raw line."""
    return col(name) if name in df.columns else _build_expression(name)


def extract_correlation(messages_df: DataFrame) -> DataFrame:
    """Add ``simple_info`` and the correlation key (``dcx_id``, ``seq_nb``) that joins responses to requests."""
    return with_fields(messages_df, "simple_info", *KEY)


def extract_event_time(messages_df: DataFrame) -> DataFrame:
    """Add ``generate_time``: the first timestamp in the line, as an unvalidated string without fractional seconds."""
    return with_fields(messages_df, "generate_time")


def extract_point_of_sale(messages_df: DataFrame) -> DataFrame:
    """Add the sender's office, organization, country and agent sign-in."""
    return with_fields(messages_df, *fields.POINT_OF_SALE)


def extract_sap(messages_df: DataFrame) -> DataFrame:
    """Add the sales channel's name, type and product, from the first well-formed SAP element."""
    return with_fields(messages_df, *fields.SAP)


def extract_stay_dates(responses_df: DataFrame) -> DataFrame:
    """Add the check-in and check-out dates and weekdays as raw strings."""
    return with_fields(responses_df, *fields.STAY)


def extract_guest_count(requests_df: DataFrame) -> DataFrame:
    """Add ``guest_count``: the first count in the request. Multiple counts are not summed."""
    return with_fields(requests_df, *fields.GUESTS)


def extract_confirmation(bookings_df: DataFrame) -> DataFrame:
    """Add the chain and confirmation number of the first well-formed RCI segment."""
    return with_fields(bookings_df, *fields.CONFIRMATION)


def extract_service_metadata(lines_df: DataFrame) -> DataFrame:
    """Add the declared length (0 if missing, null if invalid), service name, service ID and echo token."""
    return with_fields(lines_df, "message_length", *fields.SERVICE)


def extract_property(df: DataFrame, source_col: str = "line") -> DataFrame:
    """Add the first city, property and chain codes in ``source_col``, which holds a full line or a hotel fragment."""
    return compute_once(
        df,
        {name: field.find(col(source_col)) for name, field in fields.PROPERTY.items()},
    )


def extract_room_codes(rooms_df: DataFrame, source_col: str = "room") -> DataFrame:
    """Add the booking code, room type, room code and first rate code from the room fragment in ``source_col``."""
    return compute_once(
        rooms_df,
        {name: field.find(col(source_col)) for name, field in fields.ROOM.items()},
    )


def explode_hotels(responses_df: DataFrame) -> DataFrame:
    """Explode to one row per hotel fragment, replacing ``line`` with a 1-based ``position`` and the ``hotel`` text."""
    return _explode_fragments(
        responses_df, fragments.hotel_list, fragments.hotel_pieces, "hotel"
    )


def explode_rooms(responses_df: DataFrame) -> DataFrame:
    """Explode to one row per complete room fragment, replacing ``line`` with a 1-based ``position`` and the ``room`` text."""
    return _explode_fragments(
        responses_df, fragments.room_list, fragments.room_pieces, "room"
    )


def _explode_fragments(
    responses_df: DataFrame, extract_list: Callable, split_list: Callable, name: str
) -> DataFrame:
    lists_df = compute_once(responses_df, {"_list": extract_list(col("line"))})
    exploded_df = lists_df.select(
        "*", posexplode(split_list(col("_list"))).alias("position", name)
    )
    return exploded_df.withColumn("position", col("position") + 1).drop("line", "_list")
