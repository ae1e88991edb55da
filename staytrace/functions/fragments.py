"""Helpers for splitting a log line into repeated fragments: hotels, rooms and report sections."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    lit,
    regexp_replace,
    split,
    split_part,
    substring_index,
    when,
)

from staytrace.functions import markers


def pieces(text: Column, delimiter: str) -> Column:
    """Split ``text`` on ``delimiter`` and drop trailing empty fragments, always keeping the first fragment."""
    escaped = re.escape(delimiter)
    # The lookbehind matches consecutive delimiters only from the first one, which keeps the search linear.
    trailing_pattern = f"{escaped}(?<!{escaped}{escaped})(?:{escaped})*+\\z"
    trimmed = when(
        text.endswith(delimiter), regexp_replace(text, trailing_pattern, "")
    ).otherwise(text)
    return split(trimmed, escaped)


def hotel_list(line: Column) -> Column:
    """Return the text from the start of the line up to the hotel list's closing tag."""
    return substring_index(line, markers.HOTEL_LIST_END, 1)


def hotel_pieces(hotels: Column) -> Column:
    """Split into one fragment per hotel. An empty list or text after the last hotel also yields a fragment."""
    return pieces(hotels, markers.HOTEL_END)


def room_list(line: Column) -> Column:
    """Return the text after the room list's start marker, up to any second list. Empty if there is no list."""
    start = markers.ROOM_LIST_START
    return when(line.contains(start), split_part(line, lit(start), lit(2))).otherwise(
        ""
    )


def room_pieces(rooms: Column) -> Column:
    """Split into one fragment per complete room.

    The last fragment is dropped because it is either the rest of the message or a truncated room.
    """
    fragments = pieces(rooms, markers.ROOM_END)
    return F.slice(fragments, 1, array_size(fragments) - 1)
