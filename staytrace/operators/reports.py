"""Parse the back-end report log: ``time STAT [PFX: key] 1|header|property|room|room...``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    col,
    get,
    regexp_replace,
    split,
    when,
)

from staytrace.functions import fields, fragments, times
from staytrace.scale.projection import compute_once

# Regex marking the start of a report's content, and the comma-separated header fields in order.
CONTENT_START = r"\]\s1\|"
HEADER_FIELDS = (
    "service_name",
    "transaction_date",
    "response_time",
    "office_id",
    "atid",
    "channel",
    "sub_channel",
    "length_of_stay",
    "checkin_date",
    "occupancy",
    "providers",
    "requested_rate_codes",
    "property_count",
)

_SECONDS = r"\A[0-9]+(\.[0-9]+)?\z"
_COMPACT_TIME = r"\A([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})([0-9]{2})([0-9]{2})\z"


def report_sections(lines_df: DataFrame) -> DataFrame:
    """Add ``header``, ``property`` and the ``room_stays`` array. All are null if the line is not a report."""
    content_df = compute_once(
        lines_df, {"content": get(split("line", CONTENT_START, 3), 1)}
    )
    sections = col("sections")
    return compute_once(
        content_df, {"sections": fragments.pieces(col("content"), "|")}
    ).select(
        *lines_df.columns,
        get(sections, 0).alias("header"),
        get(sections, 1).alias("property"),
        F.slice(sections, 3, array_size(sections)).alias("room_stays"),
    )


def report_headers(sections_df: DataFrame) -> DataFrame:
    """Add the 13 header fields as unvalidated strings. Missing trailing fields are null."""
    values_df = compute_once(sections_df, {"values": split("header", ",")})
    return values_df.select(
        *sections_df.columns,
        *(get("values", index).alias(name) for index, name in enumerate(HEADER_FIELDS)),
    )


def report_services(lines_df: DataFrame) -> DataFrame:
    """Add ``service``: the first service name anywhere in the line, with its sampling or crawling suffix."""
    return compute_once(lines_df, {"service": fields.REPORT_SERVICE.find(col("line"))})


def typed_reports(lines_df: DataFrame) -> DataFrame:
    """Parse the header fields and add ``seconds`` and ``report_time`` (null if invalid) and the distinct ``rate_codes``."""
    raw_timestamp = col("transaction_date")
    duration = col("response_time")
    formatted_timestamp = regexp_replace(
        raw_timestamp, _COMPACT_TIME, "$1-$2-$3 $4:$5:$6"
    )
    return compute_once(
        report_headers(report_sections(lines_df)),
        {
            "seconds": when(duration.rlike(_SECONDS), duration.try_cast("double")),
            "report_time": when(
                raw_timestamp.rlike(_COMPACT_TIME),
                times.parse_timestamp(formatted_timestamp),
            ),
            "rate_codes": array_remove(
                array_distinct(split("requested_rate_codes", "-")), ""
            ),
        },
    )
