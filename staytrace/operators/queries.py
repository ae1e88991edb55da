"""Standalone queries that run each operator against the archive tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staytrace.operators import blobs, correlate, extract, messages, reports
from staytrace.operators.extract import KEY, select_fields
from staytrace.plans import exports
from staytrace.sources.archive import frontend_logs, report_logs, reservation_blobs
from staytrace.sources.replay import stage_numbered_dump
from staytrace.sources.text import scan_numbered_blobs


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return frontend_logs(spark, data_dir).select("line_id", "line")


def _blob_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reservation_blobs(spark, data_dir).select("blob_id", "line")


def _report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_logs(spark, data_dir).select("report_id", "line")


def select_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request, response and booking lines of the log."""
    return messages.select_messages(_lines(spark, data_dir))


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type flags of each message."""
    return messages.route_messages(select_messages(spark, data_dir)).drop("line")


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request specifies exactly one hotel."""
    return messages.classify_requests(
        messages.request_lines(_lines(spark, data_dir))
    ).drop("line")


def remaining_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all request lines except single-hotel requests."""
    return messages.remaining_requests(messages.request_lines(_lines(spark, data_dir)))


def _response_keys(lines_df: DataFrame) -> DataFrame:
    return select_fields(messages.response_lines(lines_df), "line_id", *KEY)


def single_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line ID and correlation key of each response to a single-hotel request."""
    lines_df = _lines(spark, data_dir)
    return correlate.single_responses(
        _response_keys(lines_df), messages.single_request_lines(lines_df)
    )


def multi_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line ID and correlation key of each response with no matching single-hotel request."""
    lines_df = _lines(spark, data_dir)
    return correlate.multi_responses(
        _response_keys(lines_df), messages.single_request_lines(lines_df)
    )


def sellable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line ID and correlation key of each single-hotel response with rooms for sale."""
    lines_df = _lines(spark, data_dir)
    sellable_df = _response_keys(messages.sellable_responses(lines_df))
    return correlate.single_responses(
        sellable_df, messages.single_request_lines(lines_df)
    )


def complete_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line ID and correlation key of each multi-hotel response with a complete hotel list."""
    lines_df = _lines(spark, data_dir)
    complete_df = _response_keys(messages.complete_responses(lines_df))
    return correlate.multi_responses(
        complete_df, messages.single_request_lines(lines_df)
    )


def extract_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``simple_info``, ``dcx_id`` and ``seq_nb`` from each message's prefix."""
    return extract.extract_correlation(select_messages(spark, data_dir)).drop("line")


def extract_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the event time of each message as a string."""
    return extract.extract_event_time(select_messages(spark, data_dir)).drop("line")


def extract_point_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the office, organization, country and sign-in from each message."""
    return extract.extract_point_of_sale(select_messages(spark, data_dir)).drop("line")


def extract_sap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sales channel from each message."""
    return extract.extract_sap(select_messages(spark, data_dir)).drop("line")


def extract_stay_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stay dates and weekdays from each response."""
    return extract.extract_stay_dates(
        messages.response_lines(_lines(spark, data_dir))
    ).drop("line")


def extract_guest_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the guest count from each request."""
    return extract.extract_guest_count(
        messages.request_lines(_lines(spark, data_dir))
    ).drop("line")


def extract_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the chain and confirmation number from each booking line."""
    return extract.extract_confirmation(
        messages.booking_lines(_lines(spark, data_dir))
    ).drop("line")


def service_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the declared length, service and echo token from every line, including non-message lines."""
    return extract.extract_service_metadata(_lines(spark, data_dir)).drop("line")


def explode_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response with a complete hotel list into one row per hotel fragment."""
    return extract.explode_hotels(
        messages.complete_responses(messages.response_lines(_lines(spark, data_dir)))
    )


def explode_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response with rooms for sale into one row per room fragment."""
    return extract.explode_rooms(
        messages.sellable_responses(messages.response_lines(_lines(spark, data_dir)))
    )


def extract_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city, property and chain from each hotel fragment."""
    return extract.extract_property(explode_hotels(spark, data_dir), "hotel").drop(
        "hotel"
    )


def extract_room_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the booking, room and rate codes from each room fragment."""
    return extract.extract_room_codes(explode_rooms(spark, data_dir)).drop("room")


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its type flags, correlation key and envelope fields."""
    return messages.parsed_messages(frontend_logs(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rows of both request exports."""
    return exports.distinct_rows(
        exports.request_rows(messages.request_lines(_lines(spark, data_dir)))
    )


def parse_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each blob into nested columns."""
    nested_columns = [
        f"record.{key}"
        for key in ("chain_code", "property_city", "property_code", "image")
    ]
    return blobs.parse_blobs(_blob_lines(spark, data_dir)).select(
        "blob_id", "parsed", *nested_columns
    )


def flat_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blob's ID, ``parsed`` flag and nine flattened columns, read from staged text files."""
    dump_df = scan_numbered_blobs(
        spark, stage_numbered_dump(_blob_lines(spark, data_dir))
    )
    return blobs.parse_transactions(dump_df).select(
        "blob_id", "parsed", *blobs.FLAT_COLUMNS
    )


def flatten_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each blob into nine columns."""
    return blobs.flatten_blobs(blobs.parse_blobs(_blob_lines(spark, data_dir))).select(
        *blobs.FLAT_COLUMNS
    )


def sold_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blob ID and flattened columns of each sell transaction."""
    return blobs.sold_blobs(flat_blobs(spark, data_dir)).drop("parsed")


def match_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join blobs of all transaction types to booking events on confirmation number."""
    events_df = exports.booking_events(frontend_logs(spark, data_dir))
    return blobs.match_bookings(flat_blobs(spark, data_dir).drop("parsed"), events_df)


def report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each report line into its header, property and room sections."""
    return reports.report_sections(_report_lines(spark, data_dir)).drop("line")


def report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 13 header fields from each report line."""
    return reports.report_headers(report_sections(spark, data_dir)).select(
        "report_id", *reports.HEADER_FIELDS
    )


def report_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the service name from each report line."""
    return reports.report_services(_report_lines(spark, data_dir)).drop("line")
