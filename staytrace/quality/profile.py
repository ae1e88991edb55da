"""Log profiling: traffic composition, field completeness and delivery health per node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, length, lit

from staytrace.functions.aggregates import sum_if
from staytrace.functions.fields import PLACEHOLDERS, SERVICE
from staytrace.functions.markers import is_message
from staytrace.functions.times import to_seconds
from staytrace.operators.extract import extract_service_metadata, select_fields
from staytrace.operators.messages import select_messages
from staytrace.plans import exports
from staytrace.runtime import materialize
from staytrace.scale.joins import union_by_name
from staytrace.scale.ranks import exact_percentiles, top_per_group

PROFILED_EXPORTS = {
    "single_requests": exports.single_requests,
    "multi_requests": exports.multi_requests,
    "room_offers": exports.room_offers,
    "hotel_offers": exports.hotel_offers,
    "booking_events": exports.booking_events,
}


def service_traffic_mix(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, message counts, and declared and logged lengths per service and echo token."""
    return (
        extract_service_metadata(lines.select("line"))
        .groupBy(*SERVICE)
        .agg(
            count("*").alias("lines"),
            count_if(is_message(col("line"))).alias("messages"),
            F.sum(coalesce("message_length", lit(0))).alias("declared_length"),
            F.sum(length("line")).alias("logged_length"),
        )
    )


def field_completeness(logs: DataFrame) -> DataFrame:
    """Count rows, placeholders, empty values and distinct known values per export and field.

    A log format change shows up here as an increase in placeholders.
    """
    messages = materialize(exports.export_fields(logs))
    unpivoted = union_by_name(
        *(
            _unpivot_export(name, export_fn(messages).drop("request_kind"))
            for name, export_fn in PROFILED_EXPORTS.items()
        )
    )
    placeholders = [
        f"{field}={value}" for field, values in PLACEHOLDERS.items() for value in values
    ]
    is_placeholder = concat_ws("=", "field_name", "value").isin(placeholders)
    is_empty = col("value") == ""
    return (
        unpivoted.groupBy("output_name", "field_name", "value")
        .agg(count("value").alias("rows"))
        .groupBy("output_name", "field_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            sum_if(is_placeholder, "rows").alias("placeholder_rows"),
            sum_if(is_empty, "rows").alias("empty_rows"),
            count_if(~is_placeholder & ~is_empty).alias("known_values"),
        )
    )


def _unpivot_export(output_name: str, export_df: DataFrame) -> DataFrame:
    """Unpivot an export to one row per cell, adding an uncounted null row so that empty exports are still reported."""
    null_row = export_df.sparkSession.range(1, numPartitions=1).select()
    unpivoted = union_by_name(export_df, null_row).unpivot(
        [], export_df.columns, "field_name", "value"
    )
    return unpivoted.withColumn("output_name", lit(output_name))


def node_delivery_health(logs: DataFrame) -> DataFrame:
    """Compute total, duplicate and late message counts and the median lag per node and delivery day."""
    group_cols = ["node", "delivery_day"]
    parsed = select_fields(
        select_messages(logs),
        "line_id",
        "node",
        "delivered_at",
        "second",
        "is_late",
        "fingerprint",
    )
    messages = materialize(
        parsed.select(
            coalesce("node", lit("unknown")).alias("node"),
            col("delivered_at").cast("date").alias("delivery_day"),
            (to_seconds(col("delivered_at")) - col("second")).alias("lag"),
            "line_id",
            "is_late",
            "fingerprint",
        )
    )
    deduplicated = top_per_group(messages, ["fingerprint"], ["line_id"], 1).select(
        *group_cols, "place"
    )
    counts = (
        union_by_name(messages.select(*group_cols, "is_late"), deduplicated)
        .groupBy(*group_cols)
        .agg(
            count("is_late").alias("messages"),
            (count("is_late") - count("place")).alias("repeats"),
            count_if("is_late").alias("late_messages"),
        )
    )
    return counts.join(
        exact_percentiles(messages, group_cols, "lag", {"median_lag_seconds": 50}),
        group_cols,
        "left",
    )
