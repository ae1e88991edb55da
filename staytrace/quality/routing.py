"""Diagnostics for request-response matching and the export data lost to mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    sequence,
    struct,
    substring_index,
    try_divide,
    when,
)

from staytrace.functions.aggregates import sum_if
from staytrace.functions.fields import known
from staytrace.functions.times import format_day, from_seconds
from staytrace.operators.correlate import route_responses
from staytrace.operators.extract import KEY, flag_condition, select_fields, with_fields
from staytrace.operators.messages import request_lines, response_lines, select_messages
from staytrace.plans import exports
from staytrace.runtime import materialize
from staytrace.scale.joins import lookup
from staytrace.scale.ranks import top_per_group
from staytrace.scale.timeline import as_of, bucket_index, with_previous

STEPS_PER_BUCKET = 2**15


def _when_single_response(
    single_value: Column | str, multi_value: Column | str
) -> Column:
    return when(col("answers_single"), single_value).otherwise(multi_value)


def _select_search_messages(logs: DataFrame, *field_names: str) -> DataFrame:
    """Select requests and responses with their key, message type flags and the given fields."""
    lines = select_messages(logs).filter(
        flag_condition(logs, "is_request") | flag_condition(logs, "is_response")
    )
    return select_fields(
        lines, *KEY, "is_request", "is_response", "is_single", *field_names
    )


def response_routing(logs: DataFrame) -> DataFrame:
    """Return each response's export branch, outcome and number of exported rooms or hotels."""
    responses = select_fields(
        response_lines(logs),
        "line_id",
        *KEY,
        "is_sellable",
        "is_complete",
        "room_count",
        "hotel_count",
    )
    outcome = _when_single_response(
        when(~col("is_sellable"), "not_sellable")
        .when(col("room_count") == 0, "no_rooms")
        .otherwise("exported"),
        when(~col("is_complete"), "incomplete").otherwise("exported"),
    )
    offer_count = when(
        outcome == "exported",
        _when_single_response(col("room_count"), col("hotel_count")),
    ).otherwise(0)
    return route_responses(responses, request_lines(logs)).select(
        "line_id",
        _when_single_response("single", "multi").alias("branch"),
        "has_request",
        outcome.alias("outcome"),
        offer_count.alias("pieces"),
    )


def search_exchanges(logs: DataFrame) -> DataFrame:
    """Return request and response counts, latency and match status for each known key."""
    request_time = col("asked")
    response_time = col("answered")
    status = (
        when(col("responses") == 0, "unanswered")
        .when(col("requests") == 0, "orphan")
        .otherwise("answered")
    )
    return (
        _select_search_messages(logs, "second")
        .filter(known("dcx_id"))
        .groupBy(*KEY)
        .agg(
            count_if("is_request").alias("requests"),
            count_if("is_response").alias("responses"),
            F.max("is_single").alias("is_single"),
            F.min(when(col("is_request"), col("second"))).alias("asked"),
            F.min(when(col("is_response"), col("second"))).alias("answered"),
        )
        .withColumns(
            {
                "requested_at": from_seconds(request_time),
                "answered_at": from_seconds(response_time),
                "wait_seconds": response_time - request_time,
                "status": status,
            }
        )
        .drop("asked", "answered")
    )


def truncation_rates(logs: DataFrame) -> DataFrame:
    """Compute the count and rate of truncated room or hotel lists per day and branch."""
    searches = _select_search_messages(
        logs, "day", "opens_rooms", "closes_rooms", "opens_hotels", "closes_hotels"
    )
    # Pre-aggregate so that even the hottest key has only a few rows per day in the window.
    search_counts = searches.groupBy(*searches.columns).count()
    has_list_start = _when_single_response(col("opens_rooms"), col("opens_hotels"))
    has_list_end = _when_single_response(col("closes_rooms"), col("closes_hotels"))
    return (
        search_counts.withColumn(
            "answers_single", F.max("is_single").over(Window.partitionBy(*KEY))
        )
        .filter("is_response")
        .groupBy(
            format_day(col("day")).alias("response_day"),
            _when_single_response("single", "multi").alias("branch"),
        )
        .agg(
            F.sum("count").alias("responses"),
            sum_if(has_list_start, "count").alias("with_list"),
            sum_if(has_list_start & ~has_list_end, "count").alias("truncated"),
        )
        .withColumn("truncated_share", try_divide("truncated", "with_list"))
    )


def orphan_room_recovery(logs: DataFrame) -> DataFrame:
    """Recover room offers dropped by the export, with the ``cause``: a missing request or one not classified as single."""
    dropped_responses = route_responses(
        exports.room_lists(logs), request_lines(logs)
    ).filter(~col("answers_single"))
    cause = when(col("has_request"), "multi_request").otherwise("no_request")
    return exports.room_rows(
        dropped_responses.withColumn("cause", cause), "cause"
    ).distinct()


def daily_run_drift(logs: DataFrame) -> DataFrame:
    """Count single-hotel responses per delivery day that a run over only that day's files would misroute as multi."""
    daily = (
        _select_search_messages(logs, "delivered_at")
        .groupBy(*KEY, col("delivered_at").cast("date").alias("delivery_day"))
        .agg(
            count_if("is_response").alias("answers"),
            F.max("is_single").alias("asked_today"),
        )
    )
    # After the aggregation above, even the hottest key has only one row per day in the window.
    first_request_day = F.min(when(col("asked_today"), col("delivery_day"))).over(
        Window.partitionBy(*KEY)
    )
    is_single = col("first_asked").isNotNull()
    is_misrouted = is_single & ~col("asked_today")
    has_earlier_request = col("first_asked") < col("delivery_day")
    count_conditions = {
        "responses": lit(True),
        "single_responses": is_single,
        "misrouted": is_misrouted,
        "request_earlier": is_misrouted & has_earlier_request,
        "request_later": is_misrouted & ~has_earlier_request,
    }
    return (
        daily.withColumn("first_asked", first_request_day)
        .filter(col("answers") > 0)
        .groupBy("delivery_day")
        .agg(
            *(
                sum_if(condition, "answers").alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )


def sequence_gaps(logs: DataFrame) -> DataFrame:
    """Find ranges of missing steps per conversation and lane, using the ``step-lane`` sequence numbers."""
    sequence_parts = {
        "step": substring_index("seq_nb", "-", 1),
        "lane": substring_index("seq_nb", "-", -1),
    }
    steps = (
        select_fields(select_messages(logs), *KEY)
        .filter(known("dcx_id") & col("seq_nb").rlike(r"\A[0-9]{1,9}-[0-9]{1,9}\z"))
        .select(
            "dcx_id",
            *(
                digits.try_cast("bigint").alias(name)
                for name, digits in sequence_parts.items()
            ),
        )
        .distinct()
    )
    step, previous = col("step"), col("previous")
    return (
        with_previous(
            steps,
            ["dcx_id", "lane"],
            ["step"],
            "step",
            [bucket_index("step", STEPS_PER_BUCKET)],
        )
        .filter(step - previous > 1)
        .select(
            "dcx_id",
            "lane",
            (previous + 1).alias("first_missing"),
            (step - 1).alias("last_missing"),
            (step - previous - 1).alias("missing_steps"),
        )
    )


def keyless_response_matching(logs: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Find the most likely request for each timestamped response with a malformed prefix.

    The match is the latest request on another line, at most ``within_seconds`` earlier, with the same
    office, sign-in and stay dates. Ties within a second are broken by the highest ``line_id``.
    Unmatched responses have nulls in the request columns.
    """
    join_keys = ["office_id", "sign_value", "checkin_date", "checkout_date"]
    has_timestamp = col("second").isNotNull()
    keyless_responses = with_fields(response_lines(logs), "dcx_id").filter(
        ~known("dcx_id")
    )
    responses = materialize(
        select_fields(
            keyless_responses, "line_id", "is_request", *join_keys, "second"
        ).filter(has_timestamp)
    )

    requests = select_fields(
        request_lines(logs), "line_id", *KEY, "is_single", *join_keys, "second"
    )
    requests = lookup(
        requests.filter(has_timestamp & known("office_id")),
        responses.select(*join_keys).distinct(),
        join_keys,
    )
    # A line that is both a response and a request must not match itself. To provide a fallback, keep
    # two requests per second and also probe from the previous second for such lines.
    candidate_requests = (
        top_per_group(requests, [*join_keys, "second"], [desc("line_id")], 2)
        .groupBy(*join_keys, "second")
        .agg(
            collect_list(struct("second", "line_id", *KEY, "is_single")).alias("event")
        )
    )
    probe_time = explode(
        sequence(col("answered") - col("is_request").cast("int"), "answered")
    )
    probes = responses.withColumnRenamed("second", "answered").withColumn(
        "second", probe_time
    )

    request = col("request")
    is_match = (request.line_id != col("line_id")) & (
        col("answered") - request.second <= within_seconds
    )
    return (
        as_of(probes, candidate_requests, join_keys)
        .withColumn("request", explode_outer("event"))
        .groupBy("line_id", "answered")
        .agg(F.max(when(is_match, request)).alias("request"))
        .select(
            "line_id",
            request.line_id.alias("request_line_id"),
            "request.dcx_id",
            "request.seq_nb",
            "request.is_single",
            (col("answered") - request.second).alias("wait_seconds"),
        )
    )
