"""Service traffic metrics over time: sessions, bursts, repeated searches, peak concurrency and latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from staytrace.functions.aggregates import sum_if
from staytrace.functions.fields import null_if_unknown, known
from staytrace.functions.times import DAY, HOUR, from_seconds, to_seconds
from staytrace.operators.extract import select_fields
from staytrace.operators.messages import (
    distinct_lines,
    request_lines,
    select_messages,
    single_request_lines,
)
from staytrace.operators.reports import typed_reports
from staytrace.quality.routing import search_exchanges
from staytrace.runtime import materialize
from staytrace.scale.joins import lookup, union_by_name
from staytrace.scale.ranks import exact_percentiles
from staytrace.scale.timeline import (
    bucket_index,
    with_previous,
    with_session_start,
    with_trailing_sum,
)

BASELINE_DAYS = 7


def agent_work_sessions(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each agent's messages on inactivity gaps longer than ``gap_seconds`` and aggregate per session."""
    agent_keys = ["office_id", "sign_value"]
    content_cols = ("is_request", "is_booking", "dcx_id", "confirmation_number")
    parsed = select_fields(
        select_messages(logs), "fingerprint", *agent_keys, "second", *content_cols
    )
    activity = materialize(
        distinct_lines(parsed.filter(known(*agent_keys)).dropna(subset="second"))
        .groupBy(
            *agent_keys,
            bucket_index("second", gap_seconds).alias("slice"),
            null_if_unknown("dcx_id").alias("conversation"),
            when(col("is_booking"), null_if_unknown("confirmation_number")).alias(
                "confirmation"
            ),
        )
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("*").alias("messages"),
            count_if("is_request").alias("requests"),
        )
    )
    bucket_bounds = activity.groupBy(*agent_keys, "slice").agg(
        F.min("first").alias("first_second"), F.max("last").alias("last_second")
    )
    return (
        lookup(
            activity,
            with_session_start(bucket_bounds, agent_keys, gap_seconds),
            [*agent_keys, "slice"],
        )
        .groupBy(*agent_keys, from_seconds(col("session_start")).alias("started_at"))
        .agg(
            from_seconds(F.max("last")).alias("ended_at"),
            F.sum("messages").alias("messages"),
            F.sum("requests").alias("requests"),
            count_distinct("conversation").alias("conversations"),
            count_distinct("confirmation").alias("confirmations"),
        )
    )


def office_request_bursts(logs: DataFrame, burst_seconds: int = 60) -> DataFrame:
    """Find each office's busiest ``burst_seconds`` window and count its active hours. Both help detect crawlers."""
    requests = select_fields(request_lines(logs), "fingerprint", "office_id", "second")
    requests = distinct_lines(
        requests.filter(known("office_id")).dropna(subset="second")
    )
    counts_per_second = requests.groupBy("office_id", "second").count()
    return (
        with_trailing_sum(counts_per_second, ["office_id"], "count", burst_seconds)
        .groupBy("office_id")
        .agg(
            F.sum("count").alias("requests"),
            F.max("trailing").alias("peak_requests"),
            from_seconds(F.min(struct(-col("trailing"), "second")).second).alias(
                "peak_at"
            ),
            count_distinct(bucket_index("second", HOUR)).alias("active_hours"),
        )
    )


def repeat_search_rate(
    logs: DataFrame, windows: Sequence[int] = (60, 900, HOUR, DAY)
) -> DataFrame:
    """Compute the fraction of single-hotel searches that repeat a recent one, per chain and cache TTL in seconds."""
    search_keys = ["chain_code", "property_id", "checkin", "nights", "guest_count"]
    requests = select_fields(
        single_request_lines(logs), "fingerprint", *search_keys, "second"
    )
    requests = distinct_lines(
        requests.filter(known("property_id")).dropna(subset=["second", "nights"])
    )
    counts_per_second = requests.groupBy(*search_keys, "second").count()
    first_is_repeat = col("second") - col("previous") <= col("window_seconds")
    repeats = F.sum(col("count") - 1) + count_if(first_is_repeat)
    return (
        with_previous(
            counts_per_second,
            search_keys,
            ["second"],
            "second",
            [bucket_index("second", DAY)],
        )
        .withColumn("window_seconds", explode(lit(list(windows))))
        .groupBy("chain_code", "window_seconds")
        .agg(F.sum("count").alias("searches"), repeats.alias("repeats"))
        .withColumn("repeat_share", col("repeats") / col("searches"))
    )


def traffic_anomalies(
    logs: DataFrame, factor: int = 3, min_requests: int = 10
) -> DataFrame:
    """Compare each organization's daily requests with its mean over the preceding week and assign a ``verdict``.

    A spike or drop is a change by more than ``factor`` where the larger value is at least ``min_requests``.
    A day is evaluated only if the log has traffic on that day and on every day of the preceding week.
    """
    daily = materialize(
        select_fields(request_lines(logs), "organization", "day")
        .filter(known("organization"))
        .dropna(subset="day")
        .groupBy("organization", "day")
        .count()
    )
    exploded = daily.withColumn("age", explode(sequence(lit(0), lit(BASELINE_DAYS))))
    exploded = exploded.withColumn("request_day", date_add("day", "age"))
    coverage = exploded.groupBy("request_day").agg(count_distinct("age").alias("days"))
    # Collecting into one array is safe: its size depends on the number of dates, not on traffic volume.
    eligible_days = (
        coverage.filter(col("days") > BASELINE_DAYS)
        .agg(collect_list("request_day"))
        .scalar()
    )
    spine = (
        daily.select("organization").distinct().withColumn("calendar", eligible_days)
    )
    spine = spine.select(
        "organization",
        explode("calendar").alias("request_day"),
        lit(True).alias("is_judged"),
    )

    requests = col("requests")
    week_total = col("week")
    verdict = (
        when(
            (requests >= min_requests)
            & (requests * BASELINE_DAYS > week_total * factor),
            "spike",
        )
        .when(
            (week_total >= min_requests * BASELINE_DAYS)
            & (week_total > requests * BASELINE_DAYS * factor),
            "drop",
        )
        .otherwise("normal")
    )
    return (
        union_by_name(spine, exploded)
        .groupBy("organization", "request_day")
        .agg(
            F.max("is_judged").alias("is_judged"),
            sum_if(col("age") == 0, "count").alias("requests"),
            sum_if(col("age") > 0, "count").alias("week"),
        )
        .filter("is_judged")
        .withColumns({"baseline": week_total / BASELINE_DAYS, "verdict": verdict})
        .drop("is_judged", "week")
    )


def peak_open_searches(logs: DataFrame, max_wait_seconds: int = 300) -> DataFrame:
    """Compute the peak number of in-flight searches per hour, at one-second resolution.

    In each hour it overlaps, a search emits +1 at its first second and -1 after its last.
    Aggregating these deltas per second limits each hour's running total to at most 3,601 rows.
    """
    opened = col("opened")
    closed = col("closed")
    hour = col("hour")
    start = greatest(opened, hour * HOUR)
    end_exclusive = least(closed + 1, (hour + 1) * HOUR)
    start_event = struct(
        start.alias("second"), lit(1).alias("change"), (start == opened).alias("starts")
    )
    end_event = struct(
        end_exclusive.alias("second"),
        lit(-1).alias("change"),
        lit(False).alias("starts"),
    )
    return (
        search_exchanges(logs)
        .filter(col("wait_seconds").between(0, max_wait_seconds))
        .select(
            to_seconds(col("requested_at")).alias("opened"),
            to_seconds(col("answered_at")).alias("closed"),
        )
        .withColumn(
            "hour",
            explode(
                sequence(bucket_index("opened", HOUR), bucket_index("closed", HOUR))
            ),
        )
        .select(hour, inline(array(start_event, end_event)))
        .groupBy(hour, "second")
        .agg(F.sum("change").alias("change"), count_if("starts").alias("starts"))
        .withColumn(
            "open", F.sum("change").over(Window.partitionBy(hour).orderBy("second"))
        )
        .groupBy(hour)
        .agg(
            F.sum("starts").alias("started"),
            F.max("open").alias("peak_open"),
            from_seconds(F.min(struct(-col("open"), "second")).second).alias("peak_at"),
        )
        .select(
            from_seconds(hour * HOUR).alias("hour_start"),
            "started",
            "peak_open",
            "peak_at",
        )
    )


def report_latency_percentiles(reports: DataFrame) -> DataFrame:
    """Compute exact percentiles, mean and maximum of response time per day, service and provider."""
    group_keys = ["report_day", "service_name", "providers"]
    latency_counts = materialize(
        typed_reports(reports)
        .dropna(subset=["seconds", "report_time"])
        .fillna({"providers": ""})
        .withColumn("report_day", col("report_time").cast("date"))
        .groupBy(*group_keys, "seconds")
        .count()
    )
    percentiles = {"p50": 50, "p95": 95, "p99": 99}
    stats = latency_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("reports"),
        (F.sum(col("seconds") * col("count")) / F.sum("count")).alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    quantiles = exact_percentiles(
        latency_counts, group_keys, "seconds", percentiles, weight="count"
    )
    return stats.join(quantiles, group_keys).select(
        *group_keys, "reports", *percentiles, "mean_seconds", "max_seconds"
    )
