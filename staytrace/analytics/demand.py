"""Search demand reports by point of sale, destination and lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    grouping_id,
    lit,
    sequence,
    try_divide,
    weekday,
)

from staytrace.functions.fields import null_if_unknown, known
from staytrace.functions.times import week_start
from staytrace.operators.extract import KEY, select_fields
from staytrace.operators.messages import (
    distinct_lines,
    request_lines,
    single_request_lines,
)
from staytrace.runtime import materialize
from staytrace.scale.ranks import exact_percentiles, top_per_group

FRIDAY, SATURDAY = 4, 5


def point_of_sale_rollup(logs: DataFrame) -> DataFrame:
    """Roll up requests by country, organization and office. Subtotal rows have ``*`` in the rolled-up columns."""
    levels = ("country", "organization", "office_id")
    per_conversation = (
        select_fields(request_lines(logs), *levels, "dcx_id", "is_single", "guests")
        .groupBy(*levels, null_if_unknown("dcx_id").alias("conversation"))
        .agg(
            count("*").alias("lines"),
            count_if("is_single").alias("singles"),
            F.sum("guests").alias("guests"),
            count("guests").alias("parties"),
        )
    )
    totals = per_conversation.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("lines").alias("requests"),
        F.sum("singles").alias("single_requests"),
        count_distinct("conversation").alias("conversations"),
        try_divide(F.sum("guests"), F.sum("parties")).alias("mean_guests"),
    )
    level_cols = [coalesce(level, lit("*")).alias(level) for level in levels]
    return totals.select(
        "depth",
        *level_cols,
        "requests",
        "single_requests",
        "conversations",
        "mean_guests",
    )


def city_demand_calendar(logs: DataFrame) -> DataFrame:
    """Count the searches and conversations covering each city and night, and the searches checking in that night."""
    return (
        select_fields(request_lines(logs), *KEY, "city_code", "checkin", "nights")
        .filter(known("dcx_id", "city_code"))
        .dropna(subset="nights")
        .withColumn("offset", explode(sequence(lit(0), col("nights") - 1)))
        .groupBy("city_code", date_add("checkin", "offset").alias("night"), *KEY)
        .agg(F.max(col("offset") == 0).alias("arrives"))
        .groupBy("city_code", "night")
        .agg(
            count("*").alias("searches"),
            count_distinct("dcx_id").alias("conversations"),
            count_if("arrives").alias("arrivals"),
        )
    )


def lead_time_profile(logs: DataFrame) -> DataFrame:
    """Compute exact lead time percentiles, mean nights and weekend check-in share per country and channel type."""
    market_cols = ["country", "sap_type"]
    requests = select_fields(
        request_lines(logs),
        "fingerprint",
        *market_cols,
        "lead_days",
        "nights",
        "checkin",
    )
    lead_histogram = materialize(
        distinct_lines(requests.dropna(subset=["lead_days", "nights"]))
        .groupBy(*market_cols, "lead_days")
        .agg(
            count("*").alias("lines"),
            F.sum("nights").alias("nights"),
            count_if(weekday("checkin").isin(FRIDAY, SATURDAY)).alias("weekends"),
        )
    )
    percentiles = {"lead_p10": 10, "lead_p50": 50, "lead_p90": 90}
    totals = lead_histogram.groupBy(*market_cols).agg(
        F.sum("lines").alias("requests"),
        (F.sum("nights") / F.sum("lines")).alias("mean_nights"),
        (F.sum("weekends") / F.sum("lines")).alias("weekend_share"),
    )
    lead_percentiles = exact_percentiles(
        lead_histogram, market_cols, "lead_days", percentiles, weight="lines"
    )
    return totals.join(lead_percentiles, market_cols).select(
        *market_cols, "requests", *percentiles, "mean_nights", "weekend_share"
    )


def top_properties_per_city(logs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` hotels per city and week by distinct requesting conversations, so a crawler counts once."""
    conversation_counts = (
        select_fields(
            single_request_lines(logs), "dcx_id", "city_code", "property_id", "day"
        )
        .filter(known("dcx_id", "city_code", "property_id"))
        .dropna(subset="day")
        .groupBy("city_code", week_start(col("day")).alias("week_start"), "property_id")
        .agg(count_distinct("dcx_id").alias("conversations"))
    )
    ranked = top_per_group(
        conversation_counts,
        ["city_code", "week_start"],
        [desc("conversations"), "property_id"],
        top_n,
    )
    return ranked.select(
        "city_code", "week_start", "place", "property_id", "conversations"
    )


def heavy_searches(logs: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Find heavy hitters: city and check-in date pairs with at least ``1 / support_denominator`` of all requests.

    Map-side aggregation reduces the data as much as a sketch would, so ``requests_estimate`` is an exact count.
    """
    counts = materialize(
        select_fields(request_lines(logs), "city_code", "checkin", "nights")
        .filter(known("city_code"))
        .dropna(subset="nights")
        .groupBy("city_code", col("checkin").alias("checkin_date"))
        .agg(count("*").alias("requests_estimate"))
    )
    with_total = counts.withColumn(
        "total_requests", counts.agg(F.sum("requests_estimate")).scalar()
    )
    return with_total.filter(
        col("requests_estimate") * support_denominator >= col("total_requests")
    )
