"""Search-to-sale conversion metrics by office, channel, hotel and chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    posexplode,
    struct,
    try_divide,
    when,
)

from staytrace.functions.fields import all_non_empty, known
from staytrace.operators.blobs import RESERVATION_KEY, sales, sells
from staytrace.operators.extract import KEY, select_fields
from staytrace.operators.messages import (
    request_lines,
    select_messages,
    single_request_lines,
)
from staytrace.operators.offers import (
    hotel_offer_responses,
    listed_hotels,
    offered_hotels,
)
from staytrace.plans import exports
from staytrace.runtime import materialize
from staytrace.scale.joins import lookup, union_by_name, with_group_totals
from staytrace.scale.ranks import top_per_group
from staytrace.scale.timeline import bucket_index


def office_look_to_book(logs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Compute each office's look-to-book ratio: distinct single and multi searches per sale."""
    searches = (
        exports.request_rows(request_lines(logs)).filter(known("office_id")).distinct()
    )
    office_sales = (
        sells(blobs)
        .filter(known("office_id"))
        .select("office_id", *RESERVATION_KEY)
        .distinct()
    )
    return (
        union_by_name(searches.select("office_id", "request_kind"), office_sales)
        .groupBy("office_id")
        .agg(
            count_if(col("request_kind") == exports.SINGLE_KIND).alias(
                "single_searches"
            ),
            count_if(col("request_kind") == exports.MULTI_KIND).alias("multi_searches"),
            count_if(all_non_empty(*RESERVATION_KEY)).alias("sales"),
        )
        .withColumn(
            "looks_per_sale",
            try_divide(col("single_searches") + col("multi_searches"), "sales"),
        )
    )


def channel_funnel(logs: DataFrame) -> DataFrame:
    """Count the conversations reaching each step of the ordered list, view, book funnel, per sales channel.

    A conversation is attributed to the channel of its first message. ``booked_any`` ignores step order.
    """
    step_fields = ("is_request", "is_single", "is_booking", "confirmation_number")
    messages = select_fields(
        select_messages(logs), "dcx_id", "second", "line_id", "sap_name", *step_fields
    )
    event_time = col("second")
    events = materialize(
        messages.filter(known("dcx_id"))
        .dropna(subset="second")
        .select(
            "dcx_id",
            struct(event_time, "line_id", "sap_name").alias("opening"),
            when(col("is_request") & ~col("is_single"), event_time).alias("listed_at"),
            when(col("is_single"), event_time).alias("viewed_at"),
            when(col("is_booking") & known("confirmation_number"), event_time).alias(
                "booked_at"
            ),
        )
    )
    first_list_times = (
        events.dropna(subset="listed_at")
        .groupBy("dcx_id")
        .agg(F.min("listed_at").alias("first_list"))
    )
    views = lookup(events, first_list_times, ["dcx_id"]).filter(
        col("viewed_at") >= col("first_list")
    )
    return (
        union_by_name(events.drop("viewed_at"), views.select("dcx_id", "viewed_at"))
        .groupBy("dcx_id")
        .agg(
            F.min("opening").sap_name.alias("sap_name"),
            F.min("listed_at").alias("listed_at"),
            F.min("viewed_at").alias("viewed_at"),
            F.max("booked_at").alias("booked_at"),
        )
        .groupBy("sap_name")
        .agg(
            count("*").alias("conversations"),
            count("listed_at").alias("listed"),
            count("viewed_at").alias("viewed"),
            count_if(col("booked_at") >= col("viewed_at")).alias("booked"),
            count("booked_at").alias("booked_any"),
        )
    )


def property_conversion(logs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Count each hotel's distinct listings, views and sales, and compute the conversion rates between them."""
    impressions = (
        offered_hotels(logs)
        .filter(known("dcx_id"))
        .select("property_id", *KEY, "answers_single")
        .distinct()
    )
    property_sales = (
        sales(blobs)
        .filter(all_non_empty("property_city", "property_code"))
        .select("property_id", *RESERVATION_KEY)
    )
    return (
        union_by_name(impressions, property_sales.distinct())
        .filter(known("property_id"))
        .groupBy("property_id")
        .agg(
            count_if(~col("answers_single")).alias("listings"),
            count_if("answers_single").alias("views"),
            count("confirmation_number").alias("sales"),
        )
        .withColumn("views_per_listing", try_divide("views", "listings"))
        .withColumn("sales_per_view", try_divide("sales", "views"))
    )


def chain_shelf_share(logs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Compute each chain's share of listings and share of sales per city."""
    city_listings = listed_hotels(logs, "offer_context").filter(
        known("city_code", "chain_code")
    )
    city_sales = (
        sales(blobs)
        .select(col("property_city").alias("city_code"), *RESERVATION_KEY)
        .filter(all_non_empty("city_code"))
    )
    counts = (
        union_by_name(city_listings.distinct(), city_sales.distinct())
        .groupBy("city_code", "chain_code")
        .agg(
            count_if(col("confirmation_number").isNull()).alias("listings"),
            count("confirmation_number").alias("sales"),
        )
    )
    return with_group_totals(
        counts,
        ["city_code"],
        city_listings=F.sum("listings"),
        city_sales=F.sum("sales"),
    ).select(
        *counts.columns,
        try_divide("listings", "city_listings").alias("listing_share"),
        try_divide("sales", "city_sales").alias("sales_share"),
    )


def listings(logs: DataFrame, window_seconds: int = 1800) -> DataFrame:
    """Return ``property_id``, ``list_position`` and ``is_followed`` for each hotel in a search's first result list.

    A listing is followed if the same conversation requests that hotel within ``window_seconds``. Requests are
    grouped into time buckets of that length, so only two need checking: the last in the listing's bucket and the
    first in the next. Each listing therefore joins to at most one row, which avoids fan-out from crawler traffic.
    """
    responses = (
        hotel_offer_responses(logs, "line_id", "second", "hotels")
        .filter(known("dcx_id"))
        .dropna(subset="second")
    )
    impressions = (
        top_per_group(
            responses.withColumn("hotels", col("hotels.property_id")),
            KEY,
            ["line_id"],
            1,
        )
        .select("dcx_id", "second", posexplode("hotels").alias("offset", "property_id"))
        .filter(known("property_id"))
        .withColumn("slice", bucket_index("second", window_seconds))
    )
    request_bucket = bucket_index("second", window_seconds)
    request_bounds = (
        select_fields(single_request_lines(logs), "dcx_id", "property_id", "second")
        .dropna(subset="second")
        .withColumn("slice", explode(array(request_bucket, request_bucket - 1)))
        .groupBy("dcx_id", "property_id", "slice")
        .agg(
            F.max(when(col("slice") == request_bucket, col("second"))).alias(
                "last_in_slice"
            ),
            F.min(when(col("slice") < request_bucket, col("second"))).alias(
                "first_in_next"
            ),
        )
    )
    listed_at = col("second")
    is_followed = (col("last_in_slice") >= listed_at) | (
        col("first_in_next") <= listed_at + window_seconds
    )
    return lookup(
        impressions, request_bounds, ["dcx_id", "property_id", "slice"], "left"
    ).select(
        "property_id",
        (col("offset") + 1).alias("list_position"),
        is_followed.eqNullSafe(True).alias("is_followed"),
    )


def list_position_follow_rate(logs: DataFrame) -> DataFrame:
    """Compute the share of listings followed by a request for that hotel within 30 minutes, per list position."""
    return (
        listings(logs)
        .groupBy("list_position")
        .agg(count("*").alias("listings"), count_if("is_followed").alias("followed"))
        .withColumn("follow_rate", col("followed") / col("listings"))
    )
