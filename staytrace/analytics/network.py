"""Hotel co-occurrence, office similarity and hotel PageRank, derived from search activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_distinct, nullif, struct

from staytrace.functions.fields import known
from staytrace.functions.times import DAY
from staytrace.operators.extract import select_fields
from staytrace.operators.messages import single_request_lines
from staytrace.operators.offers import listed_hotels, room_offer_responses
from staytrace.runtime import materialize
from staytrace.scale.cooccurrence import top_cooccurring_items
from staytrace.scale.graph import pagerank
from staytrace.scale.similarity import find_similar_sets
from staytrace.scale.timeline import bucket_index, with_previous

ROWS_PER_SLICE = 2**20


def competitor_sets(logs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hotel's ``top_n`` competitors by co-views in the same conversation, city and check-in date."""
    trip_cols = ("dcx_id", "city_code", "checkin_date")
    views = room_offer_responses(
        logs, "city_code", "checkin_date", "property_id"
    ).filter(known(*trip_cols, "property_id"))
    basket_items = views.select(
        concat_ws(":", *trip_cols).alias("basket"),
        col("property_id").alias("item"),
        col("city_code").alias("area"),
    )
    competitors = top_cooccurring_items(basket_items.distinct(), top_n)
    return competitors.toDF(
        "property_id", "place", "rival_id", "shared_trips", "overlap"
    )


def similar_offices(
    logs: DataFrame, threshold: float = 0.5, min_hotels: int = 10
) -> DataFrame:
    """Find pairs of offices with similar sets of listed hotels, such as branches or duplicate accounts."""
    impressions = listed_hotels(logs, "office_id").filter(
        known("office_id", "property_id")
    )
    office_hotels = impressions.select(
        col("office_id").alias("owner"), col("property_id").alias("item")
    ).distinct()
    return find_similar_sets(office_hotels, threshold, min_hotels).toDF(
        "office_a", "office_b", "shared_hotels", "similarity"
    )


def property_pagerank(logs: DataFrame) -> DataFrame:
    """Rank hotels by PageRank over the transitions between consecutive hotel views in a conversation.

    Each edge is weighted by the number of distinct conversations with that transition; ``sources`` is the in-degree.
    """
    views = select_fields(
        single_request_lines(logs), "dcx_id", "second", "line_id", "property_id"
    )
    views = views.filter(known("dcx_id", "property_id")).dropna(subset="second")
    bucket_cols = [
        bucket_index("second", DAY),
        struct("second", bucket_index("line_id", ROWS_PER_SLICE)),
    ]
    transitions = materialize(
        with_previous(
            views, ["dcx_id"], ["second", "line_id"], "property_id", bucket_cols
        )
        .groupBy(
            nullif("previous", "property_id").alias("source"),
            col("property_id").alias("target"),
        )
        .agg(count_distinct("dcx_id").alias("weight"))
    )
    hotels = transitions.groupBy(col("target").alias("node")).agg(
        count("source").alias("sources")
    )
    scores = pagerank(hotels, transitions.dropna(subset="source"))
    return hotels.join(scores, "node").withColumnRenamed("node", "property_id")
