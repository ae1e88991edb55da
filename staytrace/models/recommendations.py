"""Recommend hotels to offices based on requests from other offices that search the same cities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from staytrace.functions.fields import known
from staytrace.operators.extract import select_fields
from staytrace.operators.messages import single_request_lines
from staytrace.runtime import materialize
from staytrace.scale.joins import lookup, union_by_name
from staytrace.scale.ranks import top_per_group, with_rank

ANY_CITY = "*"


def property_recommendations(
    logs: DataFrame, test_from: date, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` hotels for each office, excluding those it requested before ``test_from``.

    An office's affinity for a city is the share of its requested hotels located there, and a hotel's popularity
    is its share of the city's audience of requesting offices. The score is affinity times popularity, plus a
    small global popularity term so that recommendations can include cities that are new to the office.

    Scores decrease with a hotel's rank in its city, so the best hotels are all near the top of the office's
    city rankings or the global ranking. Only those candidate office-hotel pairs need to be scored.
    """
    history = materialize(
        select_fields(
            single_request_lines(logs), "office_id", "property_id", "city_code", "day"
        )
        .filter(known("office_id", "property_id") & (col("day") < test_from))
        .drop("day")
        .distinct()
    )
    requested = history.select("office_id", "property_id").distinct()
    hotel_cities = (
        history.groupBy("property_id", "city_code")
        .count()
        .groupBy("property_id")
        .agg(
            F.max(struct(known("city_code"), "count", "city_code")).city_code.alias(
                "market"
            )
        )
    )
    hotels = hotel_cities.join(
        requested.groupBy("property_id").agg(count("*").alias("audience")),
        "property_id",
    )
    hotels = materialize(
        hotels.withColumn("market", explode(array("market", lit(ANY_CITY))))
    )
    market_totals = hotels.groupBy("market").agg(
        F.sum("audience").alias("market_audience")
    )
    ranked_hotels = with_rank(hotels, ["market"], [desc("audience"), "property_id"])

    counts = (
        lookup(requested, hotels, ["property_id"])
        .groupBy("office_id", "market")
        .agg(count("*").alias("seen"))
    )
    affinities = materialize(lookup(counts, market_totals, ["market"]))
    rank = explode(sequence(lit(1), col("seen") + top_k)).alias("rank")
    candidates = lookup(
        affinities.select("office_id", "market", rank),
        ranked_hotels,
        ["market", "rank"],
    )
    unseen_candidates = (
        union_by_name(candidates, requested)
        .groupBy("office_id", "property_id")
        .agg(bool_and(col("rank").isNotNull()).alias("is_fresh"))
        .filter("is_fresh")
    )

    is_global = col("market") == ANY_CITY
    market_score = (
        when(is_global, 1).otherwise(col("seen"))
        * col("audience")
        / col("market_audience")
    )
    scored = (
        lookup(
            lookup(unseen_candidates, hotels, ["property_id"]),
            affinities,
            ["office_id", "market"],
        )
        .groupBy("office_id", "property_id")
        .agg((F.sum(market_score) / (F.max("seen") + 1)).alias("score"))
    )
    recommendations = top_per_group(
        scored, ["office_id"], [desc("score"), "property_id"], top_k
    )
    return recommendations.select("office_id", "place", "property_id", "score")
