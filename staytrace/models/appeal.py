"""Estimate each hotel's intrinsic appeal, corrected for position bias in result lists.

This is the position-based click model, fitted by expectation-maximisation (EM) as in Chuklin, Markov and
de Rijke, "Click Models for Web Search" (2015): a listing's click probability is the hotel's appeal
(attractiveness) times the visibility (examination probability) of its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, lit, when

from staytrace.analytics.conversion import listings
from staytrace.runtime import materialize
from staytrace.scale.joins import lookup


def property_appeal_estimates(logs: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Return each listed hotel's impressions (``listings``), clicks (``followed``) and ``appeal`` between 0 and 1.

    Listings are aggregated by hotel and position once, so each EM iteration is a single pass over those counts.
    """
    counts = materialize(
        listings(logs)
        .groupBy("property_id", "list_position")
        .agg(count("*").alias("shown"), count_if("is_followed").alias("clicked"))
    )
    estimates = _update_estimates(
        counts.withColumns({"appeal": lit(0.5), "visibility": lit(0.5)})
    )
    for _ in range(num_iterations - 1):
        estimates = materialize(estimates)
        appeals = estimates.select("property_id", col("estimate").alias("appeal"))
        visibilities = estimates.select(
            "list_position", col("estimate").alias("visibility")
        )
        estimates = _update_estimates(
            lookup(
                lookup(counts, appeals, ["property_id"]),
                visibilities,
                ["list_position"],
            )
        )
    return (
        estimates.dropna(subset="property_id")
        .drop("list_position")
        .withColumnRenamed("estimate", "appeal")
    )


def _update_estimates(counts: DataFrame) -> DataFrame:
    """Run one EM iteration, returning an ``estimate`` row per hotel and per position with the other key null."""
    appeal = col("appeal")
    visibility = col("visibility")

    def sum_posteriors(prior: Column, other_prior: Column) -> Column:
        non_clicks = col("shown") - col("clicked")
        return F.sum(
            col("clicked")
            + non_clicks * prior * (1 - other_prior) / (1 - prior * other_prior)
        )

    is_hotel_row = grouping("property_id") == 0
    expected = when(is_hotel_row, sum_posteriors(appeal, visibility)).otherwise(
        sum_posteriors(visibility, appeal)
    )
    return counts.groupingSets(
        [["property_id"], ["list_position"]], "property_id", "list_position"
    ).agg(
        F.sum("shown").alias("listings"),
        F.sum("clicked").alias("followed"),
        ((1 + expected) / (2 + F.sum("shown"))).alias("estimate"),
    )
