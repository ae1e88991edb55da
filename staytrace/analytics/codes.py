"""Reports on provider room, rate and booking codes: mappings, layouts and requested rates."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    position,
    regexp_replace,
    sort_array,
    struct,
    try_divide,
    when,
)

from staytrace.functions.aggregates import sum_if
from staytrace.functions.fields import PROPERTY, ROOM, known
from staytrace.operators.blobs import sells
from staytrace.operators.extract import KEY, select_fields
from staytrace.operators.offers import offered_rooms, room_offer_responses
from staytrace.operators.reports import typed_reports
from staytrace.runtime import materialize
from staytrace.scale.joins import lookup, with_group_totals


def room_type_mapping(logs: DataFrame) -> DataFrame:
    """Map each chain's room types, stripped of whitespace and asterisks, to their most common standard room code.

    Each hotel counts once per code, so traffic volume does not bias the mapping.
    """
    most_common = F.min(struct(-col("hotels"), "room_type_code"))
    return (
        offered_rooms(logs, "chain_code", "property_id")
        .filter(known("chain_code", "property_id", "room_type", "room_type_code"))
        .withColumn("clean_type", regexp_replace("room_type", r"[\s*]", ""))
        .filter(col("clean_type") != "")
        .groupBy("chain_code", "clean_type", "room_type_code")
        .agg(count_distinct("property_id").alias("hotels"))
        .groupBy("chain_code", "clean_type")
        .agg(
            most_common.room_type_code.alias("room_type_code"),
            F.sum("hotels").alias("votes"),
            count("*").alias("candidates"),
            (F.max("hotels") / F.sum("hotels")).alias("confidence"),
        )
    )


def booking_code_dictionary(logs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Map each hotel's booking codes to their most common room and rate code pair, and count the matching sells."""
    key_cols = ["property_id", "booking_code"]
    code_cols = ["room_type_code", "rate_code"]
    code_mapping = (
        offered_rooms(logs, *PROPERTY, "offer_context")
        .filter(known(*key_cols, *code_cols))
        .distinct()
        .groupBy(*key_cols, *code_cols)
        .count()
        .groupBy(*key_cols)
        .agg(
            F.min(struct(-col("count"), *code_cols)).alias("usual"),
            F.sum("count").alias("offers"),
            count("*").alias("meanings"),
        )
        .select(
            *key_cols, "usual.room_type_code", "usual.rate_code", "offers", "meanings"
        )
    )
    sell_counts = (
        sells(blobs)
        .groupBy(*key_cols, "product_code", col("rate_code").alias("sold_rate"))
        .count()
    )
    codes_match = (col("product_code") == col("room_type_code")) & (
        col("sold_rate") == col("rate_code")
    )
    return (
        lookup(code_mapping, sell_counts, key_cols, "left")
        .groupBy(*code_mapping.columns)
        .agg(
            F.sum(coalesce("count", lit(0))).alias("sold"),
            sum_if(codes_match, "count").alias("sold_alike"),
        )
    )


def booking_code_layouts(logs: DataFrame) -> DataFrame:
    """Count each chain's products by booking code layout: length and room type, room code and rate code positions."""

    def locate_in_booking_code(substring: Column) -> Column:
        return when(substring == "", 0).otherwise(
            position(substring, col("booking_code"))
        )

    layouts = (
        offered_rooms(logs, "chain_code")
        .select("chain_code", *ROOM)
        .filter(known("chain_code", *ROOM))
        .distinct()
        .groupBy(
            "chain_code",
            length("booking_code").alias("code_length"),
            locate_in_booking_code(regexp_replace("room_type", r"\s", "")).alias(
                "room_type_at"
            ),
            locate_in_booking_code(col("room_type_code")).alias("room_code_at"),
            locate_in_booking_code(col("rate_code")).alias("rate_at"),
        )
        .agg(count("*").alias("products"))
    )
    with_totals = with_group_totals(
        layouts, ["chain_code"], chain_products=F.sum("products")
    )
    return with_totals.select(
        *layouts.columns, (col("products") / col("chain_products")).alias("chain_share")
    )


def requested_rate_fulfilment(logs: DataFrame, reports: DataFrame) -> DataFrame:
    """Count the searches requesting each rate code, how many returned rooms and how many offered that rate."""
    requested_rates = (
        select_fields(typed_reports(reports), *KEY, "rate_codes")
        .filter(known("dcx_id"))
        .select(*KEY, explode("rate_codes").alias("rate_code"))
        .distinct()
    )
    bookable_rooms = F.filter(
        "rooms",
        lambda room: ~room.booking_code.isin("", ROOM["booking_code"].placeholder),
    )
    responses = room_offer_responses(logs, "rooms").filter(known("dcx_id"))
    responses = materialize(
        responses.select(*KEY, array_distinct(bookable_rooms.rate_code).alias("rates"))
    )
    answered_searches = responses.select(*KEY, lit(True).alias("answered")).distinct()
    offered_rates = responses.select(
        *KEY, explode("rates").alias("rate_code"), lit(True).alias("fulfilled")
    ).distinct()
    return (
        lookup(
            lookup(requested_rates, answered_searches, KEY, "left"),
            offered_rates,
            [*KEY, "rate_code"],
            "left",
        )
        .groupBy("rate_code")
        .agg(
            count("*").alias("requested"),
            count("answered").alias("answered"),
            count("fulfilled").alias("fulfilled"),
        )
        .withColumn("fulfilment", try_divide("fulfilled", "answered"))
    )


def rate_code_itemsets(reports: DataFrame, support_denominator: int = 100) -> DataFrame:
    """Mine rate code itemsets with support of at least ``1 / support_denominator`` among reports with rate codes."""
    baskets = materialize(
        typed_reports(reports).select("rate_codes").filter(array_size("rate_codes") > 0)
    )
    basket_count = max(baskets.count(), 1)
    min_count = -(-basket_count // support_denominator)
    # FP-growth uses ceil(minSupport * basket_count), so subtract 0.5 to keep float error from raising the threshold.
    fp_growth = FPGrowth(
        itemsCol="rate_codes",
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=reports.sparkSession.sparkContext.defaultParallelism,
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        array_join(sort_array("items"), "-").alias("rate_codes"),
        array_size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
    )
