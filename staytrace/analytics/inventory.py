"""Reports on hotel and room inventory, pricing and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    struct,
    try_divide,
    when,
)

from staytrace.functions.fields import null_if_unknown, known
from staytrace.functions.times import from_seconds, real_date, week_start
from staytrace.operators.correlate import single_responses
from staytrace.operators.extract import KEY, select_fields, with_fields
from staytrace.operators.messages import (
    distinct_lines,
    filter_messages_by_flags,
    single_request_lines,
)
from staytrace.operators.offers import offered_hotels
from staytrace.runtime import materialize
from staytrace.scale.ranks import exact_percentiles
from staytrace.scale.timeline import state_runs


def length_of_stay(offers: DataFrame) -> DataFrame:
    """Add ``nights`` as check-out minus check-in, with no range or sign check; null if either date is invalid."""
    return offers.withColumn(
        "nights",
        datediff(real_date(col("checkout_date")), real_date(col("checkin_date"))),
    )


def offered_stays(logs: DataFrame) -> DataFrame:
    """Return the distinct combinations of search, hotel and stay dates in the room and hotel offers."""
    date_cols = ("checkin_date", "checkout_date")
    return (
        offered_hotels(logs, *date_cols)
        .select(*KEY, "property_id", *date_cols)
        .distinct()
    )


def property_master(logs: DataFrame) -> DataFrame:
    """Build a hotel master table with each hotel's most frequent city and chain and its first and last seen times."""
    attributes = ("city_code", "chain_code")
    observations = (
        offered_hotels(logs, "generate_time")
        .drop("answers_single")
        .filter(known("property_id"))
        .distinct()
    )
    value_counts = (
        with_fields(observations, "time")
        .withColumns({name: null_if_unknown(name) for name in attributes})
        .unpivot(["property_id", "time"], list(attributes), "attribute", "value")
        .groupBy("property_id", "attribute", "value")
        .agg(
            count("*").alias("votes"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
    )
    sort_key = when(col("value").isNotNull(), struct(-col("votes"), "value"))
    city_sort_key, chain_sort_key = (
        when(col("attribute") == name, sort_key) for name in attributes
    )
    return value_counts.groupBy("property_id").agg(
        F.min(city_sort_key).value.alias("city_code"),
        F.min(chain_sort_key).value.alias("chain_code"),
        count(city_sort_key).alias("city_variants"),
        count(chain_sort_key).alias("chain_variants"),
        F.sum(when(col("attribute") == "city_code", col("votes"))).alias("sightings"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def _filter_single_room_responses(
    logs: DataFrame, flags: tuple[str, ...], *field_names: str
) -> DataFrame:
    """Return single responses with a room list, a known hotel and a valid stay, even if no room is sellable."""
    responses = filter_messages_by_flags(logs, "opens_rooms", "is_response", *flags)
    room_lists = select_fields(responses, *KEY, "property_id", "nights", *field_names)
    valid_room_lists = room_lists.filter(known("property_id")).dropna(subset="nights")
    return single_responses(valid_room_lists, single_request_lines(logs)).select(
        "property_id", *field_names
    )


def closed_out_rates(logs: DataFrame) -> DataFrame:
    """Compute response and denial counts and closed room share per hotel and check-in date from complete room lists."""
    room_lists = _filter_single_room_responses(
        logs,
        ("closes_rooms",),
        "fingerprint",
        "checkin",
        "is_sellable",
        "room_count",
        "closed_rooms",
    )
    return (
        distinct_lines(room_lists)
        .groupBy("property_id", col("checkin").alias("checkin_date"))
        .agg(
            count("*").alias("responses"),
            count_if(~col("is_sellable")).alias("denied"),
            F.sum("room_count").alias("rooms"),
            F.sum("closed_rooms").alias("closed_rooms"),
        )
        .withColumn("closed_share", try_divide("closed_rooms", "rooms"))
    )


def city_price_bands(logs: DataFrame) -> DataFrame:
    """Compute exact percentiles of hotels' lowest quoted nightly prices, per city and arrival week.

    Each hotel contributes its cheapest open room once per check-in date, so traffic volume does not bias the result.
    """
    group_cols = ["city_code", "arrival_week"]
    quotes = materialize(
        _filter_single_room_responses(
            logs, ("is_sellable",), "city_code", "checkin", "lowest_price"
        )
        .filter(known("city_code"))
        .dropna(subset="lowest_price")
        .groupBy("city_code", "property_id", "checkin")
        .agg(F.min("lowest_price").alias("price"))
        .withColumn("arrival_week", week_start(col("checkin")))
    )
    counts = quotes.groupBy(*group_cols).agg(
        count_distinct("property_id").alias("hotels"), count("*").alias("quotes")
    )
    percentiles = {"price_p10": 10, "price_p50": 50, "price_p90": 90}
    return counts.join(
        exact_percentiles(quotes, group_cols, "price", percentiles), group_cols
    )


def availability_history(logs: DataFrame) -> DataFrame:
    """Return the intervals during which each hotel room type was open or closed for a given stay."""
    key_cols = ["property_id", "checkin_date", "checkout_date", "room_type_code"]
    states = (
        _filter_single_room_responses(
            logs, (), "checkin", "checkout", "second", "rooms"
        )
        .dropna(subset="second")
        .withColumnsRenamed({"checkin": "checkin_date", "checkout": "checkout_date"})
        .select("*", inline("rooms"))
        .filter(known("room_type_code"))
        .groupBy(*key_cols, "second")
        .agg(F.max("is_open").alias("is_open"))
    )
    return state_runs(states, key_cols, "is_open").select(
        *key_cols,
        from_seconds(col("first_second")).alias("valid_from"),
        from_seconds(col("next_second")).alias("valid_to"),
        "is_open",
        "observations",
    )
