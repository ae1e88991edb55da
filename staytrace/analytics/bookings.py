"""Booking reports: offer attribution, sale outcomes, failure and cancellation rates, linked cases and pace."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lead,
    lit,
    sequence,
    stack,
    struct,
    when,
    year,
)

from staytrace.functions.fields import CONFIRMATION, all_non_empty, known
from staytrace.functions.times import (
    MAX_STAY_NIGHTS,
    format_day,
    from_seconds,
    real_date,
    parse_timestamp,
)
from staytrace.operators.blobs import (
    CANCEL,
    MODIFY,
    RESERVATION_KEY,
    SELL,
    sells,
    parse_transactions,
)
from staytrace.operators.extract import (
    KEY,
    flag_condition,
    select_fields,
    with_fields,
    with_fields_where,
)
from staytrace.operators.messages import (
    KINDS,
    booking_lines,
    distinct_lines,
    select_messages,
)
from staytrace.operators.offers import offered_rooms
from staytrace.runtime import materialize
from staytrace.scale.graph import connected_components
from staytrace.scale.joins import lookup, with_group_totals
from staytrace.scale.ranks import top_per_group
from staytrace.scale.timeline import as_of

STAY_PATHS = {
    "start_date": "image.roomstay.start_date",
    "nights": "image.roomstay.nights",
}


def _extract_bookings_and_offers(logs: DataFrame) -> DataFrame:
    """Extract attribution fields from booking lines, single requests and room lists in one scan of the logs."""
    common_fields = (*KINDS, "is_single", "is_sellable", *KEY, "second", *CONFIRMATION)
    offer_fields = ("property_id", "rooms", "room_count")
    messages = select_messages(logs).filter(
        flag_condition(logs, "is_booking")
        | flag_condition(logs, "is_sellable")
        | flag_condition(logs, "is_single")
    )
    parsed = with_fields_where(
        with_fields(messages, *common_fields), col("is_sellable"), *offer_fields
    )
    return materialize(parsed.select(*common_fields, *offer_fields))


def booking_offer_attribution(logs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Attribute each sell with a logged booking to the latest prior offer of that room in the same conversation."""
    logs = _extract_bookings_and_offers(logs)
    first_bookings = (
        select_fields(booking_lines(logs), *CONFIRMATION, "dcx_id", "second")
        .filter(known("dcx_id"))
        .dropna(subset="second")
        .groupBy(col("booking_chain_code").alias("chain_code"), "confirmation_number")
        .agg(F.min(struct("second", "dcx_id")).alias("first"))
        .select(*RESERVATION_KEY, "first.*")
    )
    join_keys = ["dcx_id", "property_id", "booking_code"]
    booked_rooms = materialize(
        sells(blobs)
        .join(first_bookings, list(RESERVATION_KEY))
        .select("blob_id", *join_keys, "second")
    )
    offers = offered_rooms(logs, "property_id", "second").dropna(subset="second")
    matched_offers = lookup(
        offers, booked_rooms.select(*join_keys).distinct(), join_keys
    )
    offer_events = matched_offers.groupBy(*join_keys, "second").agg(
        F.min("seq_nb").alias("seq_nb")
    )
    return as_of(
        booked_rooms,
        offer_events.withColumn("event", struct("second", "seq_nb")),
        join_keys,
    ).select(
        "blob_id",
        "dcx_id",
        "property_id",
        from_seconds(col("second")).alias("booked_at"),
        col("event.seq_nb").alias("offer_seq_nb"),
        from_seconds(col("event.second")).alias("offered_at"),
        (col("second") - col("event.second")).alias("seconds_to_book"),
    )


def sale_outcomes(logs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return one row per sale with its sales channel and ``outcome``: sold, modified or cancelled.

    Use this to count sales. The reservation export duplicates a sale for every duplicate blob and later
    booking line, matches confirmation numbers across chains and omits cancellations. This report includes
    the chain in the join key, uses the earliest timestamped booking line and keeps sales missing from the logs.
    """
    origin_cols = ("dcx_id", "sap_name", "sap_type")
    first_bookings = (
        select_fields(
            booking_lines(logs), *CONFIRMATION, "time", "line_id", *origin_cols
        )
        .filter(known("confirmation_number"))
        .dropna(subset="time")
        .groupBy(col("booking_chain_code").alias("chain_code"), "confirmation_number")
        .agg(
            F.min(
                struct(col("time").alias("booked_at"), "line_id", *origin_cols)
            ).alias("first")
        )
        .select(*RESERVATION_KEY, "first.*")
    )
    outcome = (
        when(col("cancelled"), "cancelled")
        .when(col("modified"), "modified")
        .otherwise("sold")
    )
    sales = _summarize_sale_history(blobs).join(
        first_bookings, list(RESERVATION_KEY), "left"
    )
    return sales.select(
        *RESERVATION_KEY, outcome.alias("outcome"), "booked_at", *origin_cols
    )


def booking_failure_rates(logs: DataFrame) -> DataFrame:
    """Compute the share of distinct booking lines without a confirmation number, per channel type and day."""
    attempts = select_fields(
        booking_lines(logs), "fingerprint", "sap_type", "day", "confirmation_number"
    )
    return (
        distinct_lines(attempts)
        .groupBy("sap_type", format_day(col("day")).alias("booking_day"))
        .agg(
            count("*").alias("attempts"),
            count_if(~known("confirmation_number")).alias("unconfirmed"),
        )
        .withColumn("failure_rate", col("unconfirmed") / col("attempts"))
    )


def _summarize_sale_history(blobs: DataFrame) -> DataFrame:
    """Return one row per sale (chain and confirmation number), flagged if ever ``modified`` or ``cancelled``."""
    transaction_type = col("transaction_type")
    return (
        parse_transactions(blobs)
        .filter(all_non_empty(*RESERVATION_KEY))
        .groupBy(*RESERVATION_KEY)
        .agg(
            F.max(transaction_type == SELL).alias("sold"),
            F.max(transaction_type == MODIFY).alias("modified"),
            F.max(transaction_type == CANCEL).alias("cancelled"),
        )
        .filter("sold")
    )


def cancellation_rates(blobs: DataFrame) -> DataFrame:
    """Compute per-chain modification and cancellation counts and the cancel rate, which the sell-only export omits."""
    return (
        _summarize_sale_history(blobs)
        .groupBy("chain_code")
        .agg(
            count("*").alias("sales"),
            count_if("modified").alias("modified"),
            count_if("cancelled").alias("cancelled"),
        )
        .withColumn("cancel_rate", col("cancelled") / col("sales"))
    )


def linked_booking_cases(logs: DataFrame) -> DataFrame:
    """Group conversations into cases: the connected components formed by shared bookings.

    Each conversation is linked only to the minimum conversation id of each of its bookings, so the edge
    count stays linear rather than quadratic when thousands of conversations reference one booking.
    """
    booking_refs = select_fields(booking_lines(logs), "dcx_id", *CONFIRMATION).filter(
        known("dcx_id", "confirmation_number")
    )
    booking_refs = materialize(
        with_group_totals(
            booking_refs.distinct(), list(CONFIRMATION), owner=F.min("dcx_id")
        )
    )
    components = connected_components(
        booking_refs.select(col("dcx_id").alias("a"), col("owner").alias("b"))
    )
    conversations = (
        booking_refs.groupBy("dcx_id")
        .agg(count_if(col("dcx_id") == col("owner")).alias("owned"))
        .join(components.withColumnRenamed("node", "dcx_id"), "dcx_id", "left")
        .select("dcx_id", coalesce("component", "dcx_id").alias("case_id"), "owned")
    )
    case_aggs = {"case_conversations": count("*"), "case_bookings": F.sum("owned")}
    return with_group_totals(conversations, ["case_id"], **case_aggs).drop("owned")


def booking_pace(blobs: DataFrame) -> DataFrame:
    """Compute booked ``rooms`` and their net change (``pickup``) per city and ``night``, as of each change date.

    A reservation's state on a date is its latest sell, modification or cancellation up to that date. Unless
    cancelled, it counts as one room per night. Deltas are aggregated per stay before being exploded into nights.
    """
    date_pattern = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    changed_at = col("changed_at")
    start_date = col("start_date")
    nights = col("nights")
    parsed_cols = {
        "changed_at": when(
            changed_at.rlike(date_pattern + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
            parse_timestamp(changed_at),
        ),
        "start_date": when(
            start_date.rlike(date_pattern + r"\z"), real_date(start_date)
        ),
        "nights": when(nights.rlike(r"\A[0-9]+\z"), nights.try_cast("int")),
    }
    versions = (
        parse_transactions(blobs, STAY_PATHS)
        .filter(
            all_non_empty(*RESERVATION_KEY)
            & col("transaction_type").isin(SELL, MODIFY, CANCEL)
        )
        .withColumns(parsed_cols)
        .dropna(subset="changed_at")
        .withColumn("as_of", changed_at.cast("date"))
    )
    # Both windows below have at most one row per date in each partition, which bounds skew by reservation or city.
    latest_per_day = top_per_group(
        versions, [*RESERVATION_KEY, "as_of"], [desc("changed_at"), desc("blob_id")], 1
    )
    replaced_on = lead("as_of").over(
        Window.partitionBy(*RESERVATION_KEY).orderBy("as_of")
    )
    is_active_stay = (
        (col("transaction_type") != CANCEL)
        & all_non_empty("property_city")
        & nights.between(1, MAX_STAY_NIGHTS)
    )
    room_deltas = stack(lit(2), "as_of", lit(1), "replaced_on", lit(-1)).alias(
        "as_of", "pickup"
    )
    net_pickup = F.sum("pickup").alias("pickup")
    cumulative_rooms = F.sum("pickup").over(
        Window.partitionBy("property_city", "night").orderBy("as_of")
    )
    return (
        latest_per_day.withColumn("replaced_on", replaced_on)
        .filter(is_active_stay)
        .select("property_city", start_date, nights, room_deltas)
        .dropna()
        .groupBy("property_city", start_date, nights, "as_of")
        .agg(net_pickup)
        .withColumn("number", explode(sequence(lit(0), nights - 1)))
        .groupBy(
            "property_city", date_add(start_date, "number").alias("night"), "as_of"
        )
        .agg(net_pickup)
        .filter((col("pickup") != 0) & (year("night") <= date.max.year))
        .select(
            "property_city", "night", "as_of", cumulative_rooms.alias("rooms"), "pickup"
        )
    )
