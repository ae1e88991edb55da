"""Build one nested JSON document per search, containing its requests, offers and booking status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, concat, lit, sort_array, struct

from staytrace.analytics.inventory import length_of_stay
from staytrace.files import Location
from staytrace.functions.fields import ROOM, known
from staytrace.operators.blobs import Paths
from staytrace.operators.extract import KEY
from staytrace.operators.messages import request_lines
from staytrace.plans import exports
from staytrace.runtime import cached
from staytrace.scale.joins import lookup, union_by_name
from staytrace.sources.tables import text_schema

_REQUEST = ("generate_time", "request_kind", "office_id", "sap_name", "guest_count")
_HOTEL = ("property_id", "chain_code", "city_code", "checkin_date", "checkout_date")
_ROOM = ("property_id", "checkin_date", "checkout_date", *ROOM)
SCHEMA = (
    f"{text_schema(KEY)}, requests array<struct<{text_schema(_REQUEST)}>>, "
    f"hotels array<struct<{text_schema(_HOTEL)}, nights int>>, "
    f"rooms array<struct<{text_schema(_ROOM)}, nights int, booked boolean>>"
)


def search_documents(
    logs_df: DataFrame, blobs_df: DataFrame, paths: Paths = None
) -> DataFrame:
    """Aggregate distinct ``requests``, ``hotels`` and ``rooms`` into sorted arrays per correlation key.

    Values match the exports. A room is ``booked`` if the reservation export has a row with the same conversation
    ID, property ID and booking code, regardless of timing or later cancellation.
    """
    join_keys = ["dcx_id", "property_id", "booking_code"]
    property_id = concat("booking_chain_code", "property_city", "property_code")
    booked_df = (
        exports.reservations(logs_df, blobs_df, paths)
        .withColumn("property_id", property_id)
        .filter(known(*join_keys))
    )
    booked_df = booked_df.select(*join_keys, lit(True).alias("booked")).distinct()

    def filter_known_conversations(df: DataFrame) -> DataFrame:
        return df.filter(known("dcx_id"))

    rooms_df = lookup(
        filter_known_conversations(exports.room_offers(logs_df)),
        booked_df,
        join_keys,
        "left",
    ).fillna(False, "booked")
    array_sources = {
        "requests": (
            filter_known_conversations(exports.request_rows(request_lines(logs_df))),
            _REQUEST,
        ),
        "hotels": (
            length_of_stay(filter_known_conversations(exports.hotel_offers(logs_df))),
            (*_HOTEL, "nights"),
        ),
        "rooms": (length_of_stay(rooms_df), (*_ROOM, "nights", "booked")),
    }
    elements_df = union_by_name(
        *(
            df.select(*KEY, struct(*field_names).alias(name))
            for name, (df, field_names) in array_sources.items()
        )
    )
    return elements_df.groupBy(*KEY).agg(
        *(sort_array(collect_set(name)).alias(name) for name in array_sources)
    )


def write_search_documents(
    logs_df: DataFrame, blobs_df: DataFrame, output_path: str, paths: Paths = None
) -> None:
    """Write the documents as JSON Lines to a new directory. The log is parsed once and cached."""
    with cached(exports.export_fields(logs_df)) as messages_df:
        search_documents(messages_df, blobs_df, paths).write.json(
            output_path, ignoreNullFields=False
        )


def read_search_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).json(
        Location(spark, path).literal, mode="FAILFAST"
    )
