"""Streaming request, room offer and reservation exports with exactly-once writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from staytrace.files import Location
from staytrace.operators.blobs import Paths, match_bookings, sells
from staytrace.operators.extract import select_fields
from staytrace.operators.messages import booking_lines, request_lines
from staytrace.plans import exports
from staytrace.plans.exports import (
    BOOKING_EVENT_COLUMNS,
    REQUEST_COLUMNS,
    RESERVATION_COLUMNS,
    SOLD_COLUMNS,
)
from staytrace.plans.offer_store import LOG_DAY, OfferStore, RoomOfferStore
from staytrace.plans.reservation_state import ReservationState
from staytrace.runtime import cached
from staytrace.scale.joins import union_by_name
from staytrace.sources.tables import StoredTable, text_schema
from staytrace.streaming.runner import checkpointed_writer, start_batches

_SELL_FIELDS = ("confirmation_number", *SOLD_COLUMNS)


class RequestStream:
    """Appends each request, with its ``line_id``, to ``requests``, partitioned by ``request_kind``.

    Spark's file sink writes both partitions in one pass, and its readers see only committed batches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Location(spark, path)
        self._requests = self._root / "requests"

    def start(self, logs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume on a log stream. Without an ``interval``, stop when caught up."""
        writer = checkpointed_writer(
            exports.request_rows(request_lines(logs), "line_id"), self._root, interval
        )
        return writer.partitionBy("request_kind").start(self._requests.path, "parquet")

    def result(self) -> DataFrame:
        """Return the requests of both kinds written so far."""
        reader = self._root.spark.read.schema(
            f"line_id bigint, {text_schema(REQUEST_COLUMNS)}"
        )
        return (
            reader.parquet(self._requests.path)
            if self._requests.exists()
            else reader.parquet()
        )


class RoomOfferStream:
    """Appends each distinct room offer once both its response and its single-hotel request have arrived."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Location(spark, path)
        self._store = RoomOfferStore(spark, path)

    def start(self, logs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume on a log stream. Without an ``interval``, stop when caught up."""
        return start_batches(
            logs.select("line"), self._store.apply, self._root, interval
        )

    def result(self) -> DataFrame:
        """Return the room offers emitted so far."""
        return self._store.room_offers.read()


class OfferStream(RoomOfferStream):
    """Incrementally maintains both room offers and hotel offers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._store = OfferStore(spark, path)

    def result(self) -> DataFrame:
        """Return the current room and hotel offers."""
        return self._store.offers()


class StateStream:
    """Incrementally maintains the current state of each reservation."""

    def __init__(self, spark: SparkSession, path: str, paths: Paths = None) -> None:
        self._root = Location(spark, path)
        self._state = ReservationState(spark, path, paths)

    def start(self, blobs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume on a dump stream. Without an ``interval``, stop when caught up."""
        return start_batches(blobs, self._state.apply, self._root, interval)

    def result(self) -> DataFrame:
        """Return one row per reservation, including cancelled reservations."""
        return self._state.current()


class ReservationStream:
    """Appends a reservation, with its ``blob_id``, once both its sell and its booking event have arrived.

    Each batch joins new events to previously stored sells, and new sells to all events so far.
    """

    def __init__(self, spark: SparkSession, path: str, paths: Paths = None) -> None:
        self._root = root = Location(spark, path)
        self._paths = paths
        self._sells = StoredTable(
            root / "sells", f"blob_id bigint, {text_schema(_SELL_FIELDS)}"
        )
        self._events = StoredTable(
            root / "booking_events", text_schema(BOOKING_EVENT_COLUMNS), LOG_DAY
        )
        self.reservations = StoredTable(
            root / "reservations", f"blob_id bigint, {text_schema(RESERVATION_COLUMNS)}"
        )

    def start(
        self, logs: DataFrame, blobs: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume on a log stream and a dump stream. Without an ``interval``, stop when caught up."""
        sell_records = (
            sells(blobs, self._paths)
            .select("blob_id", *_SELL_FIELDS)
            .dropna(subset="confirmation_number")
        )
        events = select_fields(booking_lines(logs), *BOOKING_EVENT_COLUMNS)
        return start_batches(
            union_by_name(sell_records, events), self._apply, self._root, interval
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_sell = col("blob_id").isNotNull()
        join_keys = ["confirmation_number"]
        with cached(batch_df):
            new_sells = batch_df.filter(is_sell).select("blob_id", *_SELL_FIELDS)
            events = batch_df.filter(~is_sell).select(*BOOKING_EVENT_COLUMNS)
            new_events = self._events.unseen(events)
            matches = union_by_name(
                match_bookings(self._sells.rows_with(events, join_keys), new_events),
                match_bookings(
                    new_sells,
                    union_by_name(
                        self._events.rows_with(new_sells, join_keys), new_events
                    ),
                ),
            )
            # Commit matches first, so a retry never computes them from join state that already includes this batch.
            self.reservations.write(batch_id, matches)
            self._events.write(batch_id, new_events)
            self._sells.write(batch_id, new_sells)

    def result(self) -> DataFrame:
        """Return the reservations matched so far."""
        return self.reservations.read()
