"""Incremental updates to the room and hotel offer tables as log batches arrive."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    lit,
    when,
)

from staytrace.files import Location
from staytrace.functions.fields import ROOM
from staytrace.operators.correlate import multi_responses, single_responses
from staytrace.operators.extract import KEY
from staytrace.plans import exports
from staytrace.plans.exports import HOTEL_OFFER_COLUMNS, ROOM_OFFER_COLUMNS
from staytrace.runtime import cached, run_concurrently
from staytrace.scale.joins import union_by_name
from staytrace.sources.tables import StoredTable, text_schema

# Duplicate export rows share a timestamp, so they always fall in the same day partition.
LOG_DAY = "coalesce(string(try_cast(substr(generate_time, 1, 10) AS date)), 'unknown')"

_ROOM_LIST_SCHEMA = f"{text_schema(HOTEL_OFFER_COLUMNS)}, rooms array<struct<{text_schema(ROOM)}, is_open boolean>>"

# Facts in the key index: the key has a single-hotel request, its hotel rows were stored, or they were soft-deleted.
_SINGLE = "single"
_LISTED = "listed"
_WITHDRAWN = "withdrawn"


class _Batch(NamedTuple):
    """A batch's messages, its keys with a single-hotel request, and the keys whose first one is in this batch."""

    id: int
    messages: DataFrame
    single: DataFrame
    newly_single: DataFrame


class RoomOfferStore:
    """Deduplicated room offers from all batches applied so far.

    Room offers are emitted once a response and a single-hotel request with the same key have both arrived, in
    either order and with no time limit. Until then, the parsed response is buffered in a separate table.
    A narrow index records each (key, fact) pair once. Each batch appends to the tables and shuffles
    only the stored rows that match its keys.
    """

    _parse = staticmethod(exports.room_offer_fields)

    def __init__(self, spark: SparkSession, path: str) -> None:
        root = Location(spark, path)
        self.room_offers = StoredTable(
            root / "room_offers", text_schema(ROOM_OFFER_COLUMNS), LOG_DAY
        )
        self._keys = StoredTable(root / "keys", text_schema([*KEY, "fact"]), "fact")
        self._waiting = StoredTable(
            root / "waiting_responses", _ROOM_LIST_SCHEMA, fold=self._still_waiting
        )

    def apply(self, logs: DataFrame, batch_id: int) -> None:
        """Merge one batch of log lines. On failure, retry with the same batch."""
        is_single = col("asks") | col("was_single")
        is_newly_single = col("asks") & ~col("was_single")
        rules = {
            _SINGLE: is_newly_single,
            _LISTED: col("lists") & ~is_single & ~col("was_listed"),
            _WITHDRAWN: is_newly_single & col("was_listed"),
        }
        with cached(self._parse(logs)) as messages, cached(
            self._key_states(messages)
        ) as key_states:
            batch = _Batch(
                batch_id,
                messages,
                key_states.filter(is_single),
                key_states.filter(is_newly_single),
            )
            run_concurrently(
                messages.sparkSession,
                [partial(merge, batch) for merge in self._merges()],
            )
            # Write the index last so that a retried batch identifies the same keys as new.
            new_fact = explode(
                array_compact(
                    array(*(when(cond, fact) for fact, cond in rules.items()))
                )
            )
            self._keys.write(batch_id, key_states.withColumn("fact", new_fact))

    def _key_states(self, messages: DataFrame) -> DataFrame:
        """Return the current and previous state flags for each key in the batch.

        ``asks`` and ``lists`` flag a single-hotel request and a hotel list in this batch.
        ``was_single`` and ``was_listed`` come from the key index.
        """
        batch_df = messages.select(
            *KEY, col("is_single").alias("asks"), self._lists_hotels().alias("lists")
        )
        prior = {f"was_{fact}": col("fact") == fact for fact in (_SINGLE, _LISTED)}
        flags = [(count_if(name) > 0).alias(name) for name in ("asks", "lists", *prior)]
        return (
            union_by_name(
                batch_df, self._keys.rows_with(messages, KEY).withColumns(prior)
            )
            .groupBy(*KEY)
            .agg(*flags)
        )

    def _lists_hotels(self) -> Column:
        return lit(False)

    def _merges(self) -> list[Callable[[_Batch], None]]:
        return [self._merge_rooms, self._hold_responses]

    def _merge_rooms(self, batch: _Batch) -> None:
        batch_matches = single_responses(
            exports.room_lists(batch.messages), batch.single
        )
        buffered_matches = self._waiting.rows_with(batch.newly_single, KEY)
        self.room_offers.write_unseen(
            batch.id, union_by_name(batch_matches, buffered_matches), exports.ROOMS
        )

    def _hold_responses(self, batch: _Batch) -> None:
        self._waiting.write(
            batch.id, multi_responses(exports.room_lists(batch.messages), batch.single)
        )

    def _still_waiting(self, responses: DataFrame) -> DataFrame:
        return multi_responses(
            responses,
            self._keys.rows_with(responses, KEY).filter(col("fact") == _SINGLE),
        )


class OfferStore(RoomOfferStore):
    """Room and hotel offers from all batches applied so far.

    A response is treated as a hotel list until a single-hotel request with the same key arrives. That request
    soft-deletes its hotel rows by marking the key as withdrawn. These rows are filtered out on read and removed
    during compaction.
    """

    _parse = staticmethod(exports.all_offer_fields)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        folder = Location(spark, path) / "hotel_offers"
        self._hotels = StoredTable(
            folder, text_schema(HOTEL_OFFER_COLUMNS), LOG_DAY, self._not_withdrawn
        )

    def hotel_offers(self) -> DataFrame:
        """Return the current hotel offers, excluding withdrawn keys."""
        return self._not_withdrawn(self._hotels.read())

    def offers(self) -> DataFrame:
        """Return the union of room and hotel offers, tagged by ``offer_kind``. Hotel rows have null room columns."""
        rooms = self.room_offers.read().withColumn("offer_kind", lit("room"))
        hotels = self.hotel_offers().withColumn("offer_kind", lit("hotel"))
        return union_by_name(rooms, hotels).select("offer_kind", *ROOM_OFFER_COLUMNS)

    def _lists_hotels(self) -> Column:
        return col("is_complete")

    def _merges(self) -> list[Callable[[_Batch], None]]:
        return [*super()._merges(), self._merge_hotels]

    def _merge_hotels(self, batch: _Batch) -> None:
        hotel_lists = multi_responses(exports.hotel_lists(batch.messages), batch.single)
        self._hotels.write_unseen(batch.id, hotel_lists, exports.HOTELS)

    def _not_withdrawn(self, hotels: DataFrame) -> DataFrame:
        return multi_responses(hotels, self._keys.read([_WITHDRAWN]))
