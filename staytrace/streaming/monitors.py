"""Streaming monitors for service traffic, visits, unanswered searches and availability.

Each batch is pre-aggregated, then either appended as changes or merged into the few daily partitions it can affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from staytrace.files import Location
from staytrace.functions.fields import known
from staytrace.functions.times import DAY, HOUR, from_seconds
from staytrace.operators.extract import KEY, select_fields, with_fields
from staytrace.operators.messages import (
    KINDS,
    filter_messages_by_flags,
    select_messages,
)
from staytrace.runtime import cached
from staytrace.scale.joins import lookup, union_by_name
from staytrace.scale.ranks import top_per_group
from staytrace.scale.timeline import bucket_index, with_session_start
from staytrace.sources.archive import LOG_SCHEMA
from staytrace.sources.tables import StoredTable, text_schema
from staytrace.streaming.runner import start_batches


def _timely_messages(logs: DataFrame, *fields: str) -> DataFrame:
    """Return messages that have a conversation id and a timestamp and were delivered within 24 hours."""
    messages = select_fields(
        select_messages(logs), "dcx_id", "second", "is_late", *fields
    )
    return messages.filter(
        known("dcx_id") & col("second").isNotNull() & ~col("is_late")
    ).drop("is_late")


class ChannelWindowStream:
    """Counts messages by kind and channel type in one-hour windows that slide every 15 minutes.

    Late messages and messages without a timestamp are not counted; they are quarantined in ``set_aside``.
    """

    LENGTH = HOUR
    SLIDE = HOUR // 4
    _COUNTS = ("requests", "responses", "booking_lines")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = root = Location(spark, path)
        schema = "start bigint, sap_type string, requests bigint, responses bigint, booking_lines bigint"
        self._windows = StoredTable(root / "windows", schema, f"floor(start / {DAY})")
        self.set_aside = StoredTable(root / "set_aside", f"{LOG_SCHEMA}, reason string")

    def start(self, logs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume on a log stream. Without an ``interval``, stop when caught up."""
        reason = when(col("second").isNull(), "no_time").when(col("is_late"), "late")
        messages = with_fields(
            select_messages(logs), *KINDS, "sap_type", "second", "is_late"
        )
        classified = messages.withColumns(
            {"reason": reason, "line": when(reason.isNotNull(), col("line"))}
        )
        return start_batches(classified, self._apply, self._root, interval)

    def _apply(self, messages: DataFrame, batch_id: int) -> None:
        totals = [F.sum(name).alias(name) for name in self._COUNTS]
        window_starts = sequence(
            col("quarter") - self.LENGTH + self.SLIDE, "quarter", lit(self.SLIDE)
        )
        with cached(messages):
            self.set_aside.write(batch_id, messages.dropna(subset="reason"))
            batch_counts = (
                messages.filter(col("reason").isNull())
                .groupBy(
                    (bucket_index("second", self.SLIDE) * self.SLIDE).alias("quarter"),
                    "sap_type",
                )
                .agg(
                    *(
                        count_if(kind).alias(name)
                        for kind, name in zip(KINDS, self._COUNTS)
                    )
                )
                .withColumn("start", explode(window_starts))
            )
            days = self._windows.partitions_of(batch_counts)
            merged = (
                union_by_name(self._windows.read(days), batch_counts)
                .groupBy("start", "sap_type")
                .agg(*totals)
            )
            self._windows.write(batch_id, merged, replacing=days)

    def result(self) -> DataFrame:
        """Return the current counts, including windows that are still open."""
        window_start = from_seconds(col("start")).alias("window_start")
        return self._windows.read().select(window_start, "sap_type", *self._COUNTS)


class VisitStream:
    """Sessionizes each conversation into visits, splitting on inactivity gaps longer than ``gap_seconds``.

    An out-of-order message may extend a visit or merge two. A visit is abandoned if it has a
    single-hotel request but no confirmed booking.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 1800) -> None:
        self._root = Location(spark, path)
        self._gap = gap_seconds
        schema = (
            "dcx_id string, first_second bigint, last_second bigint, "
            "messages bigint, single_requests bigint, bookings bigint"
        )
        self._visits = StoredTable(
            self._root / "visits", schema, f"floor(last_second / {DAY})"
        )

    def start(self, logs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume on a log stream. Without an ``interval``, stop when caught up."""
        messages = _timely_messages(
            logs, "is_single", "is_booking", "confirmation_number"
        )
        return start_batches(messages, self._apply, self._root, interval)

    def _apply(self, messages: DataFrame, batch_id: int) -> None:
        partial_visits = messages.groupBy(
            "dcx_id", bucket_index("second", self._gap).alias("slice")
        ).agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            count("*").alias("messages"),
            count_if("is_single").alias("single_requests"),
            count_if(col("is_booking") & known("confirmation_number")).alias(
                "bookings"
            ),
        )
        with cached(messages):
            (min_event_time,) = messages.agg(F.min("second")).first()
            if min_event_time is None:
                return
            # This batch cannot affect visits that ended more than one gap before its earliest message.
            days = {
                day
                for day in self._visits.partitions()
                if int(day) >= (min_event_time - self._gap) // DAY
            }
            visits = (
                with_session_start(
                    union_by_name(self._visits.read(days), partial_visits),
                    ["dcx_id"],
                    self._gap,
                )
                .groupBy("dcx_id", "session_start")
                .agg(
                    F.min("first_second").alias("first_second"),
                    F.max("last_second").alias("last_second"),
                    *(
                        F.sum(name).alias(name)
                        for name in ("messages", "single_requests", "bookings")
                    ),
                )
            )
            self._visits.write(batch_id, visits, replacing=days)

    def result(self) -> DataFrame:
        """Return all visits so far, including those that are still open."""
        return self._visits.read().select(
            "dcx_id",
            from_seconds(col("first_second")).alias("started_at"),
            from_seconds(col("last_second")).alias("ended_at"),
            "messages",
            "single_requests",
            ((col("single_requests") > 0) & (col("bookings") == 0)).alias("abandoned"),
        )


class UnansweredStream:
    """Raises an alert for each search with no response within ``timeout_seconds`` of its first request.

    An alert is raised in the request's batch and retracted if a response within the timeout is delivered later.
    Both are appended to the ``changes`` changelog, where the latest row per key is the current state.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout_seconds: int = 30
    ) -> None:
        self._root = root = Location(spark, path)
        self._timeout = timeout_seconds
        event_schema = f"{text_schema(KEY)}, second bigint"
        history_schema = f"{event_schema}, request struct<line_id bigint, office_id string>, has_response boolean"
        self._history = StoredTable(
            root / "history", history_schema, fold=self._decisive
        )
        changes_schema = f"{text_schema(KEY)}, alert struct<second bigint, office_id string>, batch_id bigint"
        self.changes = StoredTable(
            root / "alerts", changes_schema, fold=self._last_changes
        )

    def start(self, logs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume on a log stream. Without an ``interval``, stop when caught up."""
        messages = _timely_messages(
            logs, "seq_nb", "line_id", "office_id", "is_request", "is_response"
        )
        return start_batches(
            messages.filter("is_request OR is_response"),
            self._apply,
            self._root,
            interval,
        )

    def _apply(self, messages: DataFrame, batch_id: int) -> None:
        events = messages.groupBy(*KEY, "second").agg(
            F.min(when(col("is_request"), struct("line_id", "office_id"))).alias(
                "request"
            ),
            F.max("is_response").alias("has_response"),
        )
        with cached(events), cached(self._history.rows_with(events, KEY)) as history:
            previous_alerts = self._alerts(history).withColumnRenamed("alert", "before")
            joined = self._alerts(union_by_name(history, events)).join(
                previous_alerts, list(KEY), "full"
            )
            changed = joined.filter(~col("alert").eqNullSafe(col("before")))
            # Commit changes first, so a retry never computes them from history that already includes this batch.
            self.changes.write(
                batch_id, changed.withColumn("batch_id", lit(batch_id).cast("bigint"))
            )
            self._history.write(batch_id, events)

    def _with_first_request(self, history: DataFrame) -> DataFrame:
        first_requests = top_per_group(
            history.dropna(subset="request"), KEY, ["second", "request.line_id"], 1
        )
        return lookup(
            history,
            first_requests.select(
                *KEY, struct("second", "request.office_id").alias("alert")
            ),
            KEY,
            "left",
        )

    def _alerts(self, history: DataFrame) -> DataFrame:
        is_answered = col("has_response") & (
            col("second") - col("alert.second")
        ).between(0, self._timeout)
        searches = (
            self._with_first_request(history)
            .dropna(subset="alert")
            .groupBy(*KEY, "alert")
        )
        return (
            searches.agg(F.max(is_answered).alias("answered"))
            .filter(~col("answered"))
            .drop("answered")
        )

    def _decisive(self, history: DataFrame) -> DataFrame:
        """Prune later requests and timed-out responses; this is safe as a key's first request can only move earlier."""
        elapsed = coalesce(col("second") - col("alert.second"), lit(0))
        return self._with_first_request(history).filter(
            (elapsed == 0) | (col("has_response") & (elapsed <= self._timeout))
        )

    def _last_changes(self, changes: DataFrame) -> DataFrame:
        return top_per_group(changes, KEY, [desc("batch_id")], 1)

    def result(self) -> DataFrame:
        """Return the currently active alerts."""
        active_alerts = self._last_changes(self.changes.read()).dropna(subset="alert")
        return active_alerts.select(
            *KEY,
            from_seconds(col("alert.second")).alias("requested_at"),
            "alert.office_id",
        )


class AvailabilityStream:
    """Tracks the latest complete room list per hotel and stay. Out-of-order responses never replace newer ones.

    Each batch appends its own latest observations without reading the table. Superseded rows are filtered out
    on read and dropped permanently during compaction.
    """

    _STAY = ("property_id", "checkin_date", "checkout_date")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Location(spark, path)
        schema = (
            "property_id string, checkin_date date, checkout_date date, "
            "line_id bigint, observed_at timestamp_ntz, rooms int, open_rooms int"
        )
        self._latest = StoredTable(
            self._root / "availability", schema, fold=self._newest
        )

    def start(self, logs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume on a log stream. Without an ``interval``, stop when caught up."""
        responses = filter_messages_by_flags(
            logs, "opens_rooms", "closes_rooms", "is_response"
        )
        fields = (
            "property_id",
            "checkin",
            "checkout",
            "line_id",
            "time",
            "room_count",
            "open_rooms",
        )
        valid = (
            select_fields(responses, *fields, "nights")
            .filter(known("property_id"))
            .dropna(subset=["time", "nights"])
        )
        observations = valid.select(*fields).toDF(
            *self._STAY, "line_id", "observed_at", "rooms", "open_rooms"
        )
        return start_batches(observations, self._apply, self._root, interval)

    def _apply(self, observations: DataFrame, batch_id: int) -> None:
        self._latest.write(batch_id, self._newest(observations))

    def _newest(self, observations: DataFrame) -> DataFrame:
        return top_per_group(
            observations, self._STAY, [desc("observed_at"), desc("line_id")], 1
        ).drop("place")

    def result(self) -> DataFrame:
        """Return the latest total and open room counts per hotel and stay."""
        return self._newest(self._latest.read())
