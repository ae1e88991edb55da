"""Tests for stored tables and incremental jobs: replays, crash recovery, late data and partition-level backfills."""

from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, lit, xxhash64

from staytrace.files import Location
from staytrace.plans import exports, request_days
from staytrace.plans.ingest import MessageStore
from staytrace.plans.offer_store import OfferStore
from staytrace.plans.reservation_state import ReservationState
from staytrace.sources import replay, tables
from staytrace.sources.archive import frontend_logs, reservation_blobs
from staytrace.sources.tables import StoredTable
from staytrace.streaming.exports import (
    OfferStream,
    RequestStream,
    ReservationStream,
    RoomOfferStream,
    StateStream,
)
from staytrace.streaming.monitors import (
    AvailabilityStream,
    ChannelWindowStream,
    UnansweredStream,
    VisitStream,
)
from staytrace.streaming.runner import blob_stream, log_stream
from tests import builders
from tests.builders import NOON
from tests.compare import assert_matches_reference_sql, sorted_rows


def list_parquet_files(folder):
    return set(folder.rglob("*.parquet"))


@pytest.fixture
def crash_at_commit(monkeypatch):
    """Return a function that makes the n-th subsequent commit fail after its data files are written."""

    def inject_failure(n):
        commit_counter = count(1)
        original_write_text = Location.write_text

        def failing_write_text(location, text):
            if next(commit_counter) == n:
                raise OSError("power cut")
            original_write_text(location, text)

        monkeypatch.setattr(Location, "write_text", failing_write_text)

    return inject_failure


def test_stored_table_writes_are_idempotent_and_atomic(
    spark, tmp_path, crash_at_commit
):
    table = StoredTable(Location(spark, str(tmp_path)), "id bigint", "id div 10")
    assert table.read().collect() == []
    table.write(0, spark.range(8, 12))
    table.write(0, spark.range(100))
    crash_at_commit(1)
    with pytest.raises(OSError):
        table.write(2, spark.range(20, 21), replacing={"0"})
    assert sorted(sorted_rows(table.read())) == [(8,), (9,), (10,), (11,)]

    table.write(2, spark.range(20, 21), replacing={"0"})
    assert sorted_rows(table.read()) == [(10,), (11,), (20,)]
    assert table.partitions() == {"1", "2"}
    assert sorted(folder[-6:] for folder in table.superseded_folders()) == [
        "part=0",
        "part=2",
    ]
    with pytest.raises(ValueError, match="older"):
        table.write(1, spark.range(1))


def test_compaction_bounds_data_file_and_commit_record_counts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_AT", 3)
    table = StoredTable(
        Location(spark, str(tmp_path)),
        "id bigint",
        fold=lambda df: df.filter("id >= 0"),
    )
    for batch_id in range(17):
        table.write(
            batch_id,
            spark.range(1).select(
                explode(lit([batch_id, -1]).cast("array<long>")).alias("id")
            ),
        )
        assert len(table.read().inputFiles()) <= 5
    table.write(0, spark.range(100))
    assert sorted(sorted_rows(table.read().filter("id >= 0"))) == [
        (number,) for number in range(17)
    ]
    assert table.read().filter("id < 0").count() <= 5
    assert len(list((tmp_path / "batches").glob("*.json"))) == tables.RECENT_RECORDS


def test_ingest_loads_each_file_once(spark, tmp_path, crash_at_commit):
    store = MessageStore(spark, str(tmp_path / "store"))
    prefix = f"{tmp_path}/landing/"
    assert store.load(prefix) == 0 and store.messages().isEmpty()
    response = builders.response("HLPAR001", rooms=[builders.room()])
    builders.write_gzip(tmp_path / "landing/a.gz", [response, "", "noise"])
    builders.write_gzip(tmp_path / "landing/empty.gz", [])
    assert store.load(prefix) == 2

    builders.write_gzip(
        tmp_path / "landing/b.gz", [builders.request("HLPAR001"), "HBTLCR"]
    )
    crash_at_commit(1)
    with pytest.raises(OSError):
        store.load(prefix)
    assert store.messages().count() == 1
    assert store.load(prefix) == 1
    files = list_parquet_files(tmp_path)
    assert store.load(prefix) == 0 and list_parquet_files(tmp_path) == files

    assert sorted_rows(store.ledger()) == [
        ("a.gz", 3, 1, 0, 1, 0, NOON, NOON),
        ("b.gz", 2, 2, 1, 0, 1, NOON, NOON),
        ("empty.gz", 0, 0, 0, 0, 0, None, None),
    ]
    assert sorted_rows(store.messages().groupBy("message_day").count()) == [
        ("2024-03-01", 2),
        ("unknown", 1),
    ]
    assert exports.room_offers(store.messages()).count() == 1


def test_late_single_request_reclassifies_its_response(spark, tmp_path):
    def make_batch(*lines):
        return spark.createDataFrame([(line,) for line in lines], "line string")

    def get_offer_kinds():
        return sorted_rows(store.offers().select("offer_kind", "dcx_id"))

    store = OfferStore(spark, str(tmp_path))
    response = builders.response("HLPAR001", rooms=[builders.room()])
    store.apply(
        make_batch(
            response,
            builders.response("HLPAR001", key="D2:1-1", at=NOON - timedelta(3)),
        ),
        0,
    )
    assert get_offer_kinds() == [("hotel", "D1"), ("hotel", "D2")]
    hotel_files = list_parquet_files(tmp_path / "hotel_offers")
    for batch_id in (1, 1, 2):
        store.apply(
            make_batch(builders.request("HLPAR001"), *[response] * (batch_id - 1)),
            batch_id,
        )
        assert get_offer_kinds() == [("hotel", "D2"), ("room", "D1")]
    assert list_parquet_files(tmp_path / "hotel_offers") == hotel_files


@pytest.mark.parametrize("failing_commit", [2, 4])
def test_offer_merge_handles_crash_and_out_of_order_batches(
    spark, messy, tmp_path, crash_at_commit, failing_commit
):
    store = OfferStore(spark, str(tmp_path))
    earlier_batch, later_batch = replay.split_into_batches(
        frontend_logs(spark, messy), 2
    )
    store.apply(later_batch, 0)
    crash_at_commit(failing_commit)
    with pytest.raises(OSError):
        store.apply(earlier_batch, 1)
    store.apply(earlier_batch, 1)
    assert_matches_reference_sql(store.offers(), "incremental_offer_merge", messy)


def test_reservation_upsert_is_order_independent_and_idempotent(spark, messy, tmp_path):
    state = ReservationState(spark, str(tmp_path))
    earlier_batch, later_batch = replay.split_into_batches(
        reservation_blobs(spark, messy), 2
    )
    for batch_id, batch in [
        (0, later_batch),
        (1, earlier_batch),
        (1, earlier_batch),
        (2, earlier_batch),
    ]:
        state.apply(batch, batch_id)
    assert_matches_reference_sql(state.current(), "reservation_state_upsert", messy)


def test_backfill_writes_only_partitions_with_late_requests(spark, tmp_path):
    days = [NOON, NOON + timedelta(1)]
    lines = [(builders.request(at=day), day + timedelta(1)) for day in days]
    lines += [(builders.request(at=NOON), NOON + timedelta(1, 1))] * 2
    logs = frontend_logs(spark, builders.write_archive(tmp_path / "archive", lines))
    table = tmp_path / "requests"
    request_days.store_timely_requests(logs, str(table))
    before = list_parquet_files(table)
    request_days.backfill_late_requests(logs, str(table))
    after = list_parquet_files(table)
    assert before < after and {file.parent.name for file in after - before} == {
        "request_day=2024-03-01"
    }
    request_days.backfill_late_requests(logs, str(table))
    assert list_parquet_files(table) == after
    summary = request_days.requests_per_day(
        request_days.read_requests(spark, str(table))
    ).drop("request_kind")
    assert sorted_rows(summary) == [("2024-03-01", 3, 2), ("2024-03-02", 1, 0)]


@pytest.mark.parametrize(
    ("job_class", "name", "failing_commit"),
    [
        (RoomOfferStream, "stream_room_offers", 3),
        (ReservationStream, "stream_reservations", 2),
        (ReservationStream, "stream_reservations", 3),
        (ChannelWindowStream, "stream_channel_windows", 2),
        (VisitStream, "stream_conversation_visits", 1),
        (UnansweredStream, "stream_unanswered_requests", 2),
        (AvailabilityStream, "stream_latest_availability", 1),
    ],
)
def test_stream_recovers_from_crash(
    spark, messy, tmp_path, crash_at_commit, job_class, name, failing_commit
):
    """Rows arrive in two batches that overlap in event time, and the second batch fails once."""
    sources = [(frontend_logs(spark, messy), log_stream, str(tmp_path / "logs"))]
    if job_class is ReservationStream:
        sources.append(
            (reservation_blobs(spark, messy), blob_stream, str(tmp_path / "dump"))
        )

    def write_batch(is_first_half):
        for df, _, landing_dir in sources:
            df.filter((xxhash64(df.columns[0]) < 0) == is_first_half).write.mode(
                "append"
            ).parquet(landing_dir)

    def run_job():
        job = job_class(spark, str(tmp_path / "job"))
        job.start(
            *(
                read_stream(spark, landing_dir)
                for _, read_stream, landing_dir in sources
            )
        ).awaitTermination()
        return job.result()

    write_batch(True)
    run_job()
    write_batch(False)
    crash_at_commit(failing_commit)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job()
    assert_matches_reference_sql(run_job(), name, messy)
    assert_matches_reference_sql(run_job(), name, messy)


def test_request_stream_recovers_from_crash_between_write_and_checkpoint(
    spark, messy, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    job = RequestStream(spark, str(tmp_path / "job"))
    assert job.result().isEmpty()
    for batch in replay.split_into_batches(frontend_logs(spark, messy), 2):
        batch.write.mode("append").parquet(landing_dir)
        job.start(log_stream(spark, landing_dir)).awaitTermination()
    for name in ("1", ".1.crc"):
        (tmp_path / "job/_progress/commits" / name).rename(tmp_path / name)
    job.start(log_stream(spark, landing_dir)).awaitTermination()
    assert (tmp_path / "job/_progress/commits/1").exists()
    assert_matches_reference_sql(job.result(), "stream_requests", messy)
    assert len(list((tmp_path / "job/requests").glob("request_kind=*"))) == 2


@pytest.mark.parametrize(
    ("job_class", "name"),
    [
        (OfferStream, "incremental_offer_merge"),
        (StateStream, "reservation_state_upsert"),
        (UnansweredStream, "stream_unanswered_requests"),
        (AvailabilityStream, "stream_latest_availability"),
    ],
)
def test_compaction_preserves_results(
    spark, messy, tmp_path, monkeypatch, job_class, name
):
    monkeypatch.setattr(tables, "MERGE_AT", 1)
    read, read_stream = (
        (reservation_blobs, blob_stream)
        if job_class is StateStream
        else (frontend_logs, log_stream)
    )
    landing_dir = str(tmp_path / "landing")
    job = job_class(spark, str(tmp_path / "job"))
    read(spark, messy).repartition(3).write.parquet(landing_dir)
    job.start(read_stream(spark, landing_dir, bytes_per_batch=1)).awaitTermination()
    assert_matches_reference_sql(job.result(), name, messy)


@pytest.mark.parametrize(
    "job_class",
    [OfferStream, ReservationStream, StateStream, UnansweredStream, AvailabilityStream],
)
def test_small_batch_does_not_shuffle_or_rewrite_history(
    spark, tmp_path, shuffled_rows, job_class
):
    def write_batch(numbers):
        lines = []
        for number in numbers:
            hotel, matched_key, orphan_key = (
                f"HLPAR{number}",
                f"A{number}:1-1",
                f"B{number}:1-1",
            )
            lines += [
                builders.request(hotel, key=matched_key),
                builders.request(key=f"C{number}:1-1"),
            ]
            lines += [
                builders.response(hotel, rooms=[builders.room()], key=key)
                for key in (matched_key, orphan_key)
            ]
            lines += [builders.booking_line(f"{number:010}", key=matched_key)]
        blobs = [builders.blob(f"{number:010}") for number in numbers]
        archive = builders.write_archive(
            tmp_path / f"archive-{numbers[0]}", lines, blobs
        )
        frontend_logs(spark, archive).write.mode("append").parquet(
            str(tmp_path / "logs")
        )
        reservation_blobs(spark, archive).write.mode("append").parquet(
            str(tmp_path / "dump")
        )

    def run_job():
        logs = log_stream(spark, str(tmp_path / "logs"))
        dump = blob_stream(spark, str(tmp_path / "dump"))
        streams = {ReservationStream: (logs, dump), StateStream: (dump,)}.get(
            job_class, (logs,)
        )
        job_class(spark, str(tmp_path / "job")).start(*streams).awaitTermination()

    write_batch(range(1000))
    run_job()
    write_batch(range(999, 1001))
    existing_files = list_parquet_files(tmp_path / "job")
    assert 0 < shuffled_rows(run_job) < 300
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(tmp_path / "job") - existing_files
        )
        < 20
    )


def test_quarantines_raw_messages_with_late_or_missing_timestamps(spark, tmp_path):
    on_time = builders.request()
    late = builders.request(at=NOON - timedelta(3))
    archive = builders.write_archive(
        tmp_path / "archive", [on_time, late, "HBTLCR", "other traffic"]
    )
    frontend_logs(spark, archive).write.parquet(str(tmp_path / "landing"))
    job = ChannelWindowStream(spark, str(tmp_path / "job"))
    job.start(log_stream(spark, str(tmp_path / "landing"))).awaitTermination()
    quarantined = job.set_aside.read().select("line_id", "line", "reason")
    assert sorted_rows(quarantined) == [(1, late, "late"), (2, "HBTLCR", "no_time")]
    assert {row.requests for row in job.result().collect()} == {1}


def stream_one_by_one(spark, base_dir, job_class, lines, order):
    """Stream one line per batch in the given line ID order and return the job's result after each batch."""
    logs = frontend_logs(spark, builders.write_archive(base_dir / "archive", lines))
    job = job_class(spark, str(base_dir / "job"))
    landing_dir = str(base_dir / "landing")
    results = []
    for line_id in order:
        logs.filter(col("line_id") == line_id).write.mode("append").parquet(landing_dir)
        job.start(log_stream(spark, landing_dir)).awaitTermination()
        results.append(sorted_rows(job.result()))
    return results


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 0, 2)])
def test_alert_breaks_ties_by_line_id_and_is_retracted_on_response(
    spark, tmp_path, order
):
    lines = [builders.request(office="FIRST"), builders.request(office="AGAIN")]
    lines.append(builders.response(at=NOON + timedelta(seconds=30)))
    _, before_response, after_response = stream_one_by_one(
        spark, tmp_path, UnansweredStream, lines, order
    )
    assert (before_response, after_response) == ([("D1", "1-1", NOON, "FIRST")], [])


def test_out_of_order_event_merges_two_visits_across_midnight(spark, tmp_path):
    times = [NOON + timedelta(hours=hours) for hours in (11.5, 12, 12.5)]
    lines = [
        builders.request("HLPAR001", at=times[0]),
        builders.request(at=times[1]),
        builders.booking_line(at=times[2]),
    ]
    _, separate_visits, merged_visits = stream_one_by_one(
        spark, tmp_path, VisitStream, lines, (0, 2, 1)
    )
    assert [visit[-1] for visit in separate_visits] == [True, False]
    assert merged_visits == [("D1", times[0], times[2], 3, 1, False)]


def test_running_stream_processes_backlog_in_multiple_batches(spark, messy, tmp_path):
    landing_dir = str(tmp_path / "landing")
    job = RequestStream(spark, str(tmp_path / "job"))
    frontend_logs(spark, messy).repartition(3).write.parquet(landing_dir)
    query = job.start(
        log_stream(spark, landing_dir, bytes_per_batch=1), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sum(progress["numInputRows"] > 0 for progress in query.recentProgress) == 3
    assert_matches_reference_sql(job.result(), "stream_requests", messy)


def test_offers_are_merged_as_arrays_and_deduplicated(spark, tmp_path, shuffled_rows):
    def merge_batch(batch_id, numbers):
        hotels = [f"HLPAR{n}" for n in numbers]
        rooms = [builders.room(f"R{n}") for n in numbers]
        lines = [
            builders.request("HLPAR001"),
            builders.response("HLPAR001", rooms=rooms),
        ]
        lines += [
            builders.response(*hotels, key="D2:1-1"),
            builders.response("HLNCE1", hotels[0], key="broken"),
        ]
        store.apply(
            spark.createDataFrame([(line,) for line in lines], "line string"), batch_id
        )

    store = OfferStore(spark, str(tmp_path))
    assert shuffled_rows(lambda: merge_batch(0, range(300))) < 100
    assert shuffled_rows(lambda: merge_batch(1, range(200, 500))) < 100
    offer_counts = store.offers().groupBy("offer_kind", "dcx_id").count()
    assert sorted_rows(offer_counts) == [
        ("hotel", "D2", 500),
        ("hotel", "not0_1_3", 3),
        ("room", "D1", 500),
    ]
