"""Queries that replay a folder's archive tables through the streaming jobs.

The archive is replayed in its original order as several deliveries. After each one, the job resumes
from its checkpoint, processes the new files and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staytrace.runtime import scratch_folder
from staytrace.sources.archive import frontend_logs, reservation_blobs
from staytrace.sources.replay import replay_deliveries
from staytrace.streaming.exports import (
    RequestStream,
    ReservationStream,
    RoomOfferStream,
)
from staytrace.streaming.monitors import (
    AvailabilityStream,
    ChannelWindowStream,
    UnansweredStream,
    VisitStream,
)
from staytrace.streaming.runner import blob_stream, log_stream


def _replay_log(spark: SparkSession, data_dir: str, job_class: type) -> DataFrame:
    work_dir = scratch_folder(spark, "stream")
    job = job_class(spark, (work_dir / "job").path)
    landing = work_dir / "logs"
    for _ in replay_deliveries(frontend_logs(spark, data_dir), landing):
        job.start(log_stream(spark, landing.path)).awaitTermination()
    return job.result()


def stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return the exported requests of both kinds."""
    return _replay_log(spark, data_dir, RequestStream)


def stream_room_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return all emitted room offers."""
    return _replay_log(spark, data_dir, RoomOfferStream)


def stream_channel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return the one-hour sliding window counts per channel type."""
    return _replay_log(spark, data_dir, ChannelWindowStream)


def stream_conversation_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return the visits of each conversation."""
    return _replay_log(spark, data_dir, VisitStream)


def stream_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return the unanswered-search alerts that remain active."""
    return _replay_log(spark, data_dir, UnansweredStream)


def stream_latest_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return the latest availability per hotel and stay."""
    return _replay_log(spark, data_dir, AvailabilityStream)


def stream_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and the dump together and return the matched reservations."""
    work_dir = scratch_folder(spark, "stream")
    job = ReservationStream(spark, (work_dir / "job").path)
    log_dir = work_dir / "logs"
    dump_dir = work_dir / "dump"
    for _ in zip(
        replay_deliveries(frontend_logs(spark, data_dir), log_dir),
        replay_deliveries(reservation_blobs(spark, data_dir), dump_dir),
    ):
        job.start(
            log_stream(spark, log_dir.path), blob_stream(spark, dump_dir.path)
        ).awaitTermination()
    return job.result()
