"""Streaming file sources and checkpointed micro-batch writers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staytrace.files import Location
from staytrace.sources.archive import BLOB_SCHEMA, LOG_SCHEMA

BYTES_PER_BATCH = 64 * 2**30


def _file_stream(
    spark: SparkSession, landing: str, schema: str, bytes_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_batch
    )
    # By default Spark skips files over a week older than the newest one, which would drop late deliveries.
    return reader.option("maxFileAge", "36500d").parquet(landing)


def log_stream(
    spark: SparkSession, landing: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream log rows from Parquet files under ``landing``. A backlog is split into multiple batches."""
    return _file_stream(spark, landing, LOG_SCHEMA, bytes_per_batch)


def blob_stream(
    spark: SparkSession, landing: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream dump rows from Parquet files under ``landing``. A backlog is split into multiple batches."""
    return _file_stream(spark, landing, BLOB_SCHEMA, bytes_per_batch)


def checkpointed_writer(
    stream: DataFrame, root: Location, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``root``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it processes
    all available data and then stops, and can be resumed later.
    """
    writer = stream.writeStream.option("checkpointLocation", (root / "_progress").path)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: Location,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. A failed batch is replayed on restart."""
    return (
        checkpointed_writer(stream, root, interval).foreachBatch(process_batch).start()
    )
