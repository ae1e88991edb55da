"""Queries that run the text readers and writer against the archive tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staytrace.operators.blobs import FLAT_COLUMNS, parse_transactions
from staytrace.runtime import scratch_folder
from staytrace.sources import replay, text
from staytrace.sources.archive import frontend_logs, reservation_blobs


def scan_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the logs as gzipped files and read back every line."""
    return text.scan_logs(
        spark, replay.stage_log_files(frontend_logs(spark, data_dir))
    ).select("line")


def scan_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the dump as text files and read back every line with its repaired JSON."""
    return text.scan_blobs(spark, replay.stage_dump(reservation_blobs(spark, data_dir)))


def write_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump's flat columns as comma-delimited text and return the written lines."""
    output_dir = scratch_folder(spark, "export") / "flat_blobs"
    transactions = parse_transactions(reservation_blobs(spark, data_dir)).select(
        *FLAT_COLUMNS
    )
    text.write_delimited(transactions, output_dir.path, single_file=False)
    return text.read_lines(spark, output_dir.literal)
