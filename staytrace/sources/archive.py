"""The raw archive: delivered text stored one row per line, in three Parquet tables under one folder."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from staytrace.files import Location
from staytrace.sources.text import new_files, read_files

LOG_SCHEMA = "line_id bigint, file_name string, delivered_at timestamp_ntz, node string, line string"
BLOB_SCHEMA = (
    "blob_id bigint, file_name string, delivered_at timestamp_ntz, line string"
)
REPORT_SCHEMA = (
    "report_id bigint, file_name string, delivered_at timestamp_ntz, line string"
)
SCHEMAS = {
    "frontend_logs": LOG_SCHEMA,
    "reservation_blobs": BLOB_SCHEMA,
    "report_logs": REPORT_SCHEMA,
}


def frontend_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that the front-end servers wrote: searches, answers, bookings and other traffic."""
    return _read(spark, data_dir, "frontend_logs")


def reservation_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reservation dump: one transaction per line, as JSON with doubled quotes."""
    return _read(spark, data_dir, "reservation_blobs")


def report_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pipe-delimited back-end reports of searches and price checks."""
    return _read(spark, data_dir, "report_logs")


def _folder(spark: SparkSession, data_dir: str, table: str) -> Location:
    return Location(spark, str(data_dir)) / f"{table}.parquet"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(
        _folder(spark, data_dir, table).literal, recursiveFileLookup=True
    )


def archive_files(
    spark: SparkSession, files: Mapping[Location, int], data_dir: str, table: str
) -> int:
    """Append the ``files`` whose names are not yet in the table, and return the number of files added.

    The rows are committed atomically, with ids greater than all existing ones, so the table can be read as a stream.
    """
    table_dir = _folder(spark, data_dir, table).make_folder()
    existing = _read(spark, data_dir, table)
    if files := new_files(files, existing):
        id_col = existing.columns[0]
        (first_id,) = existing.agg(coalesce(F.max(id_col) + 1, lit(0))).first()
        lines = read_files(spark, files, first_id).withColumnRenamed("line_id", id_col)
        staging_dir = table_dir / f"_draft-{uuid.uuid4().hex}"
        lines.to(existing.schema).write.parquet(staging_dir.path)
        staging_dir.move_to(table_dir / f"from-{first_id}")
    return len(files)
