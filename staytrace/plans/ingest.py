"""Incremental ingestion of log files into the message table. Each file is loaded once."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.types import StructType

from staytrace.files import Location
from staytrace.functions.markers import is_message
from staytrace.functions.times import format_day
from staytrace.operators.extract import with_fields
from staytrace.operators.messages import STORED_FIELDS
from staytrace.sources.tables import StoredTable, write_by_day
from staytrace.sources.text import file_names, log_files, new_files, read_files

MANIFEST_SCHEMA = (
    "file_name string, lines bigint, messages bigint, requests bigint, responses bigint, booking_lines bigint, "
    "first_time timestamp_ntz, last_time timestamp_ntz, last_line_id bigint, load_id string"
)
# Partition value for non-message lines. They are stored without their text so the manifest can count them.
OTHER_TRAFFIC = "none"


class MessageStore:
    """Parsed messages partitioned by day, with a manifest of the ingested files.

    Parsing dominates the cost of every job, so load each delivery once and pass :meth:`messages` to
    downstream jobs instead of raw lines. A load is committed only when it is recorded in the manifest. If a
    load fails partway, its files are ingested again and its uncommitted rows are never read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._messages = Location(spark, path) / "messages"
        self._ledger = StoredTable(Location(spark, path) / "ledger", MANIFEST_SCHEMA)

    def load(self, log_prefix: str, skip_hidden: bool = False) -> int:
        """Load files matching ``log_prefix + "*.gz"`` whose names are not in the manifest and return their count."""
        manifest = self._ledger.read()
        files = new_files(log_files(self.spark, log_prefix, skip_hidden), manifest)
        if not files:
            return 0
        load_id = f"load-{uuid.uuid4().hex}"
        (first_line_id,) = manifest.agg(
            coalesce(F.max("last_line_id") + 1, lit(0))
        ).first()
        write_by_day(
            _parse(read_files(self.spark, files, first_line_id)),
            self._folder(load_id).path,
            "message_day",
        )
        file_stats = _file_totals(self._lines([load_id]))
        entries = (
            file_names(self.spark, files)
            .join(file_stats, "file_name", "left")
            .fillna(0)
        )
        self._ledger.write(
            self._ledger.next_batch_id(), entries.withColumn("load_id", lit(load_id))
        )
        return len(files)

    def ledger(self) -> DataFrame:
        """Return the manifest: line count, message counts by kind and time range for each loaded file."""
        return self._ledger.read().drop("last_line_id", "load_id")

    def messages(self) -> DataFrame:
        """Return all committed messages with their raw text, parsed fields and ``message_day`` partition column."""
        load_ids = [
            load_id
            for (load_id,) in self._ledger.read().select("load_id").distinct().collect()
        ]
        return self._lines(load_ids).filter(col("message_day") != OTHER_TRAFFIC)

    def _lines(self, load_ids: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema)
        if load_ids:
            reader = reader.option("basePath", self._messages.path)
        return reader.parquet(
            *(self._folder(load_id).literal for load_id in load_ids)
        ).select(*self._schema.names)

    @cached_property
    def _schema(self) -> StructType:
        return _parse(read_files(self.spark, {})).schema

    def _folder(self, load_id: str) -> Location:
        return self._messages / f"load_id={load_id}"


def _parse(lines: DataFrame) -> DataFrame:
    """Parse the fields of each line. Non-message lines are only counted, so their text is cleared before parsing."""
    flagged_df = lines.withColumn("is_message", is_message(col("line")))
    cleared_df = flagged_df.withColumn(
        "line", when(col("is_message"), col("line")).otherwise("")
    )
    day = when(col("is_message"), format_day(col("time").cast("date"))).otherwise(
        OTHER_TRAFFIC
    )
    return (
        with_fields(cleared_df, *STORED_FIELDS)
        .withColumn("message_day", day)
        .drop("is_message")
    )


def _file_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        count("*").alias("lines"),
        count_if(col("message_day") != OTHER_TRAFFIC).alias("messages"),
        count_if("is_request").alias("requests"),
        count_if("is_response").alias("responses"),
        count_if("is_booking").alias("booking_lines"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("line_id").alias("last_line_id"),
    )
