"""Request table partitioned by day, with backfill for late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from staytrace.files import Location
from staytrace.functions.times import format_day
from staytrace.operators.extract import with_fields
from staytrace.operators.messages import request_lines
from staytrace.plans.exports import REQUEST_COLUMNS, request_rows
from staytrace.runtime import cached
from staytrace.sources.tables import text_schema, write_by_day

SCHEMA = f"line_id bigint, {text_schema(REQUEST_COLUMNS)}, backfilled boolean, request_day string"


def _requests(logs: DataFrame, late: bool) -> DataFrame:
    filtered_df = with_fields(
        request_lines(logs), "generate_time", "day", "is_late"
    ).filter(col("is_late") == late)
    requests = request_rows(filtered_df, "line_id", "day")
    return requests.withColumns(
        {"backfilled": lit(late), "request_day": format_day(col("day"))}
    ).drop("day")


def store_timely_requests(logs: DataFrame, path: str) -> None:
    """Create the table from on-time requests, excluding those delivered more than 24 hours late."""
    write_by_day(_requests(logs, late=False), path, "request_day")


def backfill_late_requests(logs: DataFrame, path: str) -> None:
    """Append late-arriving requests to their day partitions. No other partitions are read or written.

    Requests whose ``line_id`` is already in the table are skipped, so the backfill is idempotent.
    """
    with cached(_requests(logs, late=True)) as late_df:
        days = [day for (day,) in late_df.select("request_day").distinct().collect()]
        stored_df = read_requests(logs.sparkSession, path).filter(
            col("request_day").isin(days) & col("backfilled")
        )
        write_by_day(
            late_df.join(stored_df, "line_id", "left_anti"),
            path,
            "request_day",
            mode="append",
        )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the request table, including the ``request_day`` partition column and ``backfilled`` flag."""
    return spark.read.schema(SCHEMA).parquet(Location(spark, path).literal)


def requests_per_day(requests: DataFrame) -> DataFrame:
    """Count total ``requests`` and ``late_requests`` by day and request kind."""
    return requests.groupBy("request_day", "request_kind").agg(
        count("*").alias("requests"), count_if("backfilled").alias("late_requests")
    )
