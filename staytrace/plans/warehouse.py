"""Loads gzipped logs and a reservation dump into clean and quarantine Parquet tables for analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, explode, lit

from staytrace.files import Location
from staytrace.functions.fields import null_if_unknown
from staytrace.operators.blobs import Paths, parse_transactions
from staytrace.operators.extract import select_fields
from staytrace.operators.messages import request_lines
from staytrace.plans import exports
from staytrace.plans.etl import FINISHED_MARKER
from staytrace.plans.reservation_state import current_reservations
from staytrace.quality.quarantine import (
    load_typed_room_offers,
    quarantine_blobs,
    quarantine_messages,
)
from staytrace.runtime import cached, run_concurrently
from staytrace.scale.joins import union_by_name
from staytrace.sources.text import dump_files, read_files, required_log_files

MESSAGE_TABLES = ("clean_messages", "rejected_messages")
BLOB_TABLES = ("clean_blobs", "rejected_blobs")
OFFER_TABLES = ("typed_offers", "rejected_offers")
TABLES = (
    *MESSAGE_TABLES,
    *BLOB_TABLES,
    *OFFER_TABLES,
    "requests",
    "hotel_offers",
    "current_reservations",
)


def load_warehouse(
    spark: SparkSession,
    log_prefix: str,
    output_dir: str,
    dump_path: str,
    blob_paths: Paths = None,
    skip_hidden: bool = False,
) -> None:
    """Write all ``TABLES`` under ``output_dir``, which must not exist, followed by the ``_FINISHED`` marker.

    Each table is built from the full input, including lines rejected by another table. Rejected rows are stored
    unchanged with their rejection reasons. Logs are decompressed once, and blob IDs are assigned in dump order.
    """
    output = Location(spark, output_dir)
    if output.exists():
        raise FileExistsError(f"{output_dir} exists; choose another output folder")
    logs = read_files(spark, required_log_files(spark, log_prefix, skip_hidden))
    blobs = read_files(spark, dump_files(spark, dump_path)).withColumnRenamed(
        "line_id", "blob_id"
    )

    def write_table(name: str, df: DataFrame) -> None:
        df.write.parquet((output / name).path)

    message_dfs = quarantine_messages(logs, output_dir, MESSAGE_TABLES)
    with cached(
        exports.export_fields(union_by_name(*(df.select("line") for df in message_dfs)))
    ) as messages:
        # Write one table first to populate the cache before the rest run concurrently.
        write_table("requests", exports.request_rows(request_lines(messages)))
        remaining_writes = [
            lambda: write_table("hotel_offers", exports.hotel_offers(messages)),
            lambda: load_typed_room_offers(
                exports.room_offers(messages), output_dir, OFFER_TABLES
            ),
            lambda: quarantine_blobs(blobs, output_dir, BLOB_TABLES, blob_paths),
            lambda: write_table(
                "current_reservations", current_reservations(blobs, blob_paths)
            ),
        ]
        run_concurrently(spark, remaining_writes)
    (output / FINISHED_MARKER).write_text("")


def table_summary(
    spark: SparkSession, output_dir: str, blob_paths: Paths = None
) -> DataFrame:
    """Return ``row_count``, rows ``with_office`` and distinct ``offices`` for each table of a completed load.

    A misconfigured blob path is easy to spot, as the blob tables report zero offices.
    """
    output = Location(spark, output_dir)
    if not (output / FINISHED_MARKER).exists():
        raise FileNotFoundError(f"no finished load under {output_dir}")

    def read_office_ids(name: str) -> DataFrame:
        def read_col(column_name: str) -> DataFrame:
            return spark.read.schema(f"{column_name} string").parquet(
                (output / name).literal
            )

        if name in MESSAGE_TABLES:
            return select_fields(read_col("line"), "office_id")
        return (
            parse_transactions(read_col("line"), blob_paths)
            if name == "rejected_blobs"
            else read_col("office_id")
        )

    office = null_if_unknown("office_id").alias("office")
    is_row = lit(True).alias("is_row")
    office_dfs = [
        read_office_ids(name).select(lit(name).alias("table_name"), office, is_row)
        for name in TABLES
    ]
    table_names_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(TABLES))).alias("table_name")
    )
    return (
        union_by_name(*office_dfs, table_names_df)
        .groupBy("table_name")
        .agg(
            count("is_row").alias("row_count"),
            count("office").alias("with_office"),
            count_distinct("office").alias("offices"),
        )
    )
