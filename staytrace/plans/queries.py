"""Entry points that run the batch jobs against the archive tables in a directory.

The archive is replayed as the files or batches each job expects, and results are read back from the job's output.
Output goes to a temporary directory unless ``output_dir`` is provided.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staytrace.plans import documents, etl, exports, request_days, warehouse
from staytrace.plans.ingest import MessageStore
from staytrace.plans.offer_store import OfferStore
from staytrace.plans.reservation_state import ReservationState
from staytrace.runtime import materialize, output_folder, scratch_folder
from staytrace.sources import replay
from staytrace.sources.archive import frontend_logs, reservation_blobs
from staytrace.sources.text import (
    percent_decode,
    read_delimited,
    scan_blobs,
    scan_logs,
    write_delimited,
)


def log_etl_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full batch ETL job and return every output line with its folder."""
    log_prefix = replay.stage_log_files(frontend_logs(spark, data_dir))
    dump_path = replay.stage_dump(reservation_blobs(spark, data_dir))
    output = output_folder(spark, output_dir, "export")
    etl.run_etl(spark, log_prefix, output.path, dump_path, single_file=False)
    return etl.written_lines(spark, output.path)


def _log_export(
    spark: SparkSession, data_dir: str, folder: str, columns: Sequence[str]
) -> DataFrame:
    log_prefix = replay.stage_log_files(frontend_logs(spark, data_dir))
    output = scratch_folder(spark, "export")
    etl.run_etl(
        spark, log_prefix, output.path, None, folders=[folder], single_file=False
    )
    export_df, _ = read_delimited(
        spark, (output / folder).literal, columns, nullable=False
    )
    return export_df


def single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the requests that specify exactly one hotel."""
    return _log_export(spark, data_dir, etl.SINGLE_REQUESTS, exports.REQUEST_COLUMNS)


def multi_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return all requests other than single-hotel requests."""
    return _log_export(spark, data_dir, etl.MULTI_REQUESTS, exports.REQUEST_COLUMNS)


def room_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the rooms offered in response to single-hotel requests."""
    return _log_export(spark, data_dir, etl.ROOM_OFFERS, exports.ROOM_OFFER_COLUMNS)


def hotel_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the hotels listed in responses with no matching single-hotel request."""
    return _log_export(spark, data_dir, etl.HOTEL_OFFERS, exports.HOTEL_OFFER_COLUMNS)


def booking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct booking confirmations in the log."""
    return exports.booking_events(
        scan_logs(spark, replay.stage_log_files(frontend_logs(spark, data_dir)))
    )


def reservations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sold reservations and return the materialized rows, since the text output is ambiguous to parse."""
    logs = scan_logs(spark, replay.stage_log_files(frontend_logs(spark, data_dir)))
    blobs = scan_blobs(spark, replay.stage_dump(reservation_blobs(spark, data_dir)))
    export_df = materialize(exports.reservations(logs, blobs))
    write_delimited(
        export_df,
        (output_folder(spark, output_dir, "export") / etl.RESERVATIONS).path,
        single_file=False,
    )
    return export_df


def log_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logs in two loads and return the manifest. The first load sees half the files, the second all."""
    files = replay.stage_named_files(frontend_logs(spark, data_dir))
    work_dir = scratch_folder(spark, "ingest")
    landing_dir = (work_dir / "landing").make_folder()
    store = MessageStore(spark, (work_dir / "store").path)
    midpoint = len(files) // 2
    for batch in (files[:midpoint], files[midpoint:]):
        for file in batch:
            file.move_to(landing_dir / file.name)
        store.load(f"{landing_dir.literal}/")
    return store.ledger().withColumn("file_name", percent_decode(col("file_name")))


def incremental_offer_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the logs one batch at a time and return the resulting room and hotel offers."""
    store = OfferStore(spark, output_folder(spark, output_dir, "offers").path)
    for batch_id, batch in enumerate(
        replay.split_into_batches(frontend_logs(spark, data_dir))
    ):
        store.apply(batch, batch_id)
    return store.offers()


def reservation_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the dump one batch at a time and return the latest record for each reservation."""
    state = ReservationState(
        spark, output_folder(spark, output_dir, "reservations").path
    )
    for batch_id, batch in enumerate(
        replay.split_into_batches(reservation_blobs(spark, data_dir))
    ):
        state.apply(batch, batch_id)
    return state.current()


def request_day_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write on-time requests, backfill late-arriving ones and return request counts by day and kind."""
    logs = frontend_logs(spark, data_dir)
    path = (output_folder(spark, output_dir, "backfill") / "requests").path
    request_days.store_timely_requests(logs, path)
    request_days.backfill_late_requests(logs, path)
    return request_days.requests_per_day(request_days.read_requests(spark, path))


def warehouse_load_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full warehouse load and return row and office counts for each table."""
    log_prefix = replay.stage_log_files(frontend_logs(spark, data_dir))
    dump_path = replay.stage_dump(reservation_blobs(spark, data_dir).orderBy("blob_id"))
    output = (output_folder(spark, output_dir, "load") / "warehouse").path
    warehouse.load_warehouse(spark, log_prefix, output, dump_path)
    return warehouse.table_summary(spark, output)


def search_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one nested JSON document per search and read the documents back."""
    output = (output_folder(spark, output_dir, "documents") / "searches").path
    documents.write_search_documents(
        frontend_logs(spark, data_dir), reservation_blobs(spark, data_dir), output
    )
    return documents.read_search_documents(spark, output)
