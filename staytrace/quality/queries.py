"""Validation, monitoring and reconciliation jobs over the archive tables in a data directory.

Validated loads retain their clean and quarantine tables when ``output_dir`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from staytrace.plans import etl, exports
from staytrace.quality import census, profile, quarantine, reconcile, routing, templates
from staytrace.runtime import output_folder
from staytrace.sources.archive import frontend_logs, report_logs, reservation_blobs
from staytrace.sources.text import write_delimited


def message_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per quarantined message and failed check."""
    output = output_folder(spark, output_dir, "messages")
    result = quarantine.quarantine_messages(frontend_logs(spark, data_dir), output.path)
    return result.quarantine.select(
        "line_id", explode("reasons").alias("reason"), "file_name"
    )


def blob_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each quarantined blob with its first failed check."""
    output = output_folder(spark, output_dir, "blobs")
    result = quarantine.quarantine_blobs(
        reservation_blobs(spark, data_dir), output.path
    )
    return result.quarantine.select("blob_id", "reason", "line")


def typed_room_offer_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load room offers with a valid timestamp and valid stay dates into a typed table."""
    offers = exports.room_offers(frontend_logs(spark, data_dir))
    output = output_folder(spark, output_dir, "offers")
    return quarantine.load_typed_room_offers(offers, output.path).clean.drop(
        "offer_day"
    )


def reservation_output_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reservation export as delimited text and reload it into named columns."""
    output = output_folder(spark, output_dir, "reload")
    reservations = exports.reservations(
        frontend_logs(spark, data_dir), reservation_blobs(spark, data_dir)
    )
    write_delimited(reservations, (output / etl.RESERVATIONS).path, single_file=False)
    return quarantine.reload_reservations(
        spark, (output / etl.RESERVATIONS).path, output.path
    ).clean


def response_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which export each response was routed to and why it did or did not produce rows."""
    return routing.response_routing(frontend_logs(spark, data_dir))


def search_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests to responses and report latency, unanswered requests and orphan responses."""
    return routing.search_exchanges(frontend_logs(spark, data_dir))


def truncation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily truncation rate of room lists and hotel lists."""
    return routing.truncation_rates(frontend_logs(spark, data_dir))


def orphan_room_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover room offers that the export drops because they have no matching single-hotel request."""
    return routing.orphan_room_recovery(frontend_logs(spark, data_dir))


def daily_run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses that daily runs would route to the wrong export."""
    return routing.daily_run_drift(frontend_logs(spark, data_dir))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the steps in each conversation that have no retained message."""
    return routing.sequence_gaps(frontend_logs(spark, data_dir))


def keyless_response_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely request for each response with a malformed prefix."""
    return routing.keyless_response_matching(frontend_logs(spark, data_dir))


def service_traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's log volume and how many of its lines are messages."""
    return profile.service_traffic_mix(frontend_logs(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placeholders, empty values and distinct known values for every exported field."""
    return profile.field_completeness(frontend_logs(spark, data_dir))


def node_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and duplicate messages per node and day."""
    return profile.node_delivery_health(frontend_logs(spark, data_dir))


def booking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged bookings against sold reservations."""
    return reconcile.booking_reconciliation(
        frontend_logs(spark, data_dir), reservation_blobs(spark, data_dir)
    )


def report_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile front-end requests against back-end reports by search key."""
    return reconcile.report_log_reconciliation(
        frontend_logs(spark, data_dir), report_logs(spark, data_dir)
    )


def blob_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path in the reservation dump with its types and frequency."""
    return census.blob_schema_census(reservation_blobs(spark, data_dir))


def log_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover recurring templates in non-message log lines."""
    return templates.log_template_discovery(frontend_logs(spark, data_dir))
