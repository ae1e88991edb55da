"""Reconciliation of the front-end log against the reservation dump and the report log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from staytrace.functions.fields import null_if_unknown, known
from staytrace.operators.blobs import RESERVATION_KEY, sales
from staytrace.operators.extract import KEY, select_fields
from staytrace.operators.messages import request_lines
from staytrace.operators.reports import report_headers, report_sections
from staytrace.plans.exports import booking_events
from staytrace.scale.joins import union_by_name, with_group_totals

# Back-end services that report searches rather than price checks.
SEARCH_SERVICES = r"\A(SingleAvail|MultiAvail|MultiSingle)"


def booking_reconciliation(logs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Count sell transactions and logged bookings per chain and confirmation number, with a match status.

    ``other_chain`` means the other source has the confirmation number only under a different chain.
    The reservation export omits the chain from its join key, so it matches these incorrectly.
    """
    sell_transactions = sales(blobs).select(
        *RESERVATION_KEY, lit(True).alias("is_sell")
    )
    logged_bookings = booking_events(logs).filter(known("confirmation_number"))
    logged_bookings = logged_bookings.select(
        col("booking_chain_code").alias("chain_code"), "confirmation_number"
    )
    counts = (
        union_by_name(sell_transactions, logged_bookings)
        .groupBy(*RESERVATION_KEY)
        .agg(
            count("is_sell").alias("sell_blobs"),
            count_if(col("is_sell").isNull()).alias("log_events"),
        )
    )
    in_dump = col("sell_blobs") > 0
    in_log = col("log_events") > 0
    status = (
        when(in_dump & in_log, "matched")
        .when(col("on_both_sides"), "other_chain")
        .when(in_dump, "blob_only")
        .otherwise("log_only")
    )
    flagged_counts = with_group_totals(
        counts, ["confirmation_number"], on_both_sides=F.max(in_dump) & F.max(in_log)
    )
    return flagged_counts.select(*counts.columns, status.alias("status"))


def report_log_reconciliation(logs: DataFrame, reports: DataFrame) -> DataFrame:
    """Count requests and back-end reports per search key and check whether their office IDs match."""
    requests = select_fields(request_lines(logs), *KEY, "office_id").withColumn(
        "is_report", lit(False)
    )
    search_headers = report_headers(report_sections(reports)).filter(
        col("service_name").rlike(SEARCH_SERVICES)
    )
    search_reports = select_fields(search_headers, *KEY, "office_id").withColumn(
        "is_report", lit(True)
    )
    is_report = col("is_report")
    status = (
        when(col("reports") == 0, "log_only")
        .when(col("requests") == 0, "report_only")
        .when(col("log_office") != col("report_office"), "office_differs")
        .otherwise("matched")
    )
    return (
        union_by_name(requests, search_reports)
        .filter(known("dcx_id"))
        .groupBy(*KEY)
        .agg(
            count_if(~is_report).alias("requests"),
            count_if(is_report).alias("reports"),
            F.min(when(~is_report, null_if_unknown("office_id"))).alias("log_office"),
            F.min(when(is_report, null_if_unknown("office_id"))).alias("report_office"),
        )
        .withColumn("status", status)
    )
