"""Validated loads that write each input row to a clean table, or to a quarantine table with the failure reason."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    dayname,
    lit,
    lower,
    trim,
    upper,
    when,
)

from staytrace.files import Location
from staytrace.functions.fields import PLACEHOLDERS, all_non_empty, known
from staytrace.operators.blobs import FLAT_COLUMNS, SELL, Paths, parse_transactions
from staytrace.operators.extract import with_fields
from staytrace.operators.messages import KINDS, select_messages
from staytrace.plans.exports import (
    RESERVATION_COLUMNS,
    ROOM_OFFER_COLUMNS,
    SOLD_COLUMNS,
)
from staytrace.runtime import cached, setting
from staytrace.sources.tables import write_by_day
from staytrace.sources.text import read_delimited

# Subfolders of the output path for the clean and quarantine tables. A load fails if either already exists.
TableNames = tuple[str, str]
FOLDER_NAMES = ("clean", "quarantine")


class LoadResult(NamedTuple):
    """The clean and quarantine tables of a validated load, read back from storage."""

    clean: DataFrame
    quarantine: DataFrame


def _new_folders(
    spark: SparkSession, path: str, table_names: TableNames
) -> list[Location]:
    folders = [Location(spark, path) / name for name in table_names]
    if existing_paths := [folder.path for folder in folders if folder.exists()]:
        raise FileExistsError(f"{existing_paths[0]} already exists")
    return folders


def _read_back(folders: list[Location], *tables: DataFrame) -> LoadResult:
    spark = tables[0].sparkSession
    return LoadResult(
        *(
            spark.read.schema(df.schema).parquet(folder.literal)
            for folder, df in zip(folders, tables)
        )
    )


def _write_tables(
    clean: DataFrame,
    quarantine: DataFrame,
    path: str,
    table_names: TableNames,
    day_col: str | None = None,
) -> LoadResult:
    folders = clean_folder, quarantine_folder = _new_folders(
        clean.sparkSession, path, table_names
    )
    if day_col:
        write_by_day(clean, clean_folder.path, day_col)
    else:
        clean.write.parquet(clean_folder.path)
    quarantine.write.parquet(quarantine_folder.path)
    return _read_back(folders, clean, quarantine)


def _is_weekday_mismatch(date_col: str, weekday_col: str) -> Column:
    return known(weekday_col) & (upper(weekday_col) != upper(dayname(date_col)))


def check_messages(logs: DataFrame) -> DataFrame:
    """Return the messages with a ``reasons`` array listing their failed checks."""
    list_fields = ("opens_rooms", "closes_rooms", "opens_hotels", "closes_hotels")
    stay_fields = ("checkin", "checkout", "checkin_dow", "checkout_dow", "nights")
    identity_fields = ("dcx_id", "time", "office_id", "confirmation_number")
    is_request, is_response, is_booking = map(col, KINDS)
    has_stay = col("nights").isNotNull()
    wrong_weekday = _is_weekday_mismatch(
        "checkin", "checkin_dow"
    ) | _is_weekday_mismatch("checkout", "checkout_dow")
    checks = {
        "no_key": ~known("dcx_id"),
        "no_time": col("time").isNull(),
        "no_office": ~known("office_id"),
        "several_kinds": sum(col(kind).cast("int") for kind in KINDS) > 1,
        "bad_stay": (is_request | is_response) & ~has_stay,
        "wrong_weekday": is_response & has_stay & wrong_weekday,
        "cut_rooms": is_response & col("opens_rooms") & ~col("closes_rooms"),
        "cut_hotels": is_response & col("opens_hotels") & ~col("closes_hotels"),
        "no_confirmation": is_booking & ~known("confirmation_number"),
    }
    reasons = array_compact(
        array(*(when(failed, reason) for reason, failed in checks.items()))
    )
    messages = with_fields(
        select_messages(logs), *KINDS, *list_fields, *stay_fields, *identity_fields
    )
    return messages.select(*logs.columns, reasons.alias("reasons"))


def quarantine_messages(
    logs: DataFrame, path: str, table_names: TableNames = FOLDER_NAMES
) -> LoadResult:
    """Quarantine messages that would be exported with placeholders or truncated data.

    Both tables are written in a single pass to avoid rereading or caching the raw text.
    """
    folders = _new_folders(logs.sparkSession, path, table_names)
    checked = check_messages(logs)
    staging_folder = Location(logs.sparkSession, path).temporary_folder("_draft")
    failure_flag = (array_size("reasons") > 0).cast("int")
    # Concurrent writers keep both files open, so tasks do not need to sort by the partition column.
    with setting(logs.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "4"):
        checked.withColumn("fails", failure_flag).write.partitionBy("fails").parquet(
            (staging_folder / "rows").path
        )
    for partition_value, folder in enumerate(folders):
        (staging_folder / f"rows/fails={partition_value}").make_folder().move_to(folder)
    staging_folder.remove()
    return _read_back(folders, checked.drop("reasons"), checked)


def check_blobs(blobs: DataFrame, paths: Paths = None) -> DataFrame:
    """Flatten the blobs and add ``reason``: the first failed check, or null if all checks pass."""
    transaction_type = col("transaction_type")
    reason = (
        when(~col("parsed"), "unparsable")
        .when(~all_non_empty("confirmation_number"), "no_confirmation")
        .when(~all_non_empty("transaction_type"), "no_transaction_type")
        .when(
            (lower(trim(transaction_type)) == SELL.strip())
            & (transaction_type != SELL),
            "irregular_sell",
        )
        .when(
            reduce(or_, (col(name).contains(",") for name in SOLD_COLUMNS)),
            "comma_in_value",
        )
    )
    return parse_transactions(blobs, paths).withColumn("reason", reason)


def quarantine_blobs(
    blobs: DataFrame,
    path: str,
    table_names: TableNames = FOLDER_NAMES,
    paths: Paths = None,
) -> LoadResult:
    """Quarantine the raw text of blobs that the reservation export would drop or corrupt."""
    with cached(check_blobs(blobs, paths)) as checked:
        is_invalid = col("reason").isNotNull()
        clean = checked.filter(~is_invalid).select(
            *blobs.drop("line", "json").columns, *FLAT_COLUMNS
        )
        return _write_tables(
            clean,
            checked.filter(is_invalid).select(*blobs.columns, "reason"),
            path,
            table_names,
        )


def load_typed_room_offers(
    room_offers: DataFrame, path: str, table_names: TableNames = FOLDER_NAMES
) -> LoadResult:
    """Write room offers partitioned by ``offer_day``, with typed dates, ``lead_days`` and nulls for placeholders.

    Rows without a valid timestamp or valid stay dates are quarantined unchanged.
    """
    reason = when(col("time").isNull(), "no_time").when(
        col("nights").isNull(), "bad_stay"
    )
    typed_cols = {
        name: when(~col(name).isin(*PLACEHOLDERS[name]), col(name))
        for name in ROOM_OFFER_COLUMNS
    }
    typed_cols |= {
        "checkin_date": col("checkin"),
        "checkout_date": col("checkout"),
        "generate_time": col("time"),
    }
    typed_cols |= {
        "lead_days": col("lead_days"),
        "offer_day": col("day").cast("string"),
    }
    offers = with_fields(
        room_offers, "time", "day", "checkin", "checkout", "nights", "lead_days"
    )
    with cached(offers.withColumn("reason", reason)) as checked:
        is_invalid = col("reason").isNotNull()
        clean = checked.filter(~is_invalid).select(
            *(value.alias(name) for name, value in typed_cols.items())
        )
        return _write_tables(
            clean,
            checked.filter(is_invalid).select(*ROOM_OFFER_COLUMNS, "reason"),
            path,
            table_names,
            "offer_day",
        )


def reload_reservations(
    spark: SparkSession, export_folder: str, path: str
) -> LoadResult:
    """Load the reservation export into named columns, quarantining lines misaligned by an embedded comma."""
    clean, malformed = read_delimited(
        spark, Location(spark, export_folder).literal, RESERVATION_COLUMNS
    )
    return _write_tables(
        clean, malformed.withColumn("reason", lit("wrong_width")), path, FOLDER_NAMES
    )
