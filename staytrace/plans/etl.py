"""Batch ETL job that reads gzipped logs and a reservation dump and writes five comma-delimited text exports."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    length,
    lit,
    sha2,
    substring,
    unhex,
    when,
)

from staytrace.files import Location
from staytrace.operators import blobs
from staytrace.plans import exports
from staytrace.runtime import cached, materialize, run_concurrently
from staytrace.scale.joins import bloom_filter_rows, union_by_name
from staytrace.scale.projection import compute_once
from staytrace.sources.text import (
    dump_files,
    read_lines,
    required_log_files,
    scan_files,
    write_delimited,
)

# Output folder names. Downstream consumers depend on these.
SINGLE_REQUESTS = "singleAvailRQ"
MULTI_REQUESTS = "multiAvailRQ"
ROOM_OFFERS = "singleAvailRS"
HOTEL_OFFERS = "multiSingleRS"
RESERVATIONS = "df_reserv"
FOLDERS = (SINGLE_REQUESTS, MULTI_REQUESTS, ROOM_OFFERS, HOTEL_OFFERS, RESERVATIONS)

FINISHED_MARKER = "_FINISHED"
UNFINISHED_FOLDER = "_unfinished"

# These exports read both requests and responses, so their parsed fields are cached even when they run alone.
_FIELD_SELECTORS = {
    ROOM_OFFERS: exports.room_offer_fields,
    HOTEL_OFFERS: exports.hotel_offer_fields,
}


def run_etl(
    spark: SparkSession,
    log_prefix: str,
    output_dir: str,
    dump_path: str | None,
    *,
    folders: Sequence[str] = FOLDERS,
    single_file: bool = True,
    resume: bool = False,
    skip_hidden: bool = False,
    blob_paths: blobs.Paths = None,
    sink: Callable[[DataFrame, str, bool], None] = write_delimited,
) -> list[str]:
    """Write the export ``folders`` under ``output_dir`` and return the names of those written.

    Logs are read from the files matching ``log_prefix + "*.gz"``, in a single scan shared by all exports.
    ``dump_path`` is required only for the reservations export. Each folder contains one text file by default;
    pass ``single_file=False`` to write large outputs in parallel.

    If any target folder exists, the job fails before writing anything. With ``resume``, it instead skips
    completed folders, moves partial output to ``_unfinished`` and writes the remaining exports. Resuming fails
    if input files were added, removed or resized since the previous run, as the exports would be inconsistent.
    """
    if unknown := set(folders) - set(FOLDERS):
        raise ValueError(f"unknown export folders: {sorted(unknown)}")
    if RESERVATIONS in folders and dump_path is None:
        raise ValueError(f"{RESERVATIONS} needs the path of the reservation dump")
    output = Location(spark, output_dir)
    log_files = required_log_files(spark, log_prefix, skip_hidden)
    blob_files = dump_files(spark, dump_path) if dump_path else {}
    inputs = {
        "logs": _fingerprint_files(log_prefix, log_files),
        "dump": _fingerprint_files(dump_path, blob_files),
        "blob paths": blobs.blob_paths(spark, blob_paths),
    }
    pending = [
        name for name in folders if not _can_reuse_output(output / name, inputs, resume)
    ]
    if not pending:
        return []

    logs = scan_files(spark, log_files)
    transforms: dict[str, Callable[[DataFrame], DataFrame]] = {
        SINGLE_REQUESTS: exports.single_requests,
        MULTI_REQUESTS: exports.multi_requests,
        ROOM_OFFERS: exports.room_offers,
        HOTEL_OFFERS: exports.hotel_offers,
        RESERVATIONS: lambda messages: exports.reservations(
            messages, scan_files(spark, blob_files), blob_paths
        ),
    }

    def write_export(name: str, source_df: DataFrame) -> None:
        folder = output / name
        if resume and folder.exists():
            folder.move_to(
                (output / UNFINISHED_FOLDER).make_folder()
                / f"{name}-{uuid.uuid4().hex}"
            )
        sink(transforms[name](source_df), folder.path, single_file)
        (folder / FINISHED_MARKER).write_text(json.dumps(inputs))

    first, *remaining = pending
    field_selector = exports.export_fields if remaining else _FIELD_SELECTORS.get(first)
    with (
        cached(field_selector(logs)) if field_selector else nullcontext(logs)
    ) as messages:
        # Write one export first to populate the cache before the rest run concurrently.
        write_export(first, messages)
        run_concurrently(
            spark, [partial(write_export, name, messages) for name in remaining]
        )
    return pending


def _fingerprint_files(path: str | None, files: Mapping[Location, int]) -> str:
    """Return a fingerprint of the file paths and sizes."""
    listing = json.dumps(sorted((file.path, size) for file, size in files.items()))
    return f"{path}: {len(files)} files, {sum(files.values())} bytes, {hashlib.sha256(listing.encode()).hexdigest()}"


def _can_reuse_output(
    folder: Location, inputs: Mapping[str, object], resume: bool
) -> bool:
    """Return whether a previous run completed this folder from the same inputs.

    Raises if the folder exists and ``resume`` is false, or if it was completed from different inputs.
    """
    if not resume and folder.exists():
        raise FileExistsError(
            f"{folder.path} exists; choose another output folder or resume the run"
        )
    marker = folder / FINISHED_MARKER
    if not marker.exists():
        return False
    previous = json.loads(marker.read_text())
    changes = [
        f"{key} {previous.get(key)}, now {value}"
        for key, value in inputs.items()
        if previous.get(key) != value
    ]
    if changes:
        raise ValueError(
            f"{folder.path} was written from other inputs: {'; '.join(changes)}"
        )
    return True


def finished_folders(spark: SparkSession, output_dir: str) -> list[str]:
    """List the export folders under ``output_dir`` that have a completion marker and are safe to read."""
    return [
        name
        for name in FOLDERS
        if (Location(spark, output_dir) / name / FINISHED_MARKER).exists()
    ]


def written_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all output lines of a completed run into ``folder`` and ``line`` columns."""
    if unfinished := set(FOLDERS) - set(finished_folders(spark, output_dir)):
        raise FileNotFoundError(
            f"not finished under {output_dir}: {sorted(unfinished)}"
        )
    output = Location(spark, output_dir)
    return union_by_name(
        *(
            read_lines(spark, (output / name).literal).select(
                lit(name).alias("folder"), "line"
            )
            for name in FOLDERS
        )
    )


def run_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the ``lines``, ``distinct_lines`` and ``characters`` in each folder of a completed run."""
    line_counts = (
        written_lines(spark, output_dir)
        .groupBy("folder", "line")
        .agg(count("*").alias("copies"))
    )
    folders_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(FOLDERS))).alias("folder")
    )
    return (
        union_by_name(line_counts, folders_df.withColumn("copies", lit(0)))
        .groupBy("folder")
        .agg(
            F.sum("copies").alias("lines"),
            count("line").alias("distinct_lines"),
            coalesce(F.sum(col("copies") * length("line")), lit(0)).alias("characters"),
        )
    )


def run_differences(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """Diff two completed runs, returning the lines in each ``folder`` whose occurrence counts differ.

    ``old_count`` and ``new_count`` hold the counts, and ``change`` is added, removed or recounted. Lines are
    compared exactly, ignoring row order and file layout, so identical runs produce an empty result.

    The files are scanned twice. The first pass counts lines by their SHA-256 digest, truncated to 128 bits. The
    second shuffles the full text only for lines whose counts differ, plus a few Bloom filter false positives.
    """
    old_df = written_lines(spark, old_dir).withColumn("is_new", lit(False))
    new_df = written_lines(spark, new_dir).withColumn("is_new", lit(True))
    digest = unhex(substring(sha2(concat_ws("/", "folder", "line"), 256), 1, 32))
    lines = compute_once(union_by_name(old_df, new_df), {"digest": digest})
    count_deltas = lines.groupBy("digest").agg(
        F.sum(when(col("is_new"), 1).otherwise(-1)).alias("gain")
    )
    changed_digests = materialize(
        count_deltas.filter(col("gain") != 0).select("digest")
    )
    change = (
        when(col("old_count") == 0, "added")
        .when(col("new_count") == 0, "removed")
        .otherwise("recounted")
    )
    return (
        bloom_filter_rows(lines, changed_digests, ["digest"])
        .groupBy("folder", "line")
        .agg(
            count_if(~col("is_new")).alias("old_count"),
            count_if("is_new").alias("new_count"),
        )
        .filter(col("old_count") != col("new_count"))
        .withColumn("change", change)
    )
