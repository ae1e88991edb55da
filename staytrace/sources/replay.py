"""Replay archive tables as file deliveries, so that file-based jobs can reprocess historical data."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, percentile_approx

from staytrace.files import Location
from staytrace.functions.times import from_seconds, to_seconds
from staytrace.runtime import scratch_folder
from staytrace.sources.text import write_log_files

NUM_DELIVERIES = 3


def stage_log_files(lines: DataFrame) -> str:
    """Write the lines as gzipped files in scratch space and return their path prefix."""
    return write_log_files(
        lines, (scratch_folder(lines.sparkSession, "replay") / "logs").path
    )


def stage_dump(lines: DataFrame) -> str:
    """Write the lines as plain text in scratch space and return the output path."""
    dump_dir = scratch_folder(lines.sparkSession, "replay") / "dump"
    lines.select("line").write.text(dump_dir.path)
    return dump_dir.literal


def stage_numbered_dump(blobs: DataFrame) -> str:
    """Like :func:`stage_dump`, but prefix each line with its ``blob_id`` and a tab."""
    return stage_dump(
        blobs.select(
            concat_ws("\t", "blob_id", coalesce("line", lit(""))).alias("line")
        )
    )


def stage_named_files(lines: DataFrame) -> list[Location]:
    """Restore the gzipped files under their original ``file_name`` in scratch space and return them sorted by name.

    Characters that Spark cannot read in a file name, such as a colon or a leading dot, are percent-encoded.
    """
    output_dir = scratch_folder(lines.sparkSession, "replay")
    parts_dir = output_dir / "_parts"
    by_file = lines.select("file_name", "line").repartition("file_name")
    by_file.write.partitionBy("file_name").option("maxRecordsPerFile", 0).text(
        parts_dir.path, compression="gzip"
    )
    restored = []
    for part_file in Location(
        output_dir.spark, f"{parts_dir.literal}/file_name=*/part-*"
    ).matching_files():
        name = part_file.path.split("/")[-2].removeprefix("file_name=")
        restored.append(
            output_dir / (f"%{ord(name[0]):X}{name[1:]}" if name[0] in "_." else name)
        )
        part_file.move_to(restored[-1])
    return sorted(restored, key=lambda file: file.name)


def _delivery_index(df: DataFrame, num_deliveries: int) -> Column:
    """Return each row's index among ``num_deliveries`` roughly equal-sized deliveries, ordered by ``delivered_at``."""
    delivered_at = col("delivered_at")
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    cutoffs = (
        df.agg(percentile_approx(to_seconds(delivered_at), quantiles, 100)).first()[0]
        or []
    )
    return sum(
        (
            (delivered_at >= from_seconds(lit(cutoff + 1))).cast("int")
            for cutoff in cutoffs[:-1]
        ),
        lit(0),
    )


def _write_deliveries(df: DataFrame, num_deliveries: int) -> list[Location]:
    """Write ``df`` to ``num_deliveries`` Parquet folders, one per delivery."""
    output_dir = scratch_folder(df.sparkSession, "replay") / "deliveries"
    df.withColumn("delivery", _delivery_index(df, num_deliveries)).write.partitionBy(
        "delivery"
    ).parquet(output_dir.path)
    return [(output_dir / f"delivery={i}").make_folder() for i in range(num_deliveries)]


def split_into_batches(
    df: DataFrame, num_batches: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches in ``delivered_at`` order. Each is a filter, so no data is copied."""
    batch_index = _delivery_index(df, num_batches)
    return [df.filter(batch_index == i) for i in range(num_batches)]


def replay_deliveries(
    df: DataFrame, landing_dir: Location, num_deliveries: int = NUM_DELIVERIES
) -> Iterator[int]:
    """Deliver ``df`` to ``landing_dir`` as Parquet in ``delivered_at`` order, yielding after each delivery."""
    for i, delivery_dir in enumerate(_write_deliveries(df, num_deliveries)):
        delivery_dir.move_to(landing_dir.make_folder() / f"delivery-{i}")
        yield i
