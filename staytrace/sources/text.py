"""Text readers and writers for gzipped logs, the reservation dump and comma-delimited exports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    split,
    unix_seconds,
    url_decode,
    when,
)

from staytrace.files import Location
from staytrace.functions.json_text import repair_quotes
from staytrace.functions.times import from_seconds
from staytrace.scale.joins import union_by_name

NULL_LITERAL = "null"
# Gzip files of up to twice this size are not worth repartitioning.
SMALLEST_SHARE = 256 * 2**10
FILES_PER_SCAN = 100_000
# Bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the text files at ``paths`` into a ``line`` column, one row per line."""
    return spark.read.schema("line string").text(paths)


def _is_hidden(file: Location) -> bool:
    return file.name.startswith(("_", ".")) or file.name.endswith("._COPYING_")


def find_files(
    spark: SparkSession, pattern: str, skip_hidden: bool = False
) -> dict[Location, int]:
    """Return the files matching a glob, mapped to their sizes.

    Spark's readers silently ignore names that start with ``_`` or ``.``. Hidden files therefore raise an error
    that lists them, unless ``skip_hidden`` is set to exclude them explicitly.
    """
    files = Location(spark, pattern).matching_files()
    if not skip_hidden and (
        hidden := sorted(file.path for file in files if _is_hidden(file))
    ):
        raise ValueError(
            f"Spark cannot read these hidden files; rename them or ask to skip them: {', '.join(hidden)}"
        )
    return {file: size for file, size in files.items() if not _is_hidden(file)}


def log_files(
    spark: SparkSession, prefix: str, skip_hidden: bool = False
) -> dict[Location, int]:
    """Return the files matching ``prefix + "*.gz"``, mapped to their sizes. A folder prefix must end in ``/``."""
    return find_files(spark, f"{prefix}*.gz", skip_hidden)


def dump_files(spark: SparkSession, path: str) -> dict[Location, int]:
    """Return the dump files, mapped to their sizes. ``path`` is a file, a folder, or a glob of either."""
    files = find_files(spark, path, skip_hidden=True) | find_files(
        spark, f"{path.rstrip('/')}/*", skip_hidden=True
    )
    if not files:
        raise FileNotFoundError(f"no readable file at {path}")
    return files


def file_names(spark: SparkSession, files: Iterable[Location]) -> DataFrame:
    """Build a DataFrame with one ``file_name`` row per file."""
    return spark.createDataFrame(
        pa.table({"file_name": pa.array([file.name for file in files], pa.string())})
    )


def new_files(files: Mapping[Location, int], loaded: DataFrame) -> dict[Location, int]:
    """Return the ``files`` whose names are not in the ``file_name`` column of ``loaded``."""
    if len({file.name for file in files}) < len(files):
        raise ValueError(
            "files in different folders share a name, so loaded ones cannot be told from new ones"
        )
    pending = file_names(loaded.sparkSession, files).subtract(
        loaded.select("file_name").distinct()
    )
    new_names = {name for (name,) in pending.collect()}
    return {file: size for file, size in files.items() if file.name in new_names}


def percent_decode(name: Column) -> Column:
    """Decode ``%XX`` escapes in a file name. Unlike form decoding, this preserves ``+``."""
    return url_decode(replace(name, lit("+"), lit("%2B")))


def read_files(
    spark: SparkSession, files: Mapping[Location, int], first_id: int = 0
) -> DataFrame:
    """Read each ``line`` of ``files`` with its ``file_name`` and the file modification time as ``delivered_at``.

    ``line_id`` is unique, at least ``first_id``, and ordered by file name and then by position in the file,
    regardless of file and cluster size. Ids are not consecutive. Timestamps are in UTC.
    """
    # Reserve an id range for each block of a file in which an input split could start.
    sql_conf = spark._jsparkSession.sessionState().conf()
    min_split_bytes = max(
        min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes()), 1
    )
    sorted_files = sorted(files, key=lambda file: (file.name, file.path))
    range_counts = (
        1 if file.name.endswith(".gz") else files[file] // min_split_bytes + 1
        for file in sorted_files
    )
    first_range = dict(
        zip(sorted_files, accumulate(range_counts, initial=-(-first_id >> _ROW_BITS)))
    )
    id_range = col("first_range") + expr(f"file_block_start div {min_split_bytes}")
    row_index = (
        monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1).alias("row")
    )

    def strip_scheme(path: Column | str) -> Column:
        return regexp_replace(path, r"^\w+:/+", "").alias("path")

    def read_chunk(chunk: list[Location]) -> DataFrame:
        columns = [
            pa.array([file.path for file in chunk], "string"),
            pa.array(map(first_range.get, chunk), "int64"),
        ]
        ranges = spark.createDataFrame(
            pa.table(columns, ["path", "first_range"])
        ).withColumn("path", strip_scheme("path"))
        lines = read_lines(spark, [file.literal for file in chunk]).select(
            "line", "_metadata.*", row_index
        )
        lines_with_path = lines.withColumn(
            "path", strip_scheme(percent_decode(col("file_path")))
        )
        return lines_with_path.join(broadcast(ranges), "path", "left").select(
            coalesce(
                id_range * (1 << _ROW_BITS) + col("row"), raise_error("unlisted file")
            ).alias("line_id"),
            percent_decode(col("file_name")).alias("file_name"),
            from_seconds(unix_seconds("file_modification_time")).alias("delivered_at"),
            "line",
        )

    return _scan(spark, files, read_chunk)


def scan_files(spark: SparkSession, files: Mapping[Location, int]) -> DataFrame:
    """Read the given text files into a ``line`` column."""
    return _scan(
        spark, files, lambda chunk: read_lines(spark, [file.literal for file in chunk])
    )


def _scan(
    spark: SparkSession,
    files: Mapping[Location, int],
    read: Callable[[list[Location]], DataFrame],
) -> DataFrame:
    """Call ``read`` on chunks of at most ``FILES_PER_SCAN`` files and union the results.

    Gzip is not splittable, so a single task decompresses each file. Gzip files over twice the input size per core
    are immediately repartitioned across all cores, so that only decompression runs in that task.
    """

    def read_in_chunks(selected_files: list[Location]) -> DataFrame:
        starts = range(0, max(len(selected_files), 1), FILES_PER_SCAN)
        return union_by_name(
            *(read(selected_files[start : start + FILES_PER_SCAN]) for start in starts)
        )

    cores = spark.sparkContext.defaultParallelism
    bytes_per_core = max(sum(files.values()) / cores, SMALLEST_SHARE)
    oversized = {
        file: size
        for file, size in files.items()
        if size > 2 * bytes_per_core and file.name.endswith(".gz")
    }
    lines = read_in_chunks([file for file in files if file not in oversized])
    return (
        lines.union(read_in_chunks(list(oversized)).repartition(cores))
        if oversized
        else lines
    )


def required_log_files(
    spark: SparkSession, prefix: str, skip_hidden: bool = False
) -> dict[Location, int]:
    """Like :func:`log_files`, but raise ``FileNotFoundError`` if no file matches."""
    files = log_files(spark, prefix, skip_hidden)
    if not files:
        raise FileNotFoundError(f"no file matches {prefix}*.gz")
    return files


def scan_logs(spark: SparkSession, prefix: str, skip_hidden: bool = False) -> DataFrame:
    """Read all files matching ``prefix + "*.gz"`` into a ``line`` column. Fail if no file matches."""
    return scan_files(spark, required_log_files(spark, prefix, skip_hidden))


def scan_blobs(spark: SparkSession, path: str) -> DataFrame:
    """Read the reservation dump as a raw ``line`` column and a ``json`` column with repaired quotes."""
    return read_lines(spark, path).withColumn("json", repair_quotes(col("line")))


def scan_numbered_blobs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``blob_id`` and ``line`` from a dump in which each line starts with its id and a tab."""
    parts = split("line", "\t", 2)
    return read_lines(spark, path).select(
        parts[0].cast("bigint").alias("blob_id"), parts[1].alias("line")
    )


def write_delimited(rows: DataFrame, path: str, single_file: bool = True) -> None:
    """Write comma-delimited lines without header, quoting or trimming; fail if ``path`` exists.

    Nulls are written as the literal ``null``. This is not CSV: commas inside values are not escaped.
    A single file is written by a single task, so pass ``single_file=False`` for large outputs.
    """
    values = [
        coalesce(col(name).cast("string"), lit(NULL_LITERAL)) for name in rows.columns
    ]
    lines = rows.select(concat_ws(",", *values).alias("line"))
    (lines.repartition(1) if single_file else lines).write.mode("errorifexists").text(
        path
    )


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[str], nullable: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Parse comma-delimited lines by position. Return the parsed rows and the lines with the wrong field count.

    With ``nullable``, the literal ``null`` is parsed as null. Log fields are never null, so exports
    containing only log fields round-trip exactly with ``nullable=False``.
    """
    lines = read_lines(spark, path).withColumn("values", split("line", ","))
    comma_count = octet_length("line") - octet_length(replace("line", lit(",")))
    is_valid = comma_count == len(columns) - 1
    values = [get("values", position) for position in range(len(columns))]
    if nullable:
        values = [when(value != NULL_LITERAL, value) for value in values]
    rows = lines.filter(is_valid).select(
        *(value.alias(name) for value, name in zip(values, columns))
    )
    return rows, lines.filter(~is_valid).select("line")


def write_log_files(lines: DataFrame, folder: str) -> str:
    """Write the ``line`` column as gzipped log files and return the prefix for reading them back."""
    lines.select("line").write.mode("errorifexists").text(folder, compression="gzip")
    return Location(lines.sparkSession, folder.rstrip("/")).literal + "/"
