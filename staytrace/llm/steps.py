"""Shared utilities for corpus jobs: materialized intermediate tables, size-checked broadcasts and Arrow batch UDFs."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, inline, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from staytrace.files import TemporaryFolder
from staytrace.llm.arrays import SLICE_BYTES, iter_row_slices
from staytrace.runtime import scratch_folder, setting

BROADCAST_ROWS = 1_000_000

_BYTES_PER_WRITER = 8 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MALLOC_TRIM = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate result in shared scratch space, with the aggregate metrics observed during the write."""

    rows: DataFrame
    count: int
    totals: dict
    folder: TemporaryFolder

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, assuming narrow rows."""
        return self.count <= BROADCAST_ROWS

    def for_join(self, num_elements: int | None = None) -> DataFrame:
        """Apply :func:`broadcast_if_small` to the rows. If they contain arrays, pass the total ``num_elements``."""
        return broadcast_if_small(self.rows, max(self.count, num_elements or 0))

    def discard(self) -> None:
        """Delete the table's files immediately. No DataFrame evaluated afterwards may depend on them."""
        self.folder.remove()


def broadcast_if_small(rows: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint if ``row_count_bound`` is at most ``BROADCAST_ROWS``. Assumes narrow, fixed-width rows."""
    return broadcast(rows) if row_count_bound <= BROADCAST_ROWS else rows


def store(rows: DataFrame, **aggregates: Column) -> MaterializedTable:
    """Materialize ``rows`` as a Parquet table that survives executor loss, and let Spark clean up the shuffle files."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "table")
    observation = Observation()
    metrics = [
        expr.alias(name) for name, expr in {"count": F.count("*"), **aggregates}.items()
    ]
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        _compact_small_output(rows).observe(observation, *metrics).write.parquet(
            (folder / "rows").path
        )
    return MaterializedTable(
        spark.read.schema(rows.schema).parquet((folder / "rows").literal),
        observation.get["count"],
        observation.get,
        folder,
    )


def _compact_small_output(rows: DataFrame) -> DataFrame:
    """Reduce the output partition count when the input is small, to avoid writing one file per shuffle partition.

    Upstream parallelism is unchanged. Each task sends all its rows to a single writer, so the partitioning stays
    deterministic when a task is retried.
    """
    spark = rows.sparkSession
    plan_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(plan_leaves.apply(i).stats().sizeInBytes()))
        for i in range(plan_leaves.size())
    )
    num_writers = max(
        spark.sparkContext.defaultParallelism, input_bytes // _BYTES_PER_WRITER
    )
    if 10 * num_writers > get_shuffle_partitions(spark):
        return rows
    return rows.repartitionById(num_writers, spark_partition_id())


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in the session's Python workers, whether local or remote.

    Also sets a small Arrow batch size unless one is already configured. Text batches otherwise reach
    64 MB, and the JVM retains the native memory allocated for them.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "3m")
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = scratch_folder(spark, package_dir.name)
        zip_path = folder / f"{folder.name}.zip"
        zip_path.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def add_columns(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only ``inputs`` leave the JVM.

    ``compute`` takes one Arrow array per input and returns one array per new column. Each call receives about
    ``slice_bytes`` of the first input, which bounds its memory use regardless of Spark's batch size.
    """
    prepare_workers(rows.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for row_slice in iter_row_slices(arrays[0], slice_bytes):
            columns = compute(*(array[row_slice] for array in arrays))
            typed_columns = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(typed_columns, fields=fields))
            _release_unused_memory()
        return pa.concat_arrays(results)

    # Wrap the UDF in a generator so Catalyst cannot inline it into downstream filters and evaluate it twice.
    new_columns = inline(F.array(arrow_udf(compute_batch, return_type)(*inputs)))
    return rows.select(*columns_except(rows, *return_type.names), new_columns)


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    def iter_with_cleanup(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            _release_unused_memory()

    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: iter_with_cleanup(transform(iter_with_cleanup(batches))), schema
    )


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if _MALLOC_TRIM:
        _MALLOC_TRIM(0)


def map_groups(
    rows: DataFrame,
    key: str,
    transform: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``transform(batch, offsets)`` on batches of complete groups. Each group must be bounded in size.

    With many small groups, this is much cheaper than one Python call per group. ``key`` must be an integer column.
    """

    def find_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        keys = batch[key].to_numpy()
        return np.concatenate(
            [[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]
        )

    def transform_complete_groups(batches):
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = find_group_offsets(batch)[:-1]
            pending = [batch.slice(offsets[-1])]
            if offsets[-1]:
                yield transform(batch.slice(0, offsets[-1]), offsets)
        yield from (
            transform(batch, find_group_offsets(batch))
            for batch in pending
            if batch.num_rows
        )

    return map_batches(
        rows.repartition(key).sortWithinPartitions(key),
        transform_complete_groups,
        schema,
    )


def columns_except(rows: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, escaping special characters. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in rows.columns
        if name.lower() not in excluded
    ]
