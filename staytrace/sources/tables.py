"""Parquet tables with atomic, idempotent batch commits."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_replace

from staytrace.files import Location
from staytrace.runtime import cached
from staytrace.scale.joins import lookup, prefilter_history, union_by_name
from staytrace.scale.nesting import NestedArraySpec

MERGE_AT = 8
RECENT_RECORDS = 8


class StoredTable:
    """A single-writer, partitioned Parquet table for incremental and streaming jobs.

    Each batch writes its rows to a new folder under ``data/``, then commits a manifest under
    ``batches/`` listing the table's active folders. Changes are invisible until the manifest exists,
    and retries of a committed batch are skipped. Files are never overwritten or deleted.

    ``partition`` is a low-cardinality, non-null SQL expression, usually a date. Once a partition has ``MERGE_AT``
    folders at the same compaction level, the next batch compacts them. Both the active folder count and write
    amplification are therefore logarithmic in the number of batches. ``fold`` drops obsolete rows during
    compaction and may receive any subset of the table.
    """

    def __init__(
        self,
        root: Location,
        schema: str,
        partition: str | None = None,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.root = root
        self.schema = schema
        self._partition = partition
        self._fold = fold

    @property
    def partition(self) -> Column:
        """The partition value of a row, as a string sanitized for use in a folder name."""
        if self._partition is None:
            return lit("all")
        return regexp_replace(expr(self._partition).cast("string"), r"[^\w-]", "_")

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return {name for (name,) in df.select(self.partition).distinct().collect()}

    def partitions(self) -> set[str]:
        """Return the table's non-empty partitions."""
        return set(self._folders())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return any(
            (self.root / f"{folder}/{batch_id:019d}.json").exists()
            for folder in ("batches", "older_batches")
        )

    def next_batch_id(self) -> int:
        """Return the smallest valid id for a new batch."""
        manifests = self._records()
        return int(manifests[-1].name.removesuffix(".json")) + 1 if manifests else 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``partitions``."""
        folders = self._folders()
        selected_partitions = folders if partitions is None else partitions
        return self._read(
            [folder for name in selected_partitions for folder in folders.get(name, {})]
        )

    def rows_with(self, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Semi-join the current snapshot to ``changes`` on ``keys``, prefiltering it to reduce the shuffle."""
        if not self.partitions():
            return self.read()
        return lookup(
            prefilter_history(self.read(), changes, keys),
            changes.select(*keys).distinct(),
            keys,
            "left_semi",
        )

    def write(
        self,
        batch_id: int,
        df: DataFrame,
        replacing: Collection[str] = (),
        nesting: NestedArraySpec | None = None,
    ) -> None:
        """Append ``df``, dropping the existing rows of the partitions in ``replacing``. Batch ids must increase.

        With ``nesting``, input rows are nested in arrays, each within one partition, and are flattened on write.
        """
        if batch_id < self.next_batch_id():
            if self.has_batch(batch_id):
                return
            raise ValueError(
                f"batch {batch_id} is older than the last batch of {self.root.path}"
            )
        folders = {
            name: levels
            for name, levels in self._folders().items()
            if name not in replacing
        }
        target_levels = {
            name: target
            for name, levels in folders.items()
            if (target := _compaction_level(levels))
        }
        to_compact = [
            folder
            for name, target in target_levels.items()
            for folder, level in folders[name].items()
            if level < target
        ]
        for name, target in target_levels.items():
            folders[name] = {
                folder: level
                for folder, level in folders[name].items()
                if level >= target
            }

        attempt_dir = f"data/{batch_id}-{uuid.uuid4().hex}"
        columns = self._read([]).columns
        if to_compact:
            df = nesting.rows(df) if nesting else df
            nesting = None
            df = df.select(*columns).union(
                self._fold(self._read(to_compact)).select(*columns)
            )
        projected = df.select(
            *(df.columns if nesting else columns), self.partition.alias("part")
        )
        rebalanced = (
            projected.hint("rebalance", "part")
            if self._partition
            else projected.hint("rebalance")
        )
        flattened = (
            nesting.rows(rebalanced).select(*columns, "part") if nesting else rebalanced
        )
        flattened.write.partitionBy("part").parquet((self.root / attempt_dir).path)
        for child in (self.root / attempt_dir).children():
            if child.name.startswith("part="):
                name = child.name.removeprefix("part=")
                folders.setdefault(name, {})[f"{attempt_dir}/{child.name}"] = (
                    target_levels.get(name, 0)
                )
        active_folders = {name: levels for name, levels in folders.items() if levels}
        (self.root / f"batches/{batch_id:019d}.json").write_text(
            json.dumps(active_folders)
        )
        # Archive old manifests, because every read lists this folder.
        for manifest in self._records()[:-RECENT_RECORDS]:
            manifest.move_to(
                (self.root / "older_batches").make_folder() / manifest.name
            )

    def unseen(
        self, df: DataFrame, nesting: NestedArraySpec | None = None
    ) -> DataFrame:
        """Return the distinct rows of ``df`` that are not yet in the table, reading only their partitions.

        ``df`` should be cached. With ``nesting``, both input and output rows are nested in arrays.
        """
        if not self.partitions():
            return nesting.distinct(df) if nesting else df.distinct()
        history = self.read(self.partitions_of(df))
        if nesting:
            return nesting.distinct(
                df, without=prefilter_history(history, df, nesting.shared(df))
            )
        existing = prefilter_history(history, df, df.columns).withColumn(
            "_stored", lit(True)
        )
        merged = (
            union_by_name(df, existing)
            .groupBy(*df.columns)
            .agg(F.max("_stored").alias("_stored"))
        )
        return merged.filter(col("_stored").isNull()).drop("_stored")

    def write_unseen(
        self, batch_id: int, df: DataFrame, nesting: NestedArraySpec | None = None
    ) -> None:
        """Append the distinct rows of ``df`` not yet in the table. With ``nesting``, the input is nested in arrays."""
        with cached(df):
            self.write(batch_id, self.unseen(df, nesting), nesting=nesting)

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders, which a retention job may delete while no batch is running."""
        active_paths = {
            (self.root / folder).path
            for levels in self._folders().values()
            for folder in levels
        }
        written = [
            part
            for attempt_dir in (self.root / "data").children()
            for part in attempt_dir.children()
        ]
        return [
            part.path
            for part in written
            if part.name.startswith("part=") and part.path not in active_paths
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self.root.spark.read.schema(self.schema).parquet(
            *((self.root / folder).literal for folder in folders)
        )

    def _records(self) -> list[Location]:
        return [
            file
            for file in (self.root / "batches").children()
            if file.name.endswith(".json")
        ]

    def _folders(self) -> dict[str, dict[str, int]]:
        """Return each partition's active folders, mapped to their compaction levels."""
        manifests = self._records()
        return json.loads(manifests[-1].read_text()) if manifests else {}


def _compaction_level(folders: dict[str, int]) -> int:
    """Return the target compaction level, or 0 if none is due. All folders below it are to be compacted."""
    return max(
        (
            level + 1
            for level, count in Counter(folders.values()).items()
            if count >= MERGE_AT
        ),
        default=0,
    )


def text_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


def write_by_day(
    df: DataFrame, path: str, day: str, mode: str = "errorifexists"
) -> None:
    """Write Parquet partitioned by ``day``, rebalanced so that the file count scales with each day's volume."""
    df.hint("rebalance", day).write.mode(mode).partitionBy(day).parquet(path)
