"""Helpers for multi-step jobs: shared scratch space, materialization, caching and concurrent actions."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from staytrace.files import Location, TemporaryFolder


def scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    A cluster must name a shared folder in that setting. Only a local session may leave it unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staytrace-"))
        root = sc.getCheckpointDir()
    return Location(spark, root).temporary_folder(label)


def output_folder(spark: SparkSession, path: str | None, label: str) -> Location:
    """Return the folder at ``path``, which must be new or empty, or a scratch folder if no path is given."""
    if not path:
        return scratch_folder(spark, label)
    if Location(spark, path).children():
        raise FileExistsError(f"{path} is not empty")
    return Location(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in shared scratch space and read them back.

    This truncates the lineage, survives executor loss, and gives downstream steps column pruning and
    accurate size statistics for query planning.
    """
    spark = rows.sparkSession
    table_folder = scratch_folder(spark, "table") / "rows"
    rows.write.parquet(table_folder.path)
    return spark.read.schema(rows.schema).parquet(table_folder.literal)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], None]]
) -> None:
    """Run independent Spark actions concurrently. A failure is raised only after all actions finish."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
    for future in futures:
        future.result()
