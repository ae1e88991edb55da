"""Ordered per-key operations (lags, as-of joins, runs and sessionization) that avoid a single task per key.

Each key's timeline is split into buckets that are sorted independently. Only the first and last row of
a bucket can depend on other buckets, so only those boundary rows are shuffled to the same partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    when,
)

from staytrace.functions.times import DAY
from staytrace.scale.joins import lookup, union_by_name


def bucket_index(column: str, width: int) -> Column:
    """Return the index of the bucket of size ``width`` that contains the value of ``column``."""
    return floor(col(column) / width)


def _is_first(window: WindowSpec) -> Column:
    return row_number().over(window) == 1


def _is_last(window: WindowSpec) -> Column:
    return lead(lit(True)).over(window).isNull()


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    buckets: Sequence[Column],
) -> DataFrame:
    """Add ``previous``, the lag of the non-null ``value_col``, partitioned by ``keys`` and sorted by ``order_by``.

    ``buckets`` split the sort order into progressively finer ranges, coarsest first. The lag is computed within
    the finest buckets, and then only their boundary rows move on to the next coarser level.
    """
    bucket_cols = [f"_slice_{depth}" for depth in range(len(buckets))]
    df = df.withColumns(
        {**dict(zip(bucket_cols, buckets)), "_edge": lit(True), "previous": lit(None)}
    )
    for depth in range(len(bucket_cols), -1, -1):
        interior_keys = [when(~col("_edge"), col(name)) for name in bucket_cols[depth:]]
        window = Window.partitionBy(
            *keys, *bucket_cols[:depth], *interior_keys
        ).orderBy(*order_by)
        df = df.withColumns(
            {
                "previous": coalesce("previous", lag(value_col).over(window)),
                "_edge": col("_edge") & (_is_first(window) | _is_last(window)),
            }
        )
    return df.drop(*bucket_cols, "_edge")


def as_of(df: DataFrame, events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As-of join each row of ``df`` to the latest ``event`` with the same keys at or before its ``second``.

    ``events`` must be unique on ``keys`` and ``second``. ``df`` is read twice. A row with no matching
    event, or with a null key, gets null.
    """
    join_keys = [*keys, "second"]
    timeline = (
        union_by_name(
            events.select(*join_keys, "event"),
            df.select(*join_keys, lit(True).alias("_probed")),
        )
        .groupBy(*join_keys)
        .agg(
            F.max("event").alias("event"), F.max("_probed").isNotNull().alias("_probed")
        )
        .withColumn("_day", bucket_index("second", DAY))
    )
    within_day = Window.partitionBy(*keys, "_day").orderBy("second")
    across_days = Window.partitionBy(*keys, when(~col("_edge"), col("_day"))).orderBy(
        "second"
    )
    latest = last("event", ignorenulls=True)
    matches = (
        timeline.withColumns(
            {
                "event": latest.over(within_day),
                "_edge": _is_first(within_day) | _is_last(within_day),
            }
        )
        .filter(col("_edge") | col("_probed"))
        .withColumn("event", latest.over(across_days))
        .withColumn("event", latest.over(within_day))
        .filter("_probed")
    )
    return lookup(df, matches.select(*join_keys, "event"), join_keys, "left")


def with_trailing_sum(
    df: DataFrame, keys: Sequence[str], value_col: str, window_seconds: int
) -> DataFrame:
    """Add ``trailing``, the rolling sum of ``value_col`` over the ``window_seconds`` ending at the row's ``second``.

    ``df`` must be unique on ``keys`` and ``second``. Rows near the end of a bucket are replicated into the next one.
    """
    bucket_width = max(DAY, window_seconds)
    row_bucket = bucket_index("second", bucket_width)
    last_bucket = floor((col("second") + window_seconds - 1) / bucket_width)
    window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        df.withColumn("_slice", explode(sequence(row_bucket, last_bucket)))
        .withColumn("trailing", F.sum(value_col).over(window))
        .filter(col("_slice") == row_bucket)
        .drop("_slice")
    )


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``session_start`` to activity intervals that run from ``first_second`` to ``last_second``.

    Intervals at most ``max_gap`` seconds apart share a session. Aggregate events by
    ``bucket_index("second", max_gap)`` first: a bucket that short never contains two sessions, and it
    reduces even the hottest key to one row per ``max_gap`` seconds.
    """
    window = Window.partitionBy(*keys).orderBy("first_second", "last_second")
    active_until = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = coalesce(
        col("first_second") - active_until <= max_gap, lit(False)
    )
    with_starts = intervals.withColumn(
        "session_start", when(~continues_session, col("first_second"))
    )
    return with_starts.withColumn("session_start", F.max("session_start").over(window))


def state_runs(df: DataFrame, keys: Sequence[str], state_col: str) -> DataFrame:
    """Collapse consecutive rows with equal ``state_col`` into runs (gaps and islands).

    ``df`` must be unique on ``keys`` and ``second``. Each run has its ``first_second``, the ``next_second``
    at which the next run starts (null for the last run) and its number of ``observations``.
    """
    by_second = Window.partitionBy(*keys, "_day").orderBy("second")
    within_day = Window.partitionBy(*keys, "_day").orderBy("first_second")
    state_changed = ~lag(state_col).over(by_second).eqNullSafe(col(state_col))
    daily_runs = (
        df.withColumn("_day", bucket_index("second", DAY))
        .withColumn("first_second", when(state_changed, col("second")))
        .withColumn("first_second", F.max("first_second").over(by_second))
        .groupBy(*keys, "_day", "first_second", state_col)
        .agg(count("*").alias("observations"))
        .withColumns(
            {
                "_opens_day": _is_first(within_day),
                "next_second": lead("first_second").over(within_day),
            }
        )
        .withColumn(
            "_settled_in",
            when(~col("_opens_day") & col("next_second").isNotNull(), col("_day")),
        )
    )
    across_days = Window.partitionBy(*keys, "_settled_in").orderBy("first_second")
    continues_run = col("_opens_day") & lag(state_col).over(across_days).eqNullSafe(
        col(state_col)
    )
    return (
        daily_runs.withColumns(
            {
                "_start": when(~continues_run, col("first_second")),
                "next_second": coalesce(
                    "next_second", lead("first_second").over(across_days)
                ),
            }
        )
        .withColumn("_start", F.max("_start").over(across_days))
        .groupBy(*keys, "_settled_in", "_start", state_col)
        .agg(
            max_by("next_second", "first_second").alias("next_second"),
            F.sum("observations").alias("observations"),
        )
        .select(
            *keys,
            state_col,
            col("_start").alias("first_second"),
            "next_second",
            "observations",
        )
    )
