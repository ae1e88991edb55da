"""Top-k lists, full rankings and exact percentiles per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from staytrace.runtime import materialize
from staytrace.scale.joins import lookup

BUCKETS_PER_LOG_UNIT = 1024


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number as ``place``.

    Spark also applies the limit in every map task, so a skewed group is truncated before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group. ``order_by`` must not have ties.

    Range partitioning splits large groups across partitions. Each partition is numbered independently, then
    offset by the group's row count in the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_stretch", spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_stretch")) - col(
        "count"
    )
    offsets = (
        partitioned.groupBy(*keys, "_stretch")
        .count()
        .select(*keys, "_stretch", offset.alias("_before"))
    )
    rank = col("_before") + F.row_number().over(
        Window.partitionBy(*keys, "_stretch").orderBy(*order_by)
    )
    return lookup(partitioned, offsets, [*keys, "_stretch"]).select(
        *df.columns, rank.alias("rank")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    weight: Column | str | None = None,
) -> DataFrame:
    """Return each group's value at rank ``ceil(n * percent / 100)`` for each named percentile, ignoring nulls.

    No group is fully sorted. Values are counted into histogram buckets about 0.1% wide, cumulative counts
    locate the bucket containing each rank, and only the distinct values in those buckets are sorted.
    ``df`` is read twice, so materialize it if it is expensive. ``weight`` is each row's frequency weight.
    """
    value = col(value_col).cast("double")
    bucket = floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    bucketed = df.filter(col(value_col).isNotNull()).withColumn("_band", bucket)
    frequency = F.sum(lit(1) if weight is None else weight).alias("_size")

    def reaches_rank(count: Column, percent: int) -> Column:
        return count * 100 >= col("_total") * percent

    group_window = Window.partitionBy(*keys)
    count_before = col("_before")
    cum_count = col("_before") + col("_size")
    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(frequency)
        .withColumn(
            "_before", F.sum("_size").over(group_window.orderBy("_band")) - col("_size")
        )
        .withColumn("_total", F.sum("_size").over(group_window))
        .filter(
            reduce(
                or_,
                (
                    reaches_rank(cum_count, p) & ~reaches_rank(count_before, p)
                    for p in percents.values()
                ),
            )
        )
        .drop("_size")
    )
    value_counts = lookup(
        bucketed.groupBy(*keys, "_band", value_col).agg(frequency),
        target_buckets,
        [*keys, "_band"],
    )
    rank = count_before + F.sum("_size").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    aggs = [
        F.min(when(reaches_rank(col("_rank"), p), col(value_col))).alias(name)
        for name, p in percents.items()
    ]
    return value_counts.withColumn("_rank", rank).groupBy(*keys).agg(*aggs)
