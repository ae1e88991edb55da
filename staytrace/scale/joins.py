"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from staytrace.runtime import materialize

NUM_SALT_BUCKETS = 1024
FILTER_WORDS = 2**21
# With more keys than this, the false positive rate of bloom_filter_rows would exceed 1%.
FILTER_KEYS = 4 * FILTER_WORDS


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to ``table`` on ``keys``, keeping the key columns of ``df``.

    Adaptive execution splits a skewed key across tasks only if both sides come directly from a
    shuffle and no later operator relies on the join's partitioning. Neither holds for a plain join next
    to an aggregate on the same keys. Also joining on the hash of the keys gives the join its own
    shuffle, so skew handling always applies. Spark still broadcasts a side that it measures as small.
    """
    right_keys = [f"_their_{key}" for key in keys]
    on = [
        xxhash64(*keys) == xxhash64(*right_keys),
        *(col(a) == col(b) for a, b in zip(keys, right_keys)),
    ]
    return df.join(table.withColumnsRenamed(dict(zip(keys, right_keys))), on, how).drop(
        *right_keys
    )


def salted_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], is_hot: Column, how: str
) -> DataFrame:
    """Run a :func:`lookup` that salts a few known hot keys, selected by the key predicate ``is_hot``.

    The salt is a hash of the row's content, so partitioning is deterministic across task retries.
    """
    salt = when(is_hot, pmod(F.hash(*df.columns), NUM_SALT_BUCKETS)).otherwise(0)
    all_salts = explode(
        sequence(lit(0), when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
    )
    joined = lookup(
        df.withColumn("_salt", salt),
        table.withColumn("_salt", all_salts),
        [*keys, "_salt"],
        how,
    )
    return joined.drop("_salt")


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``keys_df``, plus a few false positives, without shuffling ``df``.

    The Bloom filter holds up to ``FILTER_KEYS`` keys and is stored as a table of 64-bit words. The broadcast has
    at most one row per key, and never more than ``FILTER_WORDS``.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, FILTER_WORDS)
    bit_positions = [
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (40, 48, 56)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def prefilter_history(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`bloom_filter_rows` for a batch of any size. Use it before joining a large history to the batch.

    A batch that exceeds the capacity of one filter is split by hash, and the history is scanned once per part.
    ``batch`` is read several times, so cache it.
    """
    num_parts = -(-batch.count() // FILTER_KEYS)
    if num_parts <= 1:
        return (
            bloom_filter_rows(history, batch, keys) if num_parts else history.limit(0)
        )
    predicates = [pmod(F.hash(*keys), num_parts) == part for part in range(num_parts)]
    return union_by_name(
        *(
            materialize(bloom_filter_rows(history.filter(p), batch.filter(p), keys))
            for p in predicates
        )
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, avoiding the single task per group that a window requires."""
    df = materialize(df)
    return lookup(
        df,
        df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in aggregates.items())),
        keys,
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null.

    A union followed by a group-by does the work of a full outer join with map-side aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
