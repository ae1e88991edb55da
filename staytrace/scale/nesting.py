"""Rows nested in arrays, so that their shared columns are shuffled once per array."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
)

from staytrace.scale.joins import union_by_name


class NestedArraySpec(NamedTuple):
    """Describes an array ``column`` in which each struct is a logical row: its ``fields`` plus the parent's columns.

    The fields are non-null strings without commas. ``is_specific`` returns a predicate on the shared columns
    that is true where few arrays can have the same values in all of them. It affects only performance.
    """

    column: str
    fields: tuple[str, ...]
    is_specific: Callable[[], Column]

    def shared(self, df: DataFrame) -> list[str]:
        """Return the names of the columns shared by all elements of an array."""
        return [name for name in df.columns if name != self.column]

    def rows(self, df: DataFrame) -> DataFrame:
        """Explode the arrays into one row per element, keeping duplicates."""
        return df.select(*self.shared(df), inline(self.column))

    def distinct(self, df: DataFrame, without: DataFrame | None = None) -> DataFrame:
        """Deduplicate the nested rows and exclude any that appear in the flat DataFrame ``without``.

        Arrays with equal shared columns are merged. Where ``is_specific`` is false, they are split into single
        elements instead, since the merged group could be arbitrarily large.
        """
        shared_cols = self.shared(df)
        is_specific = self.is_specific()
        # Spark deduplicates string arrays by hashing, but struct arrays by pairwise comparison.
        encoded = transform(
            self.column,
            lambda entry: concat_ws(",", *(entry[name] for name in self.fields)),
        )
        chunks = when(is_specific, array(encoded)).otherwise(
            transform(encoded, lambda text: array(text))
        )
        entries = df.select(
            *shared_cols,
            explode(chunks).alias("_new"),
            lit(None).cast("string").alias("_old"),
        )
        if without is not None:
            entries = union_by_name(
                entries,
                without.select(
                    *shared_cols, concat_ws(",", *self.fields).alias("_old")
                ),
            )

        def to_struct(values: Column) -> Column:
            return struct(
                *(values[i].alias(name) for i, name in enumerate(self.fields))
            )

        split_key = when(~is_specific, coalesce(get("_new", 0), "_old")).alias("_apart")
        remaining = array_except(flatten(collect_set("_new")), collect_set("_old"))
        merged = transform(
            transform(remaining, lambda text: split(text, ",")), to_struct
        )
        return (
            entries.groupBy(*shared_cols, split_key)
            .agg(merged.alias(self.column))
            .drop("_apart")
        )
