"""Projections that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns, evaluating each once per row.

    After a plain projection, Catalyst inlines a column's expression into every filter and join
    condition that references it, which repeats the regex match or JSON parse. It does not inline
    through a generator, so the columns are produced by a single-row generator.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(record)))
