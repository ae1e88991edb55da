"""Maintains the latest record for each reservation as dumps arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last

from staytrace.files import Location
from staytrace.functions.fields import all_non_empty
from staytrace.operators.blobs import (
    BLOB_PATHS,
    RESERVATION_KEY,
    Paths,
    parse_transactions,
)
from staytrace.scale.ranks import top_per_group
from staytrace.sources.tables import StoredTable, text_schema


def current_reservations(blobs: DataFrame, paths: Paths = None) -> DataFrame:
    """Return the latest sell, change or cancellation for each chain and confirmation number.

    The highest ``changed_at`` is selected, with ties broken by the highest ``blob_id``. Blobs missing a chain or
    confirmation number are ignored.
    """
    return _latest(
        parse_transactions(blobs, paths)
        .filter(all_non_empty(*RESERVATION_KEY))
        .select(*BLOB_PATHS, "blob_id")
    )


class ReservationState:
    """Maintains :func:`current_reservations` across all applied batches, regardless of arrival order.

    Each batch appends its latest versions without reading existing data. Superseded versions are filtered out on
    read and permanently removed during compaction.
    """

    def __init__(self, spark: SparkSession, path: str, paths: Paths = None) -> None:
        self._paths = paths
        self._versions = StoredTable(
            Location(spark, path),
            f"{text_schema(BLOB_PATHS)}, blob_id bigint",
            fold=_latest,
        )

    def apply(self, blobs: DataFrame, batch_id: int) -> None:
        """Upsert one batch of dump lines."""
        self._versions.write(batch_id, current_reservations(blobs, self._paths))

    def current(self) -> DataFrame:
        """Return the latest record for each reservation, including cancelled reservations."""
        return _latest(self._versions.read())


def _latest(versions: DataFrame) -> DataFrame:
    newest_first = [desc_nulls_last("changed_at"), desc("blob_id")]
    return top_per_group(versions, RESERVATION_KEY, newest_first, 1).drop("place")
