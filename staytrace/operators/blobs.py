"""Parse the reservation dump, where each line (*blob*) is a JSON transaction with every quote doubled."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, from_json, struct, transform, when
from pyspark.sql.types import DataType, StructType

from staytrace.functions import json_text
from staytrace.functions.fields import PLACEHOLDERS, all_non_empty
from staytrace.scale.joins import salted_lookup
from staytrace.scale.projection import compute_once

# Default JSON path of each flattened column. Override these for dumps with different key names.
BLOB_PATHS = {
    "chain_code": "chain_code",
    "confirmation_number": "image.confirmation_number",
    "property_city": "property_city",
    "property_code": "property_code",
    "office_id": "image.originator.office_id",
    "transaction_type": "image.distrib_history_status.transaction_type",
    "booking_code": "image.roomstay.booking_code",
    "product_code": "image.roomstay.product.code",
    "rate_code": "image.roomstay.rate_plan.code",
    "changed_at": "image.distrib_history_status.changed_at",
}
FLAT_COLUMNS = tuple(name for name in BLOB_PATHS if name != "changed_at")
RESERVATION_KEY = ("chain_code", "confirmation_number")

# Transaction types as they appear in the dump, right-padded to seven characters.
SELL = "sell   "
MODIFY = "modify "
CANCEL = "cancel "

# Session config that overrides paths for all jobs, e.g. "office_id=image.originator.agency,rate_code=rate".
PATHS_SETTING = "spark.staytrace.blobPaths"

_CORRUPT_RECORD_COLUMN = "_misfit"

Paths = Mapping[str, str] | None


def blob_paths(spark: SparkSession, paths: Paths = None) -> dict[str, str]:
    """Return the default JSON paths, overridden first by the session config and then by ``paths``."""
    entries = (
        entry.partition("=")
        for entry in spark.conf.get(PATHS_SETTING, "").split(",")
        if entry
    )
    configured_paths = {column: path for column, _, path in entries}
    if not (
        configured_paths.keys() <= BLOB_PATHS.keys() and all(configured_paths.values())
    ):
        raise ValueError(
            f"blob paths are COLUMN=JSON.PATH, with columns out of {', '.join(BLOB_PATHS)}"
        )
    return {**BLOB_PATHS, **configured_paths, **(paths or {})}


def parse_blobs(lines_df: DataFrame, paths: Paths = None) -> DataFrame:
    """Parse each line into a ``record`` struct, with ``parsed`` true if the repaired line is a single JSON object.

    The schema is built from ``paths`` to avoid a schema inference pass. Non-string values keep their raw JSON
    text. If a blob has a scalar where the schema expects an object, ``record`` also stores the blob's text in
    the corrupt record field ``_misfit``.
    """
    blobs_df = (
        lines_df
        if "json" in lines_df.columns
        else lines_df.withColumn("json", json_text.repair_quotes(col("line")))
    )
    for name, column in _parsing_steps(
        tuple(blob_paths(lines_df.sparkSession, paths).values())
    ).items():
        blobs_df = compute_once(blobs_df, {name: column})
    return blobs_df.drop("json", "_respelt", "_tokens")


@cache
def _parsing_steps(paths: tuple[str, ...]) -> dict[str, Column]:
    """Build the parsing expressions. Only the rare blobs with possibly reserialized values are tokenized and reparsed."""
    schema = json_text.build_schema_from_paths(path.split(".") for path in paths).add(
        _CORRUPT_RECORD_COLUMN, "string"
    )
    options = {
        **json_text.STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parsed_record = col("_respelt")
    tokens = col("_tokens")

    def restore_raw_values(
        data_type: DataType, value: Column, token_indices: Column
    ) -> Column:
        if not isinstance(data_type, StructType):
            return json_text.get_raw_json_value(value, token_indices, tokens)
        struct_fields = {
            name: restore_raw_values(
                data_type[name].dataType, value[name], token_indices[name]
            )
            for name in data_type.names
        }
        if _CORRUPT_RECORD_COLUMN in struct_fields:
            struct_fields[_CORRUPT_RECORD_COLUMN] = value[_CORRUPT_RECORD_COLUMN]
        return when(
            value.isNotNull(),
            struct(*(column.alias(name) for name, column in struct_fields.items())),
        )

    leaf_values = [reduce(getitem, path.split("."), parsed_record) for path in paths]
    token_indices = from_json(json_text.embed_token_indices(tokens), schema, options)
    # Wrap this large, rarely used expression in a lambda so that Spark interprets it and skips codegen for it.
    restored_record = transform(
        array(token_indices),
        lambda indices: restore_raw_values(schema, parsed_record, indices),
    )[0]
    return {
        "parsed": json_text.is_single_json_object(col("json")),
        "_respelt": when(col("parsed"), from_json("json", schema, options)),
        "_tokens": when(
            json_text.may_be_reserialized(*leaf_values),
            json_text.tokenize_json(col("json")),
        ),
        "record": when(tokens.isNull(), parsed_record).otherwise(restored_record),
    }


def flatten_blobs(blobs_df: DataFrame, paths: Paths = None) -> DataFrame:
    """Flatten ``record`` into one string column per JSON path. Missing paths yield null."""
    flat_columns = {
        name: _extract_path_value(path.split("."))
        for name, path in blob_paths(blobs_df.sparkSession, paths).items()
    }
    return blobs_df.withColumns(flat_columns).drop("record")


def _extract_path_value(path: list[str]) -> Column:
    # With duplicate keys, a value of the wrong type does not overwrite an earlier object, so reparse corrupt records.
    record = col("record")
    is_current = (
        record[_CORRUPT_RECORD_COLUMN].isNull()
        | json_text.get_value_at_path(record[_CORRUPT_RECORD_COLUMN], path).isNotNull()
    )
    return when(is_current, reduce(getitem, path, record))


def parse_transactions(lines_df: DataFrame, paths: Paths = None) -> DataFrame:
    """Parse the dump lines, adding the ``parsed`` flag and the flattened columns."""
    return flatten_blobs(parse_blobs(lines_df, paths), paths)


def sold_blobs(flat_blobs_df: DataFrame) -> DataFrame:
    """Filter to sell transactions. The type must be exactly ``sell`` followed by three spaces."""
    return flat_blobs_df.filter(col("transaction_type") == SELL)


def sells(lines_df: DataFrame, paths: Paths = None) -> DataFrame:
    """Return sell transactions with a ``property_id`` concatenated from the chain, city and property codes."""
    property_id = concat("chain_code", "property_city", "property_code")
    return sold_blobs(parse_transactions(lines_df, paths)).withColumn(
        "property_id", property_id
    )


def sales(lines_df: DataFrame) -> DataFrame:
    """Return sell transactions with a non-empty chain code and confirmation number. Duplicates are kept."""
    return sells(lines_df).filter(all_non_empty(*RESERVATION_KEY))


def match_bookings(flat_blobs_df: DataFrame, booking_events_df: DataFrame) -> DataFrame:
    """Inner join blobs to booking events on confirmation number, regardless of chain.

    Failed bookings all share one placeholder confirmation number, so that key is salted to mitigate skew.
    """
    is_missing = col("confirmation_number").isin(*PLACEHOLDERS["confirmation_number"])
    joined_df = salted_lookup(
        booking_events_df, flat_blobs_df, ["confirmation_number"], is_missing, "inner"
    )
    return joined_df.select(
        *flat_blobs_df.columns, *booking_events_df.drop("confirmation_number").columns
    )
