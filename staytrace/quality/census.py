"""Schema discovery for the reservation dump, including fields not used by any export."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, inline, regexp_replace

from staytrace.functions import json_text


def _normalize_json(text: Column) -> Column:
    """Replace string values with ``""`` and numbers with ``0`` in valid JSON, so records can be grouped by shape."""
    # Preserve object keys and reduce all other strings to their quotes.
    masked = regexp_replace(
        text,
        rf'({json_text.JSON_STRING_PATTERN}\s*+:)|(?=(")){json_text.JSON_STRING_PATTERN}',
        "$1$2$2",
    )
    # Each match starts where the previous one ended, skips string literals and ends after the next number.
    # The replacement is the text preceding that number, followed by a literal zero.
    return regexp_replace(
        masked,
        rf'\G((?:{json_text.JSON_STRING_PATTERN}|[^"0-9-]++)*+)[0-9-][0-9.eE+-]*+',
        r"$1\0",
    )


def _extract_json_paths(shapes: DataFrame) -> DataFrame:
    """Explode each JSON shape into its distinct ``path`` and ``json_type`` pairs, keeping the other columns.

    Spark's built-in JSON functions parse one level at a time and copy all nested content. A Python UDF traverses
    each shape only once, and there are few distinct shapes.
    """
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        bool: "boolean",
        type(None): "null",
    }

    def extract_paths(shape: str) -> list[tuple[str, str]]:
        path_types = set()
        stack = [("", json.loads(shape))]
        while stack:
            prefix, obj = stack.pop()
            for key, value in obj.items():
                path = prefix + key.encode(errors="replace").decode()
                path_types.add((path, type_names[type(value)]))
                if isinstance(value, dict):
                    stack.append((f"{path}.", value))
        return list(path_types)

    @arrow_udf("array<struct<path string, json_type string>>")
    def extract_paths_udf(json_strings: pa.Array) -> pa.Array:
        element_type = pa.struct({"path": pa.string(), "json_type": pa.string()})
        return pa.array(
            map(extract_paths, json_strings.to_pylist()), pa.list_(element_type)
        )

    return shapes.select(
        *shapes.drop("json").columns, inline(extract_paths_udf("json"))
    )


def blob_schema_census(blobs: DataFrame) -> DataFrame:
    """Return every JSON path and type in the dump, with its blob count and first and last delivery times.

    Objects are traversed to any depth, arrays are treated as leaves, and duplicate keys use the last value.
    Blobs are first grouped by shape (normalized JSON), so paths are extracted once per shape rather than per blob.
    """
    repaired_df = blobs.select(
        "delivered_at", json_text.repair_quotes(col("line")).alias("json")
    )
    shapes = (
        repaired_df.filter(json_text.is_single_json_object(col("json")))
        .groupBy(_normalize_json(col("json")).alias("json"))
        .agg(
            count("*").alias("blobs"),
            F.min("delivered_at").alias("first"),
            F.max("delivered_at").alias("last"),
        )
    )
    return (
        _extract_json_paths(shapes)
        .groupBy("path", "json_type")
        .agg(
            F.sum("blobs").alias("blobs"),
            F.min("first").alias("first_delivered"),
            F.max("last").alias("last_delivered"),
        )
    )
