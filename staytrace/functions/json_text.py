"""Strict JSON parsing for the reservation dump."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def repair_quotes(line: Column) -> Column:
    """Unescape the dump's doubled quotes. The replacement is unconditional, so it corrupts ``""`` in plain JSON."""
    return replace(line, lit('""'), lit('"'))


def is_single_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object.

    Spark's parser ignores content after the first value. To detect it, the text is parsed as the first
    element of an array, followed by a sentinel. The sentinel is the text's own hash, so the text cannot forge it.
    """
    digest = xxhash64(text).cast("string")
    items = from_json(
        concat(lit("["), text, lit(","), digest, lit("]")),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return text.rlike(r"\A\s*\{") & get(items, 1).eqNullSafe(digest)


def build_schema_from_paths(paths: Iterable[Sequence[str]]) -> StructType:
    """Build a nested schema with a string leaf field for each key path."""
    subpaths: dict[str, list[Sequence[str]]] = {}
    for key, *rest in paths:
        subpaths.setdefault(key, []).extend([rest] if rest else [])
    return StructType(
        [
            StructField(key, build_schema_from_paths(rest) if rest else StringType())
            for key, rest in subpaths.items()
        ]
    )


def get_value_at_path(text: Column, path: Sequence[str]) -> Column:
    """Extract the value at ``path``, using the last occurrence of duplicate keys. Parses once per nesting level."""
    for key in path:
        text = from_json(text, build_schema_from_paths([[key]]), STRICT_JSON_OPTIONS)[
            key
        ]
    return text


def may_be_reserialized(*values: Column) -> Column:
    """Check whether any value may be a float, object or array reserialized by Spark, such as 1.5 for 1.50."""
    return concat_ws("\n", *values).rlike(
        r'(?m)^(?:[\[{]|-?[0-9]+\.[0-9]|"?-?Infinity)'
    )


def tokenize_json(text: Column) -> Column:
    """Tokenize valid JSON into strings, numbers, whitespace runs and single characters."""
    return regexp_extract_all(
        text, lit(rf"{JSON_STRING_PATTERN}|[0-9-][0-9.eE+-]*+|\s++|."), 0
    )


def embed_token_indices(tokens: Column) -> Column:
    """Rebuild the JSON with 1-based token indices in place of floats and just inside every bracket and brace."""

    def embed_index(token: Column, index: Column) -> Column:
        position = (index + 1).cast("string")
        return (
            when(token == "{", concat(lit('{"":'), position, lit(",")))
            .when(token == "}", concat(lit(',"":'), position, lit("}")))
            .when(token == "[", concat(lit("["), position, lit(",")))
            .when(token == "]", concat(lit(","), position, lit("]")))
            .when(token.rlike(r"\A-?[0-9]++."), position)
            .when(~token.rlike(r"\A\s"), token)
        )

    return replace(array_join(transform(tokens, embed_index), ""), lit(",,"), lit(","))


def get_raw_json_value(value: Column, indexed: Column, tokens: Column) -> Column:
    """Recover the source text of ``value``.

    ``indexed`` is the value at the same path in the output of :func:`embed_token_indices`.
    """
    first, last = (
        regexp_extract(indexed, regex, 1).cast("int")
        for regex in ("([0-9]+)", r"([0-9]++)[\]}]?\z")
    )
    is_unchanged = replace(value, lit(",")) == replace(indexed, lit(","))
    return when(is_unchanged, value).otherwise(
        array_join(F.slice(tokens, first, last - first + 1), "")
    )
