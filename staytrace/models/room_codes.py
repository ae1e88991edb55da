"""Predict the standard room code from provider-specific codes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from staytrace.functions.fields import null_if_unknown, known
from staytrace.operators.offers import offered_rooms
from staytrace.runtime import materialize
from staytrace.scale.joins import lookup

FEATURE_COLUMNS = ("chain_code", "property_id", "booking_code", "room_type")
NGRAM_SIZE = 3


def _room_features() -> Column:
    """Build a room's features: hotel- and chain-level types and codes, booking code n-grams and a catch-all."""
    room_type = regexp_replace(null_if_unknown("room_type"), r"\s", "")

    def make_feature(kind: str, scope: str, value: Column | str) -> Column:
        return concat(lit(f"{kind} "), scope, lit(" "), value)

    def make_ngram(pos: Column) -> Column:
        return make_feature(
            "part",
            "chain_code",
            concat_ws(" ", pos, substr("booking_code", pos, lit(NGRAM_SIZE))),
        )

    base_features = array(
        make_feature("hotel type", "property_id", room_type),
        make_feature("hotel code", "property_id", "booking_code"),
        make_feature("chain type", "chain_code", room_type),
        make_feature("chain code", "chain_code", "booking_code"),
        lit("any"),
    )
    ngram_positions = sequence(
        lit(1), greatest(length("booking_code") - NGRAM_SIZE + 1, lit(1))
    )
    return concat(base_features, transform(ngram_positions, make_ngram))


def room_code_prediction(logs: DataFrame, test_from: date) -> DataFrame:
    """Return each distinct offered room with its ``role`` (train, test or fill) and ``predicted_code``.

    The model is a decision list. Each feature defines a rule that predicts the most frequent code among training
    rooms with that feature. A room uses its most reliable matching rule, with smoothing to discount rare features.
    """
    room_keys = [*FEATURE_COLUMNS, "room_type_code"]
    role = (
        when(~known("room_type_code"), "fill")
        .when(F.min("day") < test_from, "train")
        .otherwise("test")
    )
    rooms = materialize(
        offered_rooms(logs, "chain_code", "property_id", "day")
        .filter(known("property_id", "booking_code"))
        .dropna(subset="day")
        .groupBy(*room_keys)
        .agg(role.alias("role"))
        .withColumn("room_id", monotonically_increasing_id())
    )
    features = rooms.select(
        "room_id", "role", "room_type_code", explode(_room_features()).alias("clue")
    )
    rules = (
        features.filter(col("role") == "train")
        .groupBy("clue", "room_type_code")
        .count()
        .groupBy("clue")
        .agg(
            F.max(struct("count", "room_type_code")).room_type_code.alias("code"),
            (F.max("count") / (F.sum("count") + 1)).alias("reliability"),
        )
    )
    best_code = F.max(struct("reliability", "code")).code
    predictions = (
        lookup(features, rules, ["clue"])
        .groupBy("room_id")
        .agg(best_code.alias("predicted_code"))
    )
    return rooms.join(predictions, "room_id", "left").drop("room_id")
