"""Linear models over hashed features that predict booking probability and response time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log2,
    lower,
    substring_index,
    when,
)

from staytrace.functions.fields import known
from staytrace.operators.extract import select_fields
from staytrace.operators.messages import booking_lines, request_lines
from staytrace.operators.reports import typed_reports
from staytrace.runtime import materialize
from staytrace.scale.ranks import top_per_group

NUM_HASH_FEATURES = 2**11
# Smoothing prior used when the training set is empty or its label is constant.
NEUTRAL_PREDICTION = {"binomial": 0.5, "gaussian": 0.0}
# Task completion order affects the low-order bits of floating-point sums. Rounding keeps results reproducible.
ROUNDING_DIGITS = 6
# Keeps the exponential of a log-scale prediction positive and finite.
MAX_LOG_VALUE = 700.0


def _band(value: Column) -> Column:
    """Bucket a number into log-scale categories: narrow for small values, increasingly wide for large ones."""
    return floor(2 * log2(1.0 + when(value < 0, 0).otherwise(value))).cast("string")


def _clip_log_value(log_value: Column) -> Column:
    return greatest(lit(-MAX_LOG_VALUE), least(log_value, lit(MAX_LOG_VALUE)))


def _with_prediction(
    examples: DataFrame, features: Sequence[str], label: Column, family: str, ridge: int
) -> DataFrame:
    """Fit a generalized linear model on rows where ``is_test`` is false and add a ``prediction`` to every row.

    Rows with identical features are aggregated into one weighted sample. ``ridge`` is the L2 regularization
    strength, expressed as an equivalent number of training examples.
    """
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="hashed", numFeatures=NUM_HASH_FEATURES
    )
    training = examples.filter(~col("is_test"))
    num_rows, mean, has_variance = training.agg(
        count("*"), avg(label), F.min(label) < F.max(label)
    ).first()
    if not has_variance:
        smoothed_mean = (num_rows * (mean or 0.0) + 2 * NEUTRAL_PREDICTION[family]) / (
            num_rows + 2
        )
        return examples.withColumn("prediction", lit(smoothed_mean))
    weighted = materialize(
        training.groupBy(*features).agg(
            avg(label).alias("label"), count("*").alias("count")
        )
    )
    # Drop zero-variance features, which would make Spark fall back from its exact solver to a nondeterministic one.
    selector = VarianceThresholdSelector(
        featuresCol="hashed", outputCol="features"
    ).fit(hasher.transform(weighted))
    if not selector.selectedFeatures:
        return examples.withColumn("prediction", lit(mean))
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="count", regParam=ridge / num_rows
    )
    model = estimator.fit(selector.transform(hasher.transform(weighted)))
    return model.transform(selector.transform(hasher.transform(examples)))


def booking_propensity(logs: DataFrame, test_from: date) -> DataFrame:
    """Return each conversation's ``booked`` label and the ``probability`` predicted from its first request alone.

    Trains a logistic regression on the conversations that started before ``test_from``.
    """
    categorical_columns = [
        "sap_type",
        "sap_product",
        "country",
        "guest_count",
        "is_single",
    ]
    features = [*categorical_columns, "lead_days", "nights"]
    requests = select_fields(
        request_lines(logs), "dcx_id", "time", "line_id", *features
    )
    earliest = top_per_group(
        requests.filter(known("dcx_id")).dropna(subset="time"),
        ["dcx_id"],
        ["time", "line_id"],
        1,
    )
    confirmed = select_fields(
        booking_lines(logs), "dcx_id", "confirmation_number"
    ).filter(known("confirmation_number"))
    examples = materialize(
        earliest.join(
            confirmed.select("dcx_id", lit(True).alias("booked")).distinct(),
            "dcx_id",
            "left",
        ).select(
            "dcx_id",
            (col("time").cast("date") >= test_from).alias("is_test"),
            col("booked").isNotNull().alias("booked"),
            *categorical_columns,
            _band(col("lead_days")).alias("lead_days"),
            _band(col("nights")).alias("nights"),
        )
    )
    scored = _with_prediction(
        examples, features, col("booked").cast("double"), "binomial", ridge=30
    )
    probability = F.round("prediction", ROUNDING_DIGITS)
    return scored.select(
        "dcx_id", "is_test", "booked", probability.alias("probability")
    )


def response_time_model(reports: DataFrame, test_from: date) -> DataFrame:
    """Return each report's ``actual_seconds`` and the ``expected_seconds`` predicted from its search features.

    Trains a ridge regression on log response time, using the reports before ``test_from``.
    """
    hotel_count = col("property_count").try_cast("int")
    features = {
        "service": lower(substring_index("service_name", "-", 1)),
        "providers": col("providers"),
        "channel": col("channel"),
        "hour": hour("report_time").cast("string"),
        "rates": _band(array_size("rate_codes")),
        "log_hotels": when(hotel_count > 0, log(hotel_count)),
    }
    examples = materialize(
        typed_reports(reports)
        .filter((col("seconds") > 0) & col("report_time").isNotNull())
        .select(
            "report_id",
            (col("report_time").cast("date") >= test_from).alias("is_test"),
            col("seconds").alias("actual_seconds"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    scored = _with_prediction(
        examples,
        list(features),
        _clip_log_value(log("actual_seconds")),
        "gaussian",
        ridge=10,
    )
    expected = exp(F.round(_clip_log_value(col("prediction")), ROUNDING_DIGITS))
    return scored.select(
        "report_id", "is_test", "actual_seconds", expected.alias("expected_seconds")
    )
