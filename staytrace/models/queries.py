"""Entry points that run each model on the archive tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staytrace.models import (
    appeal,
    forecast,
    linear,
    recommendations,
    room_codes,
    segments,
)
from staytrace.sources.archive import frontend_logs, report_logs

# Default train/test cutoff: the first day held out from training.
TEST_FROM = date(2024, 3, 4)


def booking_propensity(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict each conversation's booking probability from its first request."""
    return linear.booking_propensity(frontend_logs(spark, data_dir), test_from)


def response_time_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict the response time of each reported search."""
    return linear.response_time_model(report_logs(spark, data_dir), test_from)


def room_code_prediction(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict a standard room code for each offered room, including those with no code in the response."""
    return room_codes.room_code_prediction(frontend_logs(spark, data_dir), test_from)


def property_recommendations(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Recommend ten hotels to each office that it has not yet requested."""
    return recommendations.property_recommendations(
        frontend_logs(spark, data_dir), test_from
    )


def city_demand_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Forecast one week of daily search volumes for each city."""
    return forecast.city_demand_forecast(frontend_logs(spark, data_dir), test_from)


def office_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster offices into four segments by the lead time, length of stay and guest count of their searches."""
    return segments.office_segments(frontend_logs(spark, data_dir))


def property_appeal_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hotel's appeal, corrected for position bias."""
    return appeal.property_appeal_estimates(frontend_logs(spark, data_dir))
