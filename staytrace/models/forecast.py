"""Forecast each city's daily search volume for one week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    inline,
    lit,
    median,
    pmod,
    struct,
)

from staytrace.functions.aggregates import sum_if
from staytrace.functions.fields import known
from staytrace.operators.extract import select_fields
from staytrace.operators.messages import request_lines
from staytrace.runtime import materialize

DAYS_PER_WEEK = 7


def city_demand_forecast(
    logs: DataFrame, test_from: date, history_weeks: int = 3
) -> DataFrame:
    """Return daily ``forecast``, ``actual`` and ``last_week`` searches per city for the week starting ``test_from``.

    Daily counts for a single city are mostly noise, so the forecast pools across cities: it is the city's share
    of all searches in the last ``history_weeks``, multiplied by the median total volume for that weekday.
    """
    offset = col("offset")
    daily = materialize(
        select_fields(request_lines(logs), "city_code", "day")
        .filter(known("city_code"))
        .dropna(subset="day")
        .groupBy("city_code", datediff("day", lit(test_from)).alias("offset"))
        .count()
    )
    is_recent = offset.between(-DAYS_PER_WEEK * history_weeks, -1)
    volumes = (
        daily.filter(is_recent).groupBy(offset).agg(F.sum("count").alias("volume"))
    )
    # At most seven rows (one per weekday), so it is safe to broadcast.
    medians = volumes.groupBy(pmod(offset, DAYS_PER_WEEK).alias("offset")).agg(
        median("volume").alias("usual")
    )

    days = [
        struct(
            lit(day).alias("offset"),
            sum_if(offset == day, "count").alias("actual"),
            sum_if(offset == day - DAYS_PER_WEEK, "count").alias("last_week"),
        )
        for day in range(DAYS_PER_WEEK)
    ]
    share = col("recent") / volumes.agg(F.sum("volume")).scalar()
    return (
        daily.groupBy("city_code")
        .agg(
            F.min(offset).alias("earliest"),
            sum_if(is_recent, "count").alias("recent"),
            array(*days).alias("days"),
        )
        .filter(col("earliest") < 0)
        .select("city_code", share.alias("share"), inline("days"))
        .join(broadcast(medians), "offset", "left")
        .select(
            "city_code",
            date_add(lit(test_from), offset).alias("forecast_day"),
            "actual",
            "last_week",
            coalesce(col("share") * col("usual"), lit(0.0)).alias("forecast"),
        )
    )
