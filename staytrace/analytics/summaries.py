"""Compact summaries of large logs: mergeable sketches and conversation-level sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from staytrace.functions.fields import known
from staytrace.functions.times import week_start
from staytrace.operators.extract import select_fields, with_fields
from staytrace.operators.messages import request_lines, select_messages
from staytrace.operators.offers import listed_hotels
from staytrace.runtime import materialize

# A theta sketch retains at most 2**HLL_LG_CONFIG_K hashes (64 KiB). It is exact up to that many distinct
# values and has a standard error of about 1.1% above that.
HLL_LG_CONFIG_K = 13
SIZE_PERCENTILES = (50, 90, 95, 99)


def daily_city_reach(logs: DataFrame) -> DataFrame:
    """Aggregate ``requests`` and a conversation ``sketch`` per city and day, for incremental storage."""
    return (
        select_fields(request_lines(logs), "city_code", "day", "dcx_id")
        .filter(known("dcx_id", "city_code"))
        .dropna(subset="day")
        .groupBy("city_code", "day")
        .agg(
            count("*").alias("requests"),
            theta_sketch_agg("dcx_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def city_reach(daily: DataFrame) -> DataFrame:
    """Roll up daily summaries into requests and estimated conversations per city, by week and overall (``all``)."""
    periods = array(week_start(col("day")).cast("string"), lit("all"))
    conversations = theta_sketch_estimate(theta_union_agg("sketch", HLL_LG_CONFIG_K))
    return (
        daily.withColumn("period", explode(periods))
        .groupBy("city_code", "period")
        .agg(F.sum("requests").alias("requests"), conversations.alias("conversations"))
    )


def message_size_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate percentiles of the declared message size per service, with relative rank error ``1 / accuracy``."""
    quantiles = [percentile / 100 for percentile in SIZE_PERCENTILES]
    return (
        select_fields(lines, "service_name", "message_length")
        .filter(col("message_length") > 0)
        .groupBy("service_name")
        .agg(
            count("*").alias("lines"),
            percentile_approx("message_length", quantiles, accuracy).alias("sizes"),
        )
        .select("*", explode(map_from_arrays(lit(list(SIZE_PERCENTILES)), "sizes")))
        .select(
            "service_name",
            col("key").alias("percentile"),
            "lines",
            col("value").alias("size_estimate"),
        )
    )


def chain_overlap(logs: DataFrame) -> DataFrame:
    """For each pair of chains, estimate how many conversations were shown hotels from both, and from either.

    Conversations are aggregated into one sketch per chain, and only the sketches are compared. Chain codes
    are two uppercase letters, so there are at most 676 sketches (43 MiB in total) regardless of log size.
    """
    sketches = materialize(
        listed_hotels(logs)
        .filter(known("dcx_id", "chain_code"))
        .groupBy("chain_code")
        .agg(theta_sketch_agg("dcx_id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    chains = sketches.agg(collect_list("chain_code")).scalar()
    pairs = (
        sketches.select(
            col("chain_code").alias("chain_a"),
            col("sketch").alias("a"),
            chains.alias("chains"),
        )
        .repartition(logs.sparkSession.sparkContext.defaultParallelism, "chain_a")
        .withColumn("chain_b", explode("chains"))
        .filter(col("chain_a") < col("chain_b"))
        .join(broadcast(sketches.toDF("chain_b", "b")), "chain_b")
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", HLL_LG_CONFIG_K))
    overlap_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "chain_a",
        "chain_b",
        overlap_size.alias("both_estimate"),
        union_size.alias("either_estimate"),
    )


def conversation_sample(logs: DataFrame, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample about ``rate`` of the conversations, keeping all their messages so that each stays complete.

    Sampling depends only on ``dcx_id`` and the seed, and a higher rate returns a superset of a lower one.
    """
    hash_fraction = shiftrightunsigned(xxhash64(lit(seed), "dcx_id"), 11) / 2**53
    return with_fields(select_messages(logs), "dcx_id").filter(
        known("dcx_id") & (hash_fraction < rate)
    )
