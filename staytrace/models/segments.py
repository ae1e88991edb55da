"""Cluster offices by their search patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from staytrace.functions.fields import known
from staytrace.operators.extract import select_fields
from staytrace.operators.messages import distinct_lines, request_lines
from staytrace.runtime import cached, materialize
from staytrace.scale.ranks import exact_percentiles

MEDIANS = {
    "median_lead": "lead_days",
    "median_nights": "nights",
    "median_guests": "guests",
}
# Initial centroids are sampled per partition, so partitioning and row order are fixed for reproducibility.
POINT_PARTITIONS = 8


def build_office_features(logs: DataFrame) -> DataFrame:
    """Return each office's count of distinct valid requests and their exact median lead days, nights and guests."""
    requests = select_fields(
        request_lines(logs), "fingerprint", "office_id", *MEDIANS.values()
    )
    counts = materialize(
        distinct_lines(requests.filter(known("office_id")).dropna())
        .unpivot("office_id", list(MEDIANS.values()), "measure", "value")
        .groupBy("office_id", "measure", "value")
        .count()
    )
    medians = exact_percentiles(
        counts, ["office_id", "measure"], "value", {"median": 50}, weight="count"
    )
    columns = [
        F.max(when(F.col("measure") == field, F.col("median"))).alias(name)
        for name, field in MEDIANS.items()
    ]
    totals = (
        counts.filter(F.col("measure") == "nights")
        .groupBy("office_id")
        .agg(F.sum("count").alias("requests"))
    )
    return totals.join(medians.groupBy("office_id").agg(*columns), "office_id")


def office_segments(logs: DataFrame, k: int = 4, num_runs: int = 5) -> DataFrame:
    """Return each office's features and its ``segment`` from the lowest-cost of ``num_runs`` k-means runs.

    Offices with identical features are clustered as one weighted point. The ``k`` segments are numbered by lead time.
    """
    offices = materialize(build_office_features(logs))
    if offices.isEmpty():
        return offices.withColumn("segment", lit(0))
    features = array_to_vector(_scaled_features(offices))
    weighted = (
        offices.groupBy(*MEDIANS)
        .count()
        .repartition(POINT_PARTITIONS, *MEDIANS)
        .sortWithinPartitions(*MEDIANS)
    )
    with cached(weighted.withColumn("features", features)) as points:
        models = [
            KMeans(k=k, weightCol="count", solver="row", seed=seed).fit(points)
            for seed in range(num_runs)
        ]
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    centroids = [tuple(centroid.round(6)) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    clustered = best_model.transform(offices.withColumn("features", features))
    return clustered.select(
        *offices.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def _scaled_features(offices: DataFrame) -> Column:
    """Log-transform the medians and standardize each to zero mean and unit variance across all offices."""
    cols = [log1p(greatest(name, lit(0))) for name in MEDIANS]
    aggregates = [
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col)) for col in cols
    ]
    stats = offices.agg(*aggregates).first()
    scaled = [
        (col - mean) / std if has_variance else lit(0.0)
        for col, (mean, std, has_variance) in zip(cols, stats)
    ]
    return array(*(F.round(col, 9) for col in scaled))
