"""Scalability tests with individual lines and groups too large for a quadratic algorithm to finish."""

import pytest
from pyspark.sql import functions as F

from staytrace.models.queries import property_appeal_estimates
from staytrace.quality.queries import blob_schema_census, log_template_discovery
from staytrace.scale import similarity
from staytrace.scale.cooccurrence import top_cooccurring_items
from staytrace.scale.similarity import find_similar_sets
from tests import builders
from tests.compare import sorted_rows


def test_appeal_estimates_scale_to_large_hotel_list(spark, tmp_path):
    line = builders.response(*(f"HLPAR{n}" for n in range(50_000)))
    estimates = property_appeal_estimates(
        spark, builders.write_archive(tmp_path, [line])
    )
    fixed_point = (13**0.5 - 1) / 6
    assert sorted_rows(estimates.groupBy("appeal").count()) == [
        (pytest.approx(fixed_point), 50_000)
    ]


def test_cooccurrence_scales_to_large_basket(spark):
    members = spark.range(500_000).selectExpr(
        "'b' AS basket", "id AS item", "'a' AS area"
    )
    rank_counts = (
        top_cooccurring_items(members, 2).groupBy("place", "companion").count()
    )
    assert sorted_rows(rank_counts) == [
        (1, 0, 499_999),
        (1, 1, 1),
        (2, 1, 499_998),
        (2, 2, 2),
    ]


def test_similarity_join_scales_to_many_sets_sharing_frequent_items(spark):
    """Every pair of the 3,000 sets has a Jaccard similarity of 0.25, apart from the overlap injected for one pair."""
    shared_items = spark.range(3_000).selectExpr(
        "id AS owner", "explode(sequence(-40L, -1L)) AS item"
    )
    unique_items = spark.range(3_000).selectExpr(
        "id AS owner", "explode(sequence(id * 60, id * 60 + 59)) AS item"
    )
    overlap = spark.range(60, 100).selectExpr("0L AS owner", "id AS item")
    assert sorted_rows(
        find_similar_sets(shared_items.union(unique_items).union(overlap), 0.5)
    ) == [(0, 1, 80, 0.5)]


def test_frequent_items_generate_no_candidate_pairs(spark):
    """Each set shares 30 rare items with each neighbour, so the candidate count must be linear in the set count."""
    items_expr = (
        "explode(concat(sequence(-40L, -1L), sequence(id * 30, id * 30 + 59))) AS item"
    )
    members = spark.range(3_000).selectExpr("id AS owner", "100 AS size", items_expr)
    assert similarity._find_candidate_pairs(members, 0.5).count() <= 2 * 3_000


def test_schema_census_handles_wide_and_deeply_nested_blobs(spark, tmp_path):
    wide = "{" + ",".join(f'"key{n}":{n}' for n in range(100_000)) + ',"key0":true}'
    deep = '{"in":' * 200 + "1" + "}" * 200
    archive = builders.write_archive(
        tmp_path, blobs=[builders.escape_quotes(wide), builders.escape_quotes(deep)]
    )
    census = blob_schema_census(spark, archive)
    assert census.inputFiles() == [f"file://{tmp_path}/reservation_blobs.parquet"]
    assert sorted_rows(census.groupBy("json_type").count()) == [
        ("boolean", 1),
        ("number", 100_000),
        ("object", 199),
    ]


def test_template_discovery_handles_long_malformed_lines(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    lines = [
        "<SAP " * 200_000,
        "a" * 1_000_000,
        "a.b" * 300_000,
        "1 " * 300_000,
        ">" * 500_000,
        '="' * 300_000,
    ]
    templates = log_template_discovery(spark, builders.write_archive(tmp_path, lines))
    assert templates.agg(F.sum("lines")).first()[0] == len(lines)
