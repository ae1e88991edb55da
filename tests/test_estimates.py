"""Validate sketches, sampling, similarity search, PageRank and log templates against exact results."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, replace

from staytrace.analytics import queries, summaries
from staytrace.plans import exports
from staytrace.quality.queries import log_template_discovery
from staytrace.sources.archive import frontend_logs
from staytrace.sources.text import scan_logs, write_log_files
from tests import builders
from tests.compare import query_definition, assert_dataframes_equal, sorted_rows


@pytest.fixture(params=["typical", "messy"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_city_reach_is_exact_at_low_cardinality(spark, data_dir):
    assert sorted_rows(queries.approx_city_reach(spark, data_dir)) == query_definition(
        data_dir,
        "messages",
        """SELECT known_city, period, count(*), count(DISTINCT dcx_id)
           FROM (SELECT *, unnest(['all', strftime(date_trunc('week', log_day), '%Y-%m-%d')]) AS period FROM messages)
           WHERE is_request AND keyed AND timed AND known_city IS NOT NULL GROUP BY 1, 2""",
    )


def conversations(spark, start, end, line):
    """Return one copy of ``line`` per conversation ID from ``start`` to ``end`` (exclusive)."""
    return spark.range(start, end).select(
        replace(lit(line), lit("D1"), col("id").cast("string")).alias("line")
    )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    day1_logs = conversations(spark, 0, 40_000, builders.request("HLPAR001"))
    day2_logs = conversations(
        spark,
        20_000,
        60_000,
        builders.request("HLPAR001", at=builders.NOON.replace(day=2)),
    )
    daily_sketches = summaries.daily_city_reach(day1_logs.union(day2_logs))
    assert daily_sketches.agg(F.max(length("sketch"))).first()[0] < 66_000
    reach = sorted_rows(summaries.city_reach(daily_sketches))
    assert [row[2:] for row in reach] == [(80_000, pytest.approx(60_000, rel=0.04))] * 2
    reach_with_duplicates = summaries.city_reach(
        summaries.daily_city_reach(
            day1_logs.union(day2_logs).union(day1_logs).repartition(3)
        )
    )
    assert [row[3] for row in sorted_rows(reach_with_duplicates)] == [
        row[3] for row in reach
    ]

    hl_logs = conversations(spark, 0, 40_000, builders.response("HLPAR001"))
    mc_logs = conversations(spark, 30_000, 60_000, builders.response("MCPAR002"))
    assert sorted_rows(summaries.chain_overlap(hl_logs.union(mc_logs))) == [
        ("HL", "MC", pytest.approx(10_000, abs=1_500), pytest.approx(60_000, rel=0.04))
    ]


def test_size_quantiles_are_within_rank_error(spark, data_dir):
    sql = "SELECT service_name, message_length FROM service_metadata WHERE message_length > 0"
    sizes = group_pairs(query_definition(data_dir, "service_metadata", sql))
    rows = sorted_rows(queries.approx_message_size_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (name, p) for name in sizes for p in (50, 90, 95, 99)
    )
    for service, percentile, line_count, estimate in rows:
        assert line_count == len(sizes[service]) and estimate in sizes[service]
        assert (
            sum(size < estimate for size in sizes[service])
            <= (percentile / 100 + 0.001) * line_count + 1
        )
        assert (
            sum(size <= estimate for size in sizes[service])
            >= (percentile / 100 - 0.001) * line_count - 1
        )


def test_chain_overlap_is_exact_at_low_cardinality(spark, data_dir):
    sql = "SELECT chain_code, dcx_id FROM offers WHERE NOT answers_single AND keyed AND length(chain_code) = 2"
    ids_by_chain = {
        chain: set(dcx_ids)
        for chain, dcx_ids in group_pairs(
            query_definition(data_dir, "offers", sql)
        ).items()
    }
    assert sorted(sorted_rows(queries.approx_chain_overlap(spark, data_dir))) == [
        (
            a,
            b,
            len(ids_by_chain[a] & ids_by_chain[b]),
            len(ids_by_chain[a] | ids_by_chain[b]),
        )
        for a, b in combinations(sorted(ids_by_chain), 2)
    ]


def test_similar_offices_have_exact_scores_and_high_recall(spark, data_dir):
    sql = """SELECT office_id, property_id FROM hotel_offers
             WHERE office_id NOT IN ('', 'noOfficeIdFound') AND property_id NOT IN ('', 'noPropertyIdFound')"""
    hotel_sets = {
        office: set(hotels)
        for office, hotels in group_pairs(
            query_definition(data_dir, "hotel_offers", sql)
        ).items()
    }
    pairs = combinations(
        sorted(office for office in hotel_sets if len(hotel_sets[office]) >= 10), 2
    )
    scored_pairs = [
        (
            a,
            b,
            len(hotel_sets[a] & hotel_sets[b]),
            len(hotel_sets[a] & hotel_sets[b]) / len(hotel_sets[a] | hotel_sets[b]),
        )
        for a, b in pairs
    ]
    expected = {pair for pair in scored_pairs if pair[3] >= 0.5}
    actual = sorted_rows(queries.similar_offices(spark, data_dir))
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0


@pytest.mark.parametrize("data_dir", ["typical", "messy", "crowded"], indirect=True)
def test_pagerank_converges_to_exact_solution(spark, data_dir):
    transitions = query_definition(
        data_dir,
        "messages",
        """SELECT DISTINCT dcx_id, lag(property_id) OVER (PARTITION BY dcx_id ORDER BY logged_at, line_id), property_id
           FROM messages WHERE is_single AND keyed AND timed AND known_property IS NOT NULL""",
    )
    hotels = sorted({target for _, _, target in transitions})
    num_hotels = len(hotels)
    weights = np.zeros((num_hotels, num_hotels))
    for _, source, target in transitions:
        if source not in (None, target):
            weights[hotels.index(source), hotels.index(target)] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_hotels
    )
    exact_ranks = np.linalg.solve(
        np.eye(num_hotels) - 0.85 * transition_matrix.T,
        np.full(num_hotels, 0.15 / num_hotels),
    )

    rows = sorted(sorted_rows(queries.property_pagerank(spark, data_dir)))
    assert [row[:2] for row in rows] == list(zip(hotels, (weights > 0).sum(axis=0)))
    assert np.abs([row[2] for row in rows] - exact_ranks).sum() <= 1e-9


def test_sample_keeps_whole_conversations(spark, data_dir):
    messages = query_definition(
        data_dir, "messages", "SELECT line_id, dcx_id, line FROM messages WHERE keyed"
    )
    rows = sorted_rows(queries.conversation_sample(spark, data_dir))
    sampled_ids = {row[1] for row in rows}
    num_conversations = len({row[1] for row in messages})
    assert rows == [row for row in messages if row[1] in sampled_ids]
    assert (
        abs(len(sampled_ids) - num_conversations / 10)
        <= 1.2 * math.sqrt(num_conversations) + 1
    )
    larger_sample = summaries.conversation_sample(
        frontend_logs(spark, data_dir), rate=0.5
    )
    assert sampled_ids < {row.dcx_id for row in larger_sample.collect()}


def test_sample_files_preserve_offers_of_sampled_conversations(
    spark, typical, tmp_path
):
    logs = frontend_logs(spark, typical)
    sample = summaries.conversation_sample(logs)
    expected = exports.room_offers(logs).join(sample, "dcx_id", "left_semi")
    assert_dataframes_equal(
        exports.room_offers(
            scan_logs(spark, write_log_files(sample, str(tmp_path / "logs")))
        ),
        expected,
    )


def test_templates_cover_every_dropped_line(spark, data_dir):
    dropped_lines = dict(
        query_definition(
            data_dir,
            "log_fields",
            "SELECT line_id, line FROM log_fields WHERE NOT is_message",
        )
    )
    rows = log_template_discovery(spark, data_dir).collect()
    assert sum(row.lines for row in rows) == len(dropped_lines)
    assert sum(row.share for row in rows) == pytest.approx(1)
    assert {row.example_line_id for row in rows} <= dropped_lines.keys()
    assert len(rows) < len(dropped_lines) / 2


def test_template_discovery_recovers_known_formats(spark, tmp_path):
    # The formats and their values are synthetic.
    formats = [
        lambda n: f"2024/03/01 10:00:{n:02d}.123 DEBUG [health] alive, {n} open channels",
        lambda n: f"2024/03/01 10:00:{n:02d}.123 WARN [PFX: POOL] queue at {n}%",
        lambda n: f"\tat gateway.{'ab' * n}.Channel.read(Channel:{n})",
        lambda n: f'<Service id="RULES"><name>RulesRQ</name><Text>{"café view " * n}</Text>'
        + f'<Rule No="{n}"/>' * n,
        lambda n: f'<Service id="RULES"><name>RulesRS</name><Text>{"late " * n}</Text>'
        + f'<Rule No="{n}"/>' * n,
        lambda n: f"2024/03/01 10:00:{n:02d}.123 WARN agent {'x' * n} left desk {'ABCDE'[n % 5]} without signing out",
        lambda n: " " * (n % 3),
    ]
    lines = [format_line(n) for n in range(1, 21) for format_line in formats] + [
        builders.request("HLPAR001")
    ]
    rows = log_template_discovery(
        spark, builders.write_archive(tmp_path, lines)
    ).collect()
    actual = sorted((row.example_line_id % len(formats), row.lines) for row in rows)
    assert actual == [(index, 20) for index in range(len(formats))]
    assert "{time} WARN agent {word} left desk {word} without signing out" in {
        row.template for row in rows
    }
