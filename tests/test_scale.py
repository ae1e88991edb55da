"""Test the skew-safe operators against brute-force implementations on random data with one hot key."""

import math
import random
from collections import defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col, count_if, desc

from staytrace.scale import cooccurrence, joins, similarity
from staytrace.scale.cooccurrence import top_cooccurring_items
from staytrace.scale.graph import connected_components, pagerank
from staytrace.scale.joins import bloom_filter_rows, prefilter_history
from staytrace.scale.ranks import exact_percentiles, with_rank
from staytrace.scale.timeline import (
    as_of,
    bucket_index,
    state_runs,
    with_previous,
    with_trailing_sum,
)
from tests.compare import sorted_rows


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(autouse=True)
def many_tasks(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def generate_key_time_pairs(rng, count=600):
    """Return sorted, distinct (key, second) pairs clustered around day boundaries, with some days left empty."""
    keys = ["hot"] * 10 + [f"k{n}" for n in range(20)]
    days = (-2, 0, 1, 2, 9)
    return sorted(
        {
            (rng.choice(keys), rng.choice(days) * 86_400 + rng.randrange(-70, 70))
            for _ in range(count)
        }
    )


def group_by_key(rows):
    return [
        (key, [row[1:] for row in group])
        for key, group in groupby(rows, key=lambda row: row[0])
    ]


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    result_df = bloom_filter_rows(
        spark.range(1_000_000), spark.range(900_000, 1_100_000), ["id"]
    )
    matches, false_positives = result_df.agg(
        count_if(col("id") >= 900_000), count_if(col("id") < 900_000)
    ).first()
    assert matches == 100_000 and false_positives < 100


def test_prefilter_history_prunes_rows_when_batch_exceeds_filter_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 500)
    monkeypatch.setattr(joins, "FILTER_KEYS", 2000)
    result_df = prefilter_history(spark.range(100_000), spark.range(12_000), ["id"])
    matches, false_positives = result_df.agg(
        count_if(col("id") < 12_000), count_if(col("id") >= 12_000)
    ).first()
    assert matches == 12_000 and false_positives < 1500


def test_with_previous(spark, rng):
    rows = generate_key_time_pairs(rng)
    df = spark.createDataFrame(rows, "key string, second bigint")
    result_df = with_previous(
        df,
        ["key"],
        ["second"],
        "second",
        [bucket_index("second", 1000), bucket_index("second", 10)],
    )
    assert set(sorted_rows(result_df)) == {
        (key, ts, prev[1] if prev[0] == key else None)
        for prev, (key, ts) in zip([(None, 0), *rows], rows)
    }


def test_as_of(spark, rng):
    events = generate_key_time_pairs(rng, 150)
    probes = generate_key_time_pairs(rng) * 2 + [(None, 0)]
    result_df = as_of(
        spark.createDataFrame(probes, "key string, second bigint"),
        spark.createDataFrame(events, "key string, second bigint").withColumn(
            "event", col("second")
        ),
        ["key"],
    )
    expected = [
        (key, ts, max((s for k, s in events if k == key and s <= ts), default=None))
        for key, ts in probes
    ]
    assert sorted(sorted_rows(result_df), key=repr) == sorted(expected, key=repr)


def test_with_trailing_sum(spark, rng):
    rows = [(*key_time, rng.randrange(5)) for key_time in generate_key_time_pairs(rng)]
    result_df = with_trailing_sum(
        spark.createDataFrame(rows, "key string, second bigint, n bigint"),
        ["key"],
        "n",
        60,
    )
    assert sorted(sorted_rows(result_df)) == [
        (key, ts, n, sum(m for k, s, m in rows if k == key and ts - 59 <= s <= ts))
        for key, ts, n in rows
    ]


def test_state_runs(spark, rng):
    rows = [
        (*key_time, rng.random() < 0.7) for key_time in generate_key_time_pairs(rng)
    ]
    expected = []
    for key, states in group_by_key(rows):
        runs = [list(run) for _, run in groupby(states, key=lambda state: state[1])]
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
            expected.append((key, run[0][1], run[0][0], next_run[0][0], len(run)))
    result_df = state_runs(
        spark.createDataFrame(rows, "key string, second bigint, open boolean"),
        ["key"],
        "open",
    )
    assert sorted(sorted_rows(result_df)) == sorted(expected)


def test_exact_percentiles(spark, rng):
    samplers = [
        lambda: rng.gauss(0, 1e6),
        lambda: 1 + rng.random() / 1e4,
        lambda: float(rng.randrange(3)),
        lambda: None,
    ]
    rows = [
        (key, rng.choice(samplers)(), rng.randrange(1, 4))
        for key, _ in generate_key_time_pairs(rng)
    ] + [("last", math.inf, 1)]
    percentiles = {"p1": 1, "p50": 50, "p70": 70, "p100": 100}
    expected = []
    for key, group in group_by_key(rows):
        sorted_values = sorted(
            value for value, weight in group if value is not None for _ in range(weight)
        )
        expected.append(
            (
                key,
                *(
                    sorted_values[-(-len(sorted_values) * p // 100) - 1]
                    for p in percentiles.values()
                ),
            )
        )
    df = spark.createDataFrame(rows, "key string, value double, weight int")
    assert (
        sorted(
            sorted_rows(exact_percentiles(df, ["key"], "value", percentiles, "weight"))
        )
        == expected
    )


def test_with_rank(spark, rng):
    rows = generate_key_time_pairs(rng)
    result_df = with_rank(
        spark.createDataFrame(rows, "key string, second bigint"),
        ["key"],
        [desc("second")],
    )
    assert set(sorted_rows(result_df)) == {
        (key, second, rank)
        for key, group in group_by_key(rows)
        for rank, (second,) in enumerate(reversed(group), 1)
    }


def test_connected_components_with_long_chain_star_and_random_edges(spark, rng):
    nodes = rng.sample(range(900), 900)
    edges = list(zip(nodes[:300], nodes[1:300])) + [
        (nodes[300], spoke) for spoke in nodes[300:600]
    ]
    edges += [(rng.choice(nodes[600:]), rng.choice(nodes[600:])) for _ in range(150)]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert sorted(sorted_rows(result_df)) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_pagerank_with_cycle_source_and_isolated_node(spark):
    nodes_df = spark.createDataFrame([(node,) for node in "abcd"], "node string")
    edges_df = spark.createDataFrame(
        [("a", "b", 3), ("b", "a", 1), ("c", "a", 2)], ["source", "target", "weight"]
    )
    score_a = (1 + 2 * 0.85) / (1 - 0.85**2)
    raw_scores = {"a": score_a, "b": 1 + 0.85 * score_a, "c": 1, "d": 1}
    expected = {
        node: score / sum(raw_scores.values()) for node, score in raw_scores.items()
    }
    assert dict(sorted_rows(pagerank(nodes_df, edges_df))) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    ("small_basket", "block_items", "tile_memberships"),
    [(1000, 1000, 10**6), (4, 9, 10**6), (0, 1000, 10**6), (2, 9, 70)],
)
def test_top_cooccurring_items(
    spark, rng, monkeypatch, small_basket, block_items, tile_memberships
):
    monkeypatch.setattr(cooccurrence, "TILE_MEMBERSHIPS", tile_memberships)
    items = [f"i{n:02d}" for n in range(60)]
    sizes = [1, 2, 2, 3, 4] * 25 + [5, 12, 30, 45]
    rows = [
        (f"b{n}", item, f"area{n % 2}")
        for n, size in enumerate(sizes)
        for item in rng.sample(items, size)
    ]
    rows += [("b128", f"rare{n}", "area0") for n in range(30)] + [
        ("b127", f"rare{n}", "area1") for n in range(12)
    ]
    rows += [
        ("b0", "rare3", "area0"),
        ("own", "rare29", "area0"),
        ("own", "outsider", "area0"),
    ]
    baskets_by_item = defaultdict(set)
    for basket, item, _ in rows:
        baskets_by_item[item].add(basket)
    expected = []
    for item, a in baskets_by_item.items():
        scored = [
            (-len(a & b), -len(a & b) / len(a | b), other)
            for other, b in baskets_by_item.items()
            if other != item
        ]
        top_items = [
            (other, -neg_count, -neg_jaccard)
            for neg_count, neg_jaccard, other in sorted(scored)[:5]
            if neg_count
        ]
        expected += [
            (item, rank, *neighbor) for rank, neighbor in enumerate(top_items, 1)
        ]
    members_df = spark.createDataFrame(rows, "basket string, item string, area string")
    assert sorted(
        sorted_rows(top_cooccurring_items(members_df, 5, small_basket, block_items))
    ) == sorted(expected)


def test_similar_sets_with_duplicates_and_oversized_buckets(spark, rng, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_MEMBERS", 4)
    sets = [set(rng.sample(range(22), rng.randrange(2, 18))) for _ in range(40)]
    sets = dict(enumerate(rng.sample(sets + [set(range(12))] * 20, 60)))
    members_df = spark.createDataFrame(
        [(owner, item) for owner in sets for item in sets[owner]], "owner int, item int"
    )
    pairs = combinations([owner for owner in sets if len(sets[owner]) >= 5], 2)
    scored = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in pairs
    ]
    result_df = similarity.find_similar_sets(members_df, 0.5, min_size=5)
    assert sorted(sorted_rows(result_df)) == [pair for pair in scored if pair[3] >= 0.5]


@pytest.mark.parametrize(
    ("threshold", "block_memberships"), [(0.5, 150), (0.2, 400), (0.8, 10**6)]
)
def test_similar_sets_of_mixed_sizes_match_once_across_blocks(
    spark, rng, monkeypatch, threshold, block_memberships
):
    monkeypatch.setattr(similarity, "BLOCK_MEMBERSHIPS", block_memberships)
    sets = [
        set(rng.sample(range(size + rng.randrange(12)), size))
        for size in rng.choices(range(1, 70), k=90)
    ]
    sets += [set(range(16)), set(range(32)), {*range(30), 1000, 1001}, {2000, 2001}]
    sets += [{*range(8), *range(start, start + 20)} for start in range(100, 300, 5)]
    rows = [(owner, f"i{item}") for owner, items in enumerate(sets) for item in items]
    scored = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    ]
    result_df = similarity.find_similar_sets(
        spark.createDataFrame(rows, "owner int, item string"), threshold
    )
    assert sorted(sorted_rows(result_df)) == [
        pair for pair in scored if pair[3] >= threshold
    ]


def test_low_overlap_sets_avoid_pairwise_shuffle(spark, rng, shuffled_rows):
    rows = [
        (owner, item) for owner in range(200) for item in rng.sample(range(400), 50)
    ]
    members_df = spark.createDataFrame(rows, "owner int, item int")
    pairs = []
    assert shuffled_rows(
        lambda: pairs.extend(similarity.find_similar_sets(members_df, 0.5).collect())
    ) < 4 * len(rows)
    assert pairs == []
