import random

import pytest
from pyspark.sql import functions as F

from staytrace.llm import near_dedup, queries
from staytrace.llm.near_dedup import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.compare import assert_dataframes_equal
from tests.llm.support import (
    to_multiset,
    run_reference_sql,
    find_connected_components,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    words_of,
)


def shingles(text):
    words = words_of((text or "").encode().lower().decode())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def assert_equals_brute_force(spark, texts, settings=SimilarityJoinSettings()):
    shingle_sets = list(map(shingles, texts))
    labels = find_connected_components(
        len(shingle_sets),
        lambda a, b: shingle_sets[a]
        and 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b]),
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert to_multiset(
        near_duplicate_components(documents(spark, texts), settings)
    ) == to_multiset(expected)
    return labels


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}-{i}" for i in range(count))


def test_corpus_matches_reference_sql(spark, typical, corpus):
    assert_dataframes_equal(
        queries.near_dedup(spark, typical),
        run_reference_sql("near_dedup", documents=corpus),
    )


def test_handles_threshold_casing_short_texts_and_transitive_matches(spark):
    chain_words = make_numbered_words("c", 400).split()
    texts = [
        make_numbered_words("a", 104),
        make_numbered_words("a", 79),
        make_numbered_words("b", 104),
        make_numbered_words("b", 78),
    ]
    texts += ["Two words", "two\n WORDS", "two", "É x", "é x", "", " ", None]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    assert assert_equals_brute_force(spark, texts) == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        *[12] * 29,
    ]


def test_finds_pairs_at_similarity_threshold(spark):
    texts = [
        make_numbered_words(pair_id, num_words)
        for pair_id in range(2000)
        for num_words in (44, 34)
    ]
    assert (
        near_duplicate_components(documents(spark, texts)).filter("not kept").count()
        >= 1999
    )


@pytest.mark.parametrize(
    "limits",
    [
        SimilarityJoinSettings(leaf_size=16, block_shingles=4000),
        SimilarityJoinSettings(block_shingles=1500),
    ],
    ids=["deep", "heavy"],
)
def test_splitting_oversized_buckets_preserves_matches_and_bounds_group_size(
    spark, monkeypatch, no_broadcasts, limits
):
    rng = random.Random(0)
    max_group_sizes = []
    original_map_groups = near_dedup.map_groups

    def record_max_group_size(df, key, *args):
        max_group_sizes.append(df.groupBy(key).count().agg(F.max("count")).first()[0])
        return original_map_groups(df, key, *args)

    monkeypatch.setattr(near_dedup, "map_groups", record_max_group_size)
    variants = [
        apply_random_edits(prose(0), rng.randint(1, 7), seed) for seed in range(150)
    ]
    variants += [
        apply_random_edits(rng.choice(variants), 2, seed) for seed in range(150, 220)
    ]
    templated = [f"{prose(1, 80)} {prose(seed, 25)}" for seed in range(10, 90)]
    assert_equals_brute_force(spark, [*variants, *templated, *[prose(2)] * 100], limits)
    assert max_group_sizes[0] <= limits.leaf_size and max_group_sizes[1] < 100


def test_shared_boilerplate_does_not_create_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_split_crowds", None)
    texts = [f"{prose(0, 30)} {prose(seed)}" for seed in range(1, 400)]
    texts += [apply_random_edits(text, 2, 0) for text in texts[:50]]
    assert (
        len(
            set(
                assert_equals_brute_force(
                    spark,
                    texts,
                    SimilarityJoinSettings(leaf_size=100, block_shingles=4000),
                )
            )
        )
        == 399
    )


def test_higher_recall_requires_more_trees():
    assert (
        SimilarityJoinSettings(recall=0.9).plan()[0]
        < SimilarityJoinSettings(recall=0.9999).plan()[0]
    )
    with pytest.raises(ValueError, match="out of reach"):
        SimilarityJoinSettings(similarity_percent=40).plan()


def test_handles_edge_case_rows(odd):
    expected = [
        (doc_id, len(shingles(text)), doc_id, True)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected[-3] = (None, len(shingles(prose(2))), 2, False)
    assert to_multiset(near_duplicate_components(odd)) == to_multiset(expected)


def test_filter_keeps_one_row_per_duplicate_group(odd):
    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    assert to_multiset(
        row[:2] for row in (to_multiset(odd) - to_multiset(deduped_df)).elements()
    ) == to_multiset([(0, prose(0)), (None, prose(2))])


def test_handles_empty_input(nothing):
    assert drop_near_duplicates(nothing).collect() == []


def test_templated_documents_do_not_require_tiling(spark, monkeypatch):
    tile_row_counts = []
    original_split = near_dedup._split_crowds

    def record_tile_row_count(members_df, settings):
        edges_df, tiles_df = original_split(members_df, settings)
        tile_row_counts.append(tiles_df.count())
        return edges_df, tiles_df

    monkeypatch.setattr(near_dedup, "_split_crowds", record_tile_row_count)
    # Documents with a unique 45-word suffix are 69% similar. Those with a 22-word suffix match only each other.
    suffix_lengths = [22] * 10 + [45] * 600
    texts = [
        " ".join([prose(0, 200), *(f"{doc_id}-{i}" for i in range(length))])
        for doc_id, length in enumerate(suffix_lengths)
    ]
    rows = (
        near_duplicate_components(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in rows] == [0] * 10 + list(range(10, 610))
    assert tile_row_counts == [0]


def test_branching_is_computed_once_per_tree_level(spark, written_plans):
    texts = [f"{prose(0, 30)} {prose(seed)}" for seed in range(1, 400)]
    assert (
        near_duplicate_components(
            documents(spark, texts), SimilarityJoinSettings(leaf_size=100)
        )
        .filter("kept")
        .count()
        == 399
    )
    num_branch_plans = sum("[branch#" in plan for plan in written_plans)
    num_levels = sum("functions=[count(1), min(set#" in plan for plan in written_plans)
    assert num_branch_plans == num_levels > 1
