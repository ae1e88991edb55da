import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import length

from staytrace.llm import queries
from staytrace.llm.sharding import propagate_shards, shard_by_group
from tests.llm.support import to_multiset, create_dataframe, make_edge_case_rows

ROW_SCHEMA = "doc_id long, size long, digest string"


def get_shard_sizes(rows):
    """Return the total size of each shard, asserting that its slots are consecutive from 0."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size or 0
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return list(shard_sizes.values())


def test_balances_shards_and_colocates_duplicates_without_python_udfs(
    spark, typical, corpus, written_plans
):
    rows = queries.balanced_shards(spark, typical).join(corpus, "doc_id").collect()
    shard_sizes = get_shard_sizes(rows)
    assert (
        len(rows) == corpus.count()
        and len(shard_sizes) == 24
        and max(shard_sizes) < 1.02 * min(shard_sizes)
    )
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert all(
        (r.size, r.text_crc32)
        == (len(r.text.encode()) + 8, zlib.crc32(r.text.encode()))
        for r in rows
    )
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_skewed_group_fills_a_shard_without_exceeding_capacity(spark, no_broadcasts):
    docs = create_dataframe(
        spark,
        [(n, 10, "hot" if n % 3 == 0 else str(n)) for n in range(6000)],
        ROW_SCHEMA,
    )
    rows = shard_by_group(docs, "digest", 8).collect()
    assert (
        max(get_shard_sizes(rows)) <= 1.01 * 7500
        and min(get_shard_sizes(rows)) >= 0.99 * 7500
    )
    assert max(Counter(row.shard for row in rows if row.digest == "hot").values()) > 700


def test_propagation_finds_communities_without_isolated_nodes_for_balancing(spark):
    rng = random.Random(0)
    edges = [
        (a, b)
        for a in range(600)
        for b in range(a + 1, a // 6 * 6 + 6)
        if rng.random() < 0.8 or b == a + 1
    ]
    nodes_df = create_dataframe(
        spark, [(n, 1) for n in range(600)], "node long, size long"
    )
    edges_df = create_dataframe(spark, edges, "a long, b long")

    def count_cut_edges(passes):
        shard_by_node = dict(
            propagate_shards(
                nodes_df, edges_df, 3, tolerance=0.03, max_passes=passes
            ).collect()
        )
        assert all(
            194 <= size <= 206 for size in Counter(shard_by_node.values()).values()
        )
        return sum(shard_by_node[a] != shard_by_node[b] for a, b in edges)

    assert count_cut_edges(5) < 0.2 * count_cut_edges(0)


def test_result_does_not_depend_on_partitioning(spark):
    docs = create_dataframe(
        spark, [(n, n % 17, str(n % 150)) for n in range(200)], ROW_SCHEMA
    )
    assert to_multiset(shard_by_group(docs, "digest", 3)) == to_multiset(
        shard_by_group(docs.repartition(5), "digest", 3)
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd):
    rows = shard_by_group(odd.withColumn("size", length("text")), "text", 3).collect()
    get_shard_sizes(rows)
    assert to_multiset(row[:4] for row in rows) == to_multiset(make_edge_case_rows())
    assert (
        shard_by_group(create_dataframe(spark, [], ROW_SCHEMA), "digest", 3).collect()
        == []
    )
