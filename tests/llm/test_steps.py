import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from staytrace.llm.arrays import (
    label_connected_components,
    flatten,
    iter_row_slices,
    split_words,
)
from staytrace.llm.steps import add_columns, map_groups, store
from staytrace.llm.union_find import find_roots
from tests.llm.support import (
    to_multiset,
    find_connected_components,
    documents,
    create_dataframe,
    words_of,
)


@given(st.lists(st.none() | st.text("ab é\n\x00", max_size=40), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(*flatten(pa.array(["skipped", *texts], pa.string())[1:]))
    expected = [word for text in texts for word in words_of(text)]
    assert np.diff(words.offsets).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_slices_cover_every_row_once():
    texts = pa.array(["a" * 50, None, "", "b" * 500, "c", "d" * 70])
    assert [
        text
        for row_slice in iter_row_slices(texts, 60)
        for text in texts[row_slice].to_pylist()
    ] == texts.to_pylist()
    assert list(iter_row_slices(texts[:0])) == []


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=14))
def test_local_connected_components_match_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert label_connected_components(
        12, left, right
    ).tolist() == find_connected_components(
        12, lambda a, b: (a, b) in edges or (b, a) in edges
    )


@pytest.mark.parametrize("shape", ["chain", "random", "none"])
def test_union_find_maps_each_node_to_min_id_in_component(spark, shape):
    rng = random.Random(1)
    edges = {
        "chain": {(node, node + 1) for node in range(70)},
        "random": {(rng.randrange(200), rng.randrange(200)) for _ in range(130)},
        "none": set(),
    }[shape]
    expected = find_connected_components(
        200, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    actual = find_roots(create_dataframe(spark, edges, "a long, b long")).rows
    assert to_multiset(actual) == to_multiset(
        (node, root) for node, root in enumerate(expected) if node != root
    )


def test_filter_does_not_duplicate_udf_evaluation(spark):
    lengths_df = add_columns(
        documents(spark, ["a", "bc"]),
        lambda texts: [[len(x) for x in texts.to_pylist()]],
        "n int",
        "text",
    )
    filtered_df = lengths_df.filter("n > 1")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert [row.text for row in filtered_df.collect()] == ["bc"]


def test_groups_are_not_split_across_arrow_batches(spark, settings):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.shuffle.partitions": "1",
        }
    )
    df = create_dataframe(
        spark, [(key,) for key in range(20) for _ in range(key)], "key long"
    )
    sizes = map_groups(
        df,
        "key",
        lambda _, offsets: pa.record_batch({"size": np.diff(offsets)}),
        "size long",
    )
    assert sorted(size for (size,) in sizes.collect()) == list(range(1, 20))


def test_tables_are_stored_in_checkpoint_dir_until_discarded(spark):
    table = store(spark.range(5))
    assert table.count == table.rows.count() == 5
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert table.folder.path.startswith(checkpoint_dir)
    table.discard()
    assert not table.folder.exists()


def test_small_step_writes_at_most_one_file_per_core(spark, settings):
    cores = spark.sparkContext.defaultParallelism
    settings(
        {
            "spark.sql.shuffle.partitions": str(12 * cores),
            "spark.sql.adaptive.enabled": "false",
        }
    )
    table = store(spark.range(5000).groupBy(col("id") % 2000).count().toDF("key", "n"))
    assert (
        table.count == table.rows.count() == 2000
        and len(table.rows.inputFiles()) <= cores
    )
