from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from staytrace.llm import exact_dedup, queries
from staytrace.llm.exact_dedup import (
    DEDUP_RESULT_COLUMNS,
    ContentHashTable,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.compare import assert_dataframes_equal
from tests.llm.support import to_multiset, run_reference_sql, documents, prose


def assert_dedup_matches_reference_sql(docs_df, **options):
    marked_df = mark_exact_duplicates(docs_df, **options).select(
        "doc_id", *DEDUP_RESULT_COLUMNS
    )
    assert_dataframes_equal(
        marked_df,
        run_reference_sql("exact_dedup", documents=docs_df.select("doc_id", "text")),
    )


def test_corpus_matches_reference_sql(spark, typical, corpus):
    assert_dataframes_equal(
        queries.exact_dedup(spark, typical),
        run_reference_sql("exact_dedup", documents=corpus),
    )


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    marked_df = mark_exact_duplicates(
        documents(spark, ["ab", "a b", "a\tb", "A b", "a b", None, " "])
    )
    assert sorted(
        (row.doc_id, row.keep_id, row.group_size) for row in marked_df.collect()
    ) == [
        *((doc_id, 1, 3) for doc_id in (0, 1, 2)),
        (3, 3, 1),
        (4, 4, 1),
        (5, 6, 2),
        (6, 6, 2),
    ]


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    assert_dedup_matches_reference_sql(odd)
    assert_dedup_matches_reference_sql(nothing)


def test_filter_returns_rows_unchanged(odd):
    deduped_df = drop_exact_duplicates(odd)
    assert deduped_df.columns == odd.columns
    assert (
        to_multiset(deduped_df) <= to_multiset(odd)
        and deduped_df.count() == odd.count() - 5
    )


def test_content_hash_table_resolves_collisions():
    table = ContentHashTable(5)
    assert [
        table.first_with(7, text, n)
        for n, text in enumerate([b"a", b"b", b"a", b"", b"b"])
    ] == [0, 1, 0, 3, 1]


def test_dedup_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_content_code", lambda digest: lit(7).cast("long")
    )
    assert_dedup_matches_reference_sql(
        documents(spark, [prose(seed % 20, 5) for seed in range(24)]), bucket_bytes=4000
    )


def test_skewed_duplicate_group_is_split_and_merged(spark, no_broadcasts):
    texts = [
        " " * (seed % 7) + "hot text" if seed % 3 == 0 else prose(seed % 400, 5)
        for seed in range(900)
    ]
    assert_dedup_matches_reference_sql(documents(spark, texts), bucket_bytes=6000)


def test_buckets_are_split_until_within_capacity(spark):
    records_df = spark.range(2000).select(
        xxhash64("id").alias("key"), lit(100).alias("bytes")
    )
    # Understate the total size so that the first partitioning level produces oversized buckets.
    sizes_df = (
        exact_dedup._partition(records_df, total=1, capacity=150)
        .groupBy("bucket")
        .agg(F.sum("bytes"))
    )
    assert to_multiset(sizes_df.drop("bucket")) == {(100,): 2000}
