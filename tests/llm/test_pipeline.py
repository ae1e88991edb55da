import random

import corpus_pipeline
from staytrace.llm.steps import store
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    to_multiset,
    apply_random_edits,
    create_dataframe,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def test_each_stage_removes_expected_documents(spark):
    rng = random.Random(0)
    # Synthetic cases: no letters, random characters, an exact duplicate ignoring whitespace, a near-duplicate, and concatenated words.
    bad_texts = [
        "123 456 " * 20,
        " ".join("".join(rng.choices("qzxjkvw#%", k=7)) for _ in range(90)),
    ]
    bad_texts += [prose(5).replace(" ", "", 1), apply_random_edits(prose(6), 1, 0)]
    bad_texts += [" ".join(prose(seed, 4).replace(" ", "") for seed in range(100, 160))]
    rows = [
        *make_edge_case_rows(),
        *((100 + i, text, "north", None) for i, text in enumerate(bad_texts)),
    ]
    docs_df, removed_by_stage = (
        with_conflicting_columns(create_dataframe(spark, rows, DOCUMENT_SCHEMA)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = store(stage(spark, docs_df, "")).rows
        assert filtered_df.columns == docs_df.columns and to_multiset(
            filtered_df
        ) <= to_multiset(docs_df)
        removed_by_stage[name], docs_df = (
            to_multiset(
                row[:1]
                for row in (to_multiset(docs_df) - to_multiset(filtered_df)).elements()
            ),
            filtered_df,
        )
    assert removed_by_stage == {
        "language_id": to_multiset(zip([10, 11, 12, None, -(2**63), 100, 101])),
        "quality_rules": to_multiset(zip([13, 15, 16, 104])),
        "exact_dedup": to_multiset(zip([0, None, 102])),
        "near_dedup": to_multiset(zip([103])),
    }
    chunks_df = corpus_pipeline.packing(spark, docs_df, "")
    assert to_multiset(chunks_df.filter("start = 0").select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )


def test_packs_most_of_corpus_without_duplicates(spark, typical, corpus):
    packed_df = corpus.join(corpus_pipeline.run(spark, typical), "doc_id", "left_semi")
    assert (
        0.7 * corpus.count()
        < packed_df.count()
        == packed_df.select("text").distinct().count()
    )


def test_handles_empty_input(spark, nothing, tmp_path):
    nothing.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
