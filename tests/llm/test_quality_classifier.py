import random

import pytest
from pyspark.sql.functions import avg, col, lit

from staytrace.llm import quality_classifier, queries
from staytrace.llm.quality_classifier import (
    PRIOR_STRENGTHS,
    classify_quality,
    url_host,
    url_section,
)
from tests.llm.support import to_multiset, create_dataframe, make_edge_case_rows, prose

LABEL_SCHEMA = "doc_id long, quality int"


def classify_by_source(docs_df, labels_df, **options):
    return classify_quality(docs_df, labels_df, col("source"), col("lang"), **options)


def test_held_out_accuracy(spark, large):
    docs_df, labels_df = (
        spark.read.parquet(f"{large}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored_df = classify_by_source(
        docs_df, labels_df.filter("doc_id % 3 > 0"), max_training_rows=1500
    )
    held_out_df = scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.1


def test_every_document_is_scored(spark, typical, corpus):
    assert to_multiset(
        queries.site_quality(spark, typical)
        .filter("score between 0 and 1")
        .select("doc_id")
    ) == to_multiset(corpus.select("doc_id"))


def test_site_priors_determine_scores_for_identical_texts(spark):
    sections = {f"https://good{n}.example/a": (40, 1) for n in range(4)}
    sections |= {f"https://bad{n}.example/a": (40, 0) for n in range(4)}
    sections |= {
        "https://WWW.mixed.example/news": (40, 1),
        "https://mixed.example/ads": (40, 0),
    }
    sections |= {
        "https://sparse.example/a": (1, 0),
        "https://good0.example/new": (0, 1),
        "no url": (0, 1),
    }
    pages = [
        (section, label)
        for section, (count, quality) in sections.items()
        for label in [*[quality] * count, None]
    ]
    same_text_rows = [
        (n, f"{section}/{n}", prose(0)) for n, (section, _) in enumerate(pages)
    ]
    docs_df = create_dataframe(
        spark, same_text_rows, "doc_id long, url string, text string"
    )
    labels_df = create_dataframe(
        spark, [(n, label) for n, (_, label) in enumerate(pages)], LABEL_SCHEMA
    )
    rows = classify_quality(
        docs_df, labels_df, url_host("url"), url_section("url")
    ).collect()
    scores = {
        pages[row.doc_id][0]: row.score for row in rows if pages[row.doc_id][1] is None
    }
    assert (
        scores["https://WWW.mixed.example/news"]
        > 0.9
        > 0.1
        > scores["https://mixed.example/ads"]
    )
    assert scores["https://good0.example/new"] > 0.9
    assert (
        scores["https://bad0.example/a"] + 0.1
        < scores["https://sparse.example/a"]
        < scores["no url"]
    )
    assert scores["no url"] == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize("strength", [5, 50, None])
def test_prior_strength_is_recovered(spark, strength):
    rng = random.Random(0)
    rates = [
        rng.betavariate(0.7 * strength, 0.3 * strength) if strength else 0.7
        for _ in range(3000)
    ]
    positive_counts = [sum(rng.random() < rate for _ in range(40)) for rate in rates]
    sites_df = create_dataframe(
        spark,
        [(40, count, count) for count in positive_counts],
        "n long, good double, squares double",
    )
    estimate = quality_classifier._estimate_prior_strength(sites_df, lit(0.7))
    assert (
        estimate == pytest.approx(strength, rel=0.2)
        if strength
        else 500 < estimate <= PRIOR_STRENGTHS[1]
    )


def test_handles_edge_case_rows(spark, odd, no_broadcasts):
    labels_df = create_dataframe(
        spark,
        [
            (0, 1),
            (0, 1),
            (2, 1),
            (2, 0),
            (3, None),
            (None, 1),
            (10, 0),
            (15, 0),
            (99, 1),
        ],
        LABEL_SCHEMA,
    )
    rows = classify_by_source(odd, labels_df).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in rows)
    assert all(
        row.score == pytest.approx(row.text_score) for row in rows if row.host is None
    )


def test_handles_empty_labels_and_empty_input(spark, odd, nothing):
    labels_df = create_dataframe(spark, [], LABEL_SCHEMA)
    assert set(
        to_multiset(classify_by_source(odd, labels_df).select("score", "kept"))
    ) == {(0.5, True)}
    assert classify_by_source(nothing, labels_df).collect() == []
