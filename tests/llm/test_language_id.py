from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, crc32, lit, when

from staytrace.llm import language_id, queries
from staytrace.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    to_multiset,
    documents,
    create_dataframe,
    make_edge_case_rows,
    prose,
)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_dataframe(
            spark,
            [
                (seed, prose(seed, 60, lang), lang, None)
                for lang in SYLLABLES
                for seed in range(20)
            ],
            DOCUMENT_SCHEMA,
        )
    )


def test_held_out_accuracy(spark, typical, corpus):
    held_out_df = (
        queries.language_id(spark, typical).filter("held_out").join(corpus, "doc_id")
    )
    num_rows, accuracy = held_out_df.agg(
        F.count("*"), avg((col("lang") == col("lang_pred")).cast("int"))
    ).first()
    assert num_rows > 300 and accuracy > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs_df = documents(spark, map(prose, range(30)))
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    relabelled_df = docs_df.withColumn(
        "lang", when(is_held_out, "secret").otherwise("north")
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in queries.language_id(spark, str(tmp_path)).collect()
    } == {"north"}


@pytest.mark.parametrize("window", [1, 5, 1 << 18])
def test_ngram_counts_are_independent_of_window_size(monkeypatch, window):
    monkeypatch.setattr(language_id, "_WINDOW", window)
    texts = ["Abab é🙂", None, "b"]
    actual = Counter()
    for rows, buckets, counts in language_id._iter_sparse_ngram_counts(
        pa.array(texts), np.arange(3), 3, 24
    ):
        actual.update(dict(zip(zip(rows, buckets), counts)))
    for row, text in enumerate(f" {(text or '').lower()} " for text in texts):
        expected = Counter(
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        )
        assert sorted(
            count for cell, count in actual.items() if cell[0] == row
        ) == sorted(expected.values())


def test_prediction_does_not_truncate_long_text(model):
    text = f"{prose(1, 60_000, 'north')} {prose(2, 200_000, 'south')}"
    assert model.predict(pa.array([text]))[0].to_pylist() == ["south"]


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        create_dataframe(
            spark, [(1, "same", "b", None), (2, "same", "a", None)], DOCUMENT_SCHEMA
        )
    )
    languages, scores = tied_model.predict(pa.array(["same"]))
    assert (languages.to_pylist(), scores.tolist()) == (["a"], [pytest.approx(0.5)])


def test_handles_edge_case_rows(odd):
    rows = identify_languages(odd, train_language_model(odd)).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (("north", "other") if has_letter else ("und",))
        assert (0.5 <= row.score <= 1) if has_letter else row.score == 0


def test_filter_returns_rows_unchanged(odd, model):
    rows_with_letters = [
        row for row in odd.collect() if any(map(str.isalpha, row.text or ""))
    ]
    assert to_multiset(
        filter_by_language(odd, train_language_model(odd))
    ) == to_multiset(rows_with_letters)
    assert filter_by_language(
        odd.filter("doc_id between 0 and 9"), model, languages=["south"]
    ).isEmpty()


def test_filter_rejects_unknown_languages(spark, model):
    docs_df = documents(spark, [prose(1), "это другой язык", "これは別の言語です"])
    # Deliberately append a byte that makes each text invalid UTF-8.
    invalid_utf8_df = docs_df.withColumn(
        "text", concat("text", lit(b"\xff").cast("string"))
    )
    assert to_multiset(
        filter_by_language(invalid_utf8_df, model).select("doc_id")
    ) == to_multiset([(0,)])


def test_handles_empty_input(spark, nothing, model):
    assert identify_languages(nothing, model).collect() == []
    predictions_df = identify_languages(
        documents(spark, ["words"]), train_language_model(nothing)
    )
    assert to_multiset(predictions_df.select("lang_pred", "score")) == to_multiset(
        [("und", 0.0)]
    )


def test_training_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="different values"):
        train_language_model(
            spark.range(600).selectExpr("string(id) AS lang", "'a' AS text")
        )
