import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from staytrace.llm import queries
from staytrace.llm.kneser_ney import (
    DEFAULT_DISCOUNTS,
    HashArrays,
    apply_model,
    language_key,
    train_kneser_ney,
)
from staytrace.llm.quality_rules import evaluate_quality, filter_by_quality
from staytrace.llm.text_statistics import text_statistics
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    to_multiset,
    documents,
    create_dataframe,
    make_edge_case_rows,
    prose,
    words_of,
)

ORDER = 4


def plain_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_reference_ngrams(text):
    padded_bytes = b"\xff" * (ORDER - 1) + re.sub("[0-9]", "0", text or "").encode()
    return [
        padded_bytes[start : start + ORDER]
        for start in range(len(padded_bytes) - ORDER + 1)
    ]


def fit_reference_kneser_ney(texts):
    """Fit a dictionary-based model with the standard Kneser-Ney recursion and return its per-text log loss function."""
    counts, discounts, counts_by_context = (
        Counter(ngram for text in texts for ngram in extract_reference_ngrams(text)),
        {},
        defaultdict(dict),
    )
    suffix_sets = (
        {
            ngram[start:]
            for ngram in extract_reference_ngrams(text)
            for start in range(ORDER)
        }
        for text in texts
    )
    doc_freq = Counter(ngram for suffixes in suffix_sets for ngram in suffixes)
    for order in range(ORDER, 0, -1):
        count_of_counts = Counter(counts.values())
        for count, default in enumerate(DEFAULT_DISCOUNTS, 1):
            divisor = (count_of_counts[1] + 2 * count_of_counts[2]) * count_of_counts[
                count
            ]
            estimate = (
                count
                - (count + 1)
                * count_of_counts[1]
                * count_of_counts[count + 1]
                / divisor
                if divisor
                else 0
            )
            discounts[order, count] = estimate if 0 < estimate < count else default
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram] = count
        counts = Counter(ngram[1:] for ngram in counts)

    def compute_probability(ngram):
        backoff_prob = compute_probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        ngram_counts = counts_by_context[ngram[:-1]]
        ngram_discounts = {
            other: discounts[len(ngram), min(n, 3)] if doc_freq[other] > 1 else n
            for other, n in ngram_counts.items()
        }
        discounted_count = ngram_counts.get(ngram, 0) - ngram_discounts.get(ngram, 0)
        return (
            (discounted_count + sum(ngram_discounts.values()) * backoff_prob)
            / sum(ngram_counts.values())
            if ngram_counts
            else backoff_prob
        )

    return lambda text: -sum(
        math.log(compute_probability(ngram)) for ngram in extract_reference_ngrams(text)
    )


@pytest.fixture(scope="module")
def training():
    return [
        (seed, f"{prose(seed, 40, lang)} {seed}", lang, None)
        for lang in SYLLABLES
        for seed in range(12)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_kneser_ney(create_dataframe(spark, training, DOCUMENT_SCHEMA), ORDER)


@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "a ", "a\n", "é|\r", " \n"])).map("".join),
        min_size=1,
    )
)
def test_text_statistics_match_reference(texts):
    assert list(zip(*text_statistics(pa.array(texts, pa.string())))) == list(
        map(plain_statistics, texts)
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"broadcast_entries": 0, "block_bytes": 1500}],
    ids=["broadcast", "joined"],
)
def test_log_loss_matches_reference_model(spark, training, model, limits):
    rows = [
        *training,
        (50, "unseen 日本 77", "north", None),
        (51, None, "south", None),
        (52, "abc", None, None),
    ]
    reference_models = {
        lang: fit_reference_kneser_ney([row[1] for row in training if row[2] == lang])
        for lang in (*SYLLABLES, None)
    }
    scored_df = apply_model(
        create_dataframe(spark, rows, DOCUMENT_SCHEMA),
        model,
        lambda arrays, *batch: [arrays.log_loss(*batch)],
        "loss double",
        **limits,
    )
    expected = {
        (doc_id, lang): reference_models[lang](text) for doc_id, text, lang, _ in rows
    }
    assert {
        (row.doc_id, row.lang): row.loss for row in scored_df.collect()
    } == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "joins", ["settings", "no_broadcasts"], ids=["broadcast", "shuffled"]
)
def test_duplicate_documents_do_not_affect_model(
    spark, request, training, model, joins
):
    request.getfixturevalue(joins)
    duplicated_df = create_dataframe(
        spark, [*training, *training[:5], *[training[7]] * 50], DOCUMENT_SCHEMA
    ).repartition(3)
    assert dict(
        train_kneser_ney(duplicated_df, ORDER).entries.rows.collect()
    ) == pytest.approx(dict(model.entries.rows.collect()))


@pytest.mark.parametrize("context", [b" th", b"\xff\xff\xff", b"zzz"])
def test_probabilities_sum_to_one(spark, model, context):
    (lang_key,) = documents(spark, [""]).select(language_key()).first()
    ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
    arrays = HashArrays(model.entries.rows.toArrow(), ORDER)
    assert arrays.probabilities(lang_key, ngrams, ORDER).sum() == pytest.approx(1)


def test_perplexity_bounds_are_computed_per_language(spark):
    rng = random.Random(0)
    # Synthetic noise: random characters, a list of short words, and a text with the wrong language label.
    noise_texts = {
        1000: " ".join("".join(rng.choices("qzxjkvw#%{}", k=6)) for _ in range(120)),
        1001: " ".join(rng.choices(SYLLABLES["north"], k=120)),
        1002: prose(1002, 120, "south"),
    }
    rows = [
        (2 * n + lang_index, prose(n, 20 + n, lang), lang, None)
        for lang_index, lang in enumerate(SYLLABLES)
        for n in range(200)
    ]
    rows += [(doc_id, text, "north", None) for doc_id, text in noise_texts.items()]
    rows += [(2000 + i, prose(100, 120), "north", None) for i in range(20)]
    rejected = {
        row.doc_id: row
        for row in evaluate_quality(create_dataframe(spark, rows, DOCUMENT_SCHEMA))
        .filter("not kept")
        .collect()
    }
    assert rejected.keys() == noise_texts.keys()
    assert rejected[1000].perplexity > rejected[1000].max_perplexity
    assert rejected[1001].perplexity < rejected[1001].min_perplexity


def test_corpus_keeps_good_documents_and_rejects_noise(spark, typical):
    scored_df = queries.perplexity_quality(spark, typical).join(
        spark.read.parquet(f"{typical}/labels.parquet"), "doc_id"
    )
    keep_rate_by_label = dict(
        scored_df.filter("not base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.6


def test_handles_edge_case_rows(odd):
    scored_rows = evaluate_quality(odd).collect()
    assert to_multiset(row[:6] for row in scored_rows) == to_multiset(
        (row[0], *plain_statistics(row[1])) for row in make_edge_case_rows()
    )
    for row in scored_rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept is not row.base_failed
        assert (row.perplexity is None) == (row.n_words == 0)


def test_filter_returns_rows_unchanged(odd, no_broadcasts):
    assert to_multiset(filter_by_quality(odd)) == to_multiset(
        row for row in odd.collect() if len(words_of(row.text)) >= 20
    )


def test_handles_empty_input_and_null_or_empty_text(spark, nothing):
    assert evaluate_quality(nothing).collect() == []
    assert [
        row.kept for row in evaluate_quality(documents(spark, [None, ""])).collect()
    ] == [False, False]
