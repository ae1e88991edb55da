"""Quality rules: reject documents that are short, repetitive, or perplexity outliers for their language.

High per-word perplexity indicates noise, markup or a wrong language label; low perplexity indicates lists or filler.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, median, sqrt, try_divide

from staytrace.llm.corpus import row_key, exclude_rows_by_key
from staytrace.llm.kneser_ney import (
    HashArrays,
    KneserNeyModel,
    apply_model,
    language_key,
    train_kneser_ney,
)
from staytrace.llm.steps import store
from staytrace.llm.text_statistics import SCHEMA, text_statistics
from staytrace.scale.joins import lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
DEVIATIONS_BELOW = 4.0
DEVIATIONS_ABOVE = 6.0
# Perplexity is more stable in longer documents. Above roughly this word count, style outweighs sampling noise.
STEADY_WORDS = 1000

_MAD_SCALE_FACTOR = 1.4826
# Prevents the accepted range from collapsing for languages with very few documents.
_MIN_SPREAD = 0.4


def evaluate_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    deviations_below: float = DEVIATIONS_BELOW,
    deviations_above: float = DEVIATIONS_ABOVE,
) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs`` (``doc_id``, ``text``, ``lang``), ignoring other columns.

    Returns ``doc_id``, the counts from :func:`~staytrace.llm.text_statistics.text_statistics`,
    ``base_failed`` (fewer than 20 words, or over 30% repeated words), ``kept``, and the per-word ``perplexity``
    with its bounds ``min_perplexity`` and ``max_perplexity``. If no ``model`` trained on trusted text is given,
    one is trained on all of ``docs``. Each language's bounds are set around the median of its documents that pass
    the base rules. They extend by the given numbers of robust standard deviations and are wider for short texts.

    Null or blank text fails the base rules and has null perplexity. A null ``lang`` is treated as a separate
    language. Duplicates get the same result and count once towards the bounds. Bounds are inclusive, texts are
    never truncated, and empty input returns an empty result.
    """
    return _apply_quality_rules(docs, model, deviations_below, deviations_above).drop(
        "row_key"
    )


def filter_by_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    deviations_below: float = DEVIATIONS_BELOW,
    deviations_above: float = DEVIATIONS_ABOVE,
) -> DataFrame:
    """Return the input rows that pass :func:`evaluate_quality`, unchanged."""
    rejected_df = _apply_quality_rules(
        docs, model, deviations_below, deviations_above
    ).filter(~col("kept"))
    return exclude_rows_by_key(docs, row_key(docs, "text", "lang"), rejected_df)


def _compute_quality_metrics(
    arrays: HashArrays, texts: pa.Array, languages: pa.Array
) -> list[np.ndarray]:
    return [*text_statistics(texts), arrays.log_loss(texts, languages)]


def _median(value: Column) -> Column:
    """Rounding bounds the different values, of which Spark's exact median keeps one count each."""
    return median(F.round(value, 3))


def _apply_quality_rules(
    docs: DataFrame,
    model: KneserNeyModel | None,
    deviations_below: float,
    deviations_above: float,
) -> DataFrame:
    input_df = docs.select(
        row_key(docs, "text", "lang").alias("row_key"), "lang", "text"
    )
    metrics_df = apply_model(
        input_df,
        model or train_kneser_ney(docs),
        _compute_quality_metrics,
        f"{SCHEMA}, log_loss double",
    )
    word_count = col("n_words")
    derived_columns = {
        "language": language_key(),
        "base_failed": (word_count < MIN_WORDS)
        | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count),
        # Take the log of the per-word loss, so that good documents are distributed symmetrically.
        "level": log(try_divide("log_loss", word_count)),
    }
    scores = store(metrics_df.withColumns(derived_columns)).rows
    baseline_df = scores.filter(~col("base_failed"))
    noise_scale = sqrt(try_divide(lit(1), word_count) + 1 / STEADY_WORDS)
    baseline_df = baseline_df.select(
        "language", "n_words", "word_chars", F.round("level", 9).alias("level")
    ).distinct()
    medians = store(
        baseline_df.groupBy("language").agg(_median(col("level")).alias("centre"))
    )
    abs_deviation = F.abs(col("level") - col("centre")) / noise_scale
    robust_std = greatest(
        _MAD_SCALE_FACTOR * _median(abs_deviation), lit(_MIN_SPREAD)
    ).alias("spread")
    language_stats = store(
        lookup(baseline_df, medians.for_join(), ["language"])
        .groupBy("language", "centre")
        .agg(robust_std)
    )
    lower_bound, upper_bound = (
        col("centre") + deviations * col("spread") * noise_scale
        for deviations in (-deviations_below, deviations_above)
    )
    return lookup(scores, language_stats.for_join(), ["language"], "left").select(
        "row_key",
        "row_key.doc_id",
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~col("base_failed") & col("level").between(lower_bound, upper_bound))
        .eqNullSafe(True)
        .alias("kept"),
        exp(exp("level")).alias("perplexity"),
        exp(exp(lower_bound)).alias("min_perplexity"),
        exp(exp(upper_bound)).alias("max_perplexity"),
    )
