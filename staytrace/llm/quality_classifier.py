"""Document quality classifier that combines text features with site-level priors.

A logistic regression on text statistics predicts the probability that each document is high quality. These
probabilities, or labels where available, are aggregated by path and by host. Hierarchical beta priors shrink
each host's rate towards the corpus rate and each path's rate towards its host's. The prior strength is estimated
from the between-site variance (empirical Bayes), so a site with few documents has little influence. The path rate
then replaces the corpus rate as the prior for each of its documents. Host and path priors are leave-one-out estimates.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    sqrt,
    try_parse_url,
    xxhash64,
)

from staytrace.llm.arrays import flatten
from staytrace.llm.steps import add_columns, store
from staytrace.llm.text_statistics import SCHEMA, count_bytes, text_statistics
from staytrace.scale.joins import lookup

MAX_TRAINING_ROWS = 200_000
MIN_SCORE = 0.5
# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
PRIOR_STRENGTHS = (1.0, 1e6)

_CHARACTER_CLASSES = {
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
    "n_breaks": "\n",
}
_L2_PENALTY = 1.0
_MAX_LOG_ODDS = 30.0


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL without a leading ``www.``, or null if there is no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column | str) -> Column:
    """Extract the first directory of a URL path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_score: float = MIN_SCORE,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) with a model trained on ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Returns ``doc_id``, ``host``, ``path``, ``text_score``, ``host_prior`` (estimated from the host's other paths),
    ``path_prior`` (which also uses the path's other documents), the combined ``score``, and ``kept``
    (``score >= min_score``). The regression is trained on at most ``max_training_rows`` labelled documents,
    sampled by hash. Site statistics are computed over all documents.

    Null text is scored as empty, a null host falls back to the corpus prior, and a null path is treated as a
    separate path. Null labels are ignored and multiple labels for one id are averaged; with no labels, every score
    is 0.5. Duplicate rows are counted separately, and texts are never truncated. Other columns are ignored.
    Empty input returns an empty result.
    """
    input_df = docs.select("doc_id", host.alias("host"), path.alias("path"), "text")
    schema = ", ".join([SCHEMA, *(f"{name} long" for name in _CHARACTER_CLASSES)])
    features_df = add_columns(input_df, _compute_text_counts, schema, "text").select(
        "doc_id", "host", "path", _build_features()
    )
    mean_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    examples = store(lookup(features_df, mean_labels, ["doc_id"], "left")).rows

    weights = _fit_logistic_regression(examples, max_training_rows)
    log_odds = sum(
        (weight * col("features")[i] for i, weight in enumerate(weights[1:])),
        lit(weights[0]),
    )
    scored_df = examples.select(
        "doc_id",
        "host",
        "path",
        xxhash64("host").alias("host_key"),
        xxhash64(xxhash64("host"), "path").alias("path_key"),
        log_odds.alias("log_odds"),
        coalesce("label", _sigmoid(log_odds)).alias("outcome"),
    )
    corpus_rate, path_stats = _estimate_site_priors(scored_df)
    path_rate = _posterior_mean(
        col("good") - col("outcome"), col("n") - 1, col("host_prior"), col("strength")
    )
    with_priors_df = lookup(scored_df, path_stats, ["path_key"], "left").withColumn(
        "path_prior", coalesce(path_rate, lit(corpus_rate))
    )
    score = _sigmoid(
        col("log_odds") + (_logit(col("path_prior")) - _logit(lit(corpus_rate)))
    )
    return with_priors_df.select(
        "doc_id",
        "host",
        "path",
        _sigmoid(col("log_odds")).alias("text_score"),
        coalesce("host_prior", lit(corpus_rate)).alias("host_prior"),
        "path_prior",
        score.alias("score"),
        (score >= min_score).alias("kept"),
    )


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten(texts)
    class_counts = [
        count_bytes(data, offsets, characters.encode())
        for characters in _CHARACTER_CLASSES.values()
    ]
    return [*text_statistics(texts), *class_counts]


def _build_features() -> Column:
    """Build the feature vector from ratios in [0, 1] and saturating length features, so outliers cannot dominate."""
    word_count = col("n_words") + 1
    char_count = col("word_chars") + 1
    line_count = col("n_breaks") + 1
    ratios = [
        col(name) / char_count
        for name in ("n_symbols", "n_capitals", "n_digits", "n_punctuation")
    ]
    ratios += [col("n_repeat_words") / word_count, col("n_dup_lines") / line_count]
    length_features = [
        word_count / char_count,
        line_count / (word_count + line_count),
        1 / sqrt(word_count),
    ]
    return array(*ratios, *map(sqrt, ratios), *length_features).alias("features")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (
        1 + exp(-greatest(lit(-_MAX_LOG_ODDS), least(log_odds, lit(_MAX_LOG_ODDS))))
    )


def _logit(probability: Column) -> Column:
    epsilon = exp(lit(-_MAX_LOG_ODDS))
    return log(greatest(probability, epsilon)) - log(greatest(1 - probability, epsilon))


def _fit_logistic_regression(examples: DataFrame, max_rows: int) -> list[float]:
    """Fit an L2-regularized logistic regression with Newton's method and return the intercept and weights."""
    labelled_df = examples.filter(col("label").isNotNull()).orderBy(
        xxhash64("doc_id"), "features"
    )
    sample = labelled_df.limit(max_rows).select("features", "label").toArrow()
    if not sample.num_rows:
        return [0.0]
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(sample.num_rows, -1)
    )
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    inputs = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    labels = sample["label"].to_numpy()
    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        predicted = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (
            inputs.T * (predicted * (1 - predicted))
        ) @ inputs + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - predicted) - _L2_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return [
        float(weights[0] - weights[1:] @ (mean / scale)),
        *(weights[1:] / scale).tolist(),
    ]


def _estimate_site_priors(scored_df: DataFrame) -> tuple[float, DataFrame]:
    """Return the corpus rate and per-path statistics: document count ``n``, outcome sum ``good``, and the prior."""
    outcomes = scored_df.withColumns(
        {"n": lit(1), "good": col("outcome"), "squares": col("outcome") ** 2}
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "good", "squares")]
    grouped_df = outcomes.groupBy(
        "host_key", "path_key", col("host").isNotNull().alias("has_host")
    ).agg(*sum_exprs)
    corpus_stats = store(grouped_df, n=F.sum("n"), good=F.sum("good"))
    corpus_rate = ((corpus_stats.totals["good"] or 0) + 0.5) / (
        (corpus_stats.totals["n"] or 0) + 1
    )
    path_stats = corpus_stats.rows.filter("has_host")
    host_stats = store(path_stats.groupBy("host_key").agg(*sum_exprs))

    strength = _estimate_prior_strength(host_stats.rows, lit(corpus_rate))
    host_totals = host_stats.for_join().select(
        "host_key", col("n").alias("host_n"), col("good").alias("host_good")
    )
    host_rate = _posterior_mean(
        col("host_good") - col("good"), col("host_n") - col("n"), corpus_rate, strength
    )
    path_stats = lookup(path_stats, host_totals, ["host_key"])
    path_stats = store(
        path_stats.select(
            "path_key", "n", "good", "squares", host_rate.alias("host_prior")
        )
    )
    return corpus_rate, path_stats.for_join().withColumn(
        "strength", lit(_estimate_prior_strength(path_stats.rows, col("host_prior")))
    )


def _posterior_mean(
    successes: Column, n: Column, prior: Column | float, strength: Column | float
) -> Column:
    """Return the posterior mean of a rate under a beta prior, given ``successes`` out of ``n`` documents."""
    return (strength * prior + successes) / (strength + n)


def _estimate_prior_strength(group_stats: DataFrame, prior_mean: Column) -> float:
    """Estimate the strength of ``prior_mean`` as a pseudo-count of documents, using the method of moments.

    The variance of the true group rates equals the covariance between two documents in the same group. Group
    weights saturate with size, so one very large site cannot dominate the estimate.
    """
    n = col("n").cast("double")
    successes = col("good")
    squared_residuals = col("squares") - 2 * prior_mean * successes + n * prior_mean**2
    covariance = ((successes - n * prior_mean) ** 2 - squared_residuals) / (n * (n - 1))
    weight = (n - 1) / (n + 20)
    variance = prior_mean * (1 - prior_mean)
    between_var, total_var = (
        group_stats.filter(n > 1)
        .agg(F.sum(weight * covariance), F.sum(weight * variance))
        .first()
    )
    return float(
        np.clip(
            total_var / between_var - 1 if between_var and between_var > 0 else np.inf,
            *PRIOR_STRENGTHS,
        )
    )
