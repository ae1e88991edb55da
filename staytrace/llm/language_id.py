"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams inside each task and sums the counts in Spark. The model is a matrix of
log-probabilities with one row per hash bucket and one column per language, so its size does not
depend on the corpus. Prediction broadcasts it and multiplies sparse batches of counts by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct

from staytrace.llm.arrays import (
    distinct,
    flatten,
    lengths_to_offsets,
    owners,
    iter_row_slices,
)
from staytrace.llm.corpus import sanitize_utf8_text
from staytrace.llm.steps import add_columns, map_batches

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 3
BUCKET_BITS = 16
MAX_LANGUAGES = 512
MIN_SCORE = 0.5

_NOISE_PRIOR = 0.001
_WINDOW = 1 << 18
_MAX_CELLS_PER_CHUNK = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes classifier. ``log_likelihoods`` has shape (buckets, classes): at most 129 MiB by default.

    The classes are the ``languages`` followed by a noise class with a uniform n-gram distribution. Noise is never
    predicted, but absorbs the probability mass of a text that resembles no language, such as one in an unknown script.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    orders: int
    bucket_bits: int

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        chunk_size = _MAX_CELLS_PER_CHUNK // len(self.languages)
        for rows, buckets, counts in _iter_sparse_ngram_counts(
            texts, np.arange(len(texts)), self.orders, self.bucket_bits
        ):
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(rows), chunk_size)
            ):
                row_starts = np.flatnonzero(np.diff(rows[chunk], prepend=-1))
                terms = (
                    self.log_likelihoods.take(buckets[chunk], axis=0)
                    * counts[chunk, None]
                )
                log_joint[rows[chunk][row_starts]] += np.add.reduceat(terms, row_starts)
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        best_idx = log_joint[:, :-1].argmax(axis=1)
        posterior = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return (
            labels.take(np.where(has_letter, best_idx, len(self.languages))),
            posterior * has_letter,
        )


def _iter_sparse_ngram_counts(
    texts: pa.Array, matrix_rows: np.ndarray, orders: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sorted (row, bucket, count) triples for the lowercased texts' n-grams, one character window at a time.

    Text ``i`` counts toward row ``matrix_rows[i]``. Each text is padded with a space on both sides, so that its
    first and last words get the same boundary n-grams as any others.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), " ", ""
    )
    code_points = np.frombuffer(
        flatten(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    cell_dtype = np.min_scalar_type(
        (int(matrix_rows.max()) + 1) << max(bucket_bits, 16)
    )
    for start in range(0, len(code_points), _WINDOW):
        window = code_points[start : start + _WINDOW + orders - 1]
        text_idx = owners(np.clip(offsets - start, 0, len(window)))
        row_base = (matrix_rows.astype(cell_dtype) << bucket_bits)[text_idx]
        hashes = np.ones(len(window), np.uint32)
        cells = []
        for shift in range(min(orders, len(window))):
            count = min(_WINDOW, len(window) - shift)
            hashes = (
                hashes[:count] ^ (hashes[:count] >> 15) ^ window[shift : shift + count]
            ) * _HASH_MULTIPLIER
            within_text = text_idx[:count] == text_idx[shift : shift + count]
            cells.append((row_base[:count] | hashes >> (32 - bucket_bits))[within_text])
        cell_idx, counts = np.unique(np.concatenate(cells), return_counts=True)
        yield (cell_idx >> bucket_bits).astype(np.int64), (
            cell_idx & ((1 << bucket_bits) - 1)
        ).astype(np.int64), counts


def _count_partition_ngrams(
    orders: int, bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals_by_label: dict[int, np.ndarray] = {}
    for chunk in (
        batch[rows] for batch in batches for rows in iter_row_slices(batch["text"])
    ):
        labels, matrix_rows = distinct(chunk["label"].to_numpy())
        totals = [
            totals_by_label.setdefault(label, np.zeros(1 << bucket_bits, np.int64))
            for label in labels
        ]
        for rows, buckets, counts in _iter_sparse_ngram_counts(
            chunk["text"], matrix_rows, orders, bucket_bits
        ):
            bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
            for total, start, end in zip(totals, bounds, bounds[1:]):
                total[buckets[start:end]] += counts[start:end]
    for label, total in totals_by_label.items():
        buckets = np.flatnonzero(total)
        yield pa.record_batch(
            {
                "label": np.full_like(buckets, label),
                "bucket": buckets,
                "count": total[buckets],
            }
        )


def train_language_model(
    docs: DataFrame,
    orders: int = MAX_NGRAM_ORDER,
    bucket_bits: int = BUCKET_BITS,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train on the full text of every row with non-null ``text`` and ``lang``. Duplicate rows each count.

    The features are the n-grams of 1 to ``orders`` characters. ``smoothing`` is the fraction of each language's
    probability mass spread uniformly over all buckets, so unseen n-grams favour neither large nor small languages.
    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels, since the model is held in memory.
    """
    labelled_df = docs.select("lang", "text").dropna()
    lang_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = [lang for lang, _ in lang_counts]
    doc_counts = np.array([count for _, count in lang_counts])
    label = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    partial_counts_df = map_batches(
        labelled_df.select(label.alias("label"), sanitize_utf8_text()),
        partial(_count_partition_ngrams, orders, bucket_bits),
        "label long, bucket long, count long",
    )
    cells = (
        partial_counts_df.groupBy("bucket", "label")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((1 << bucket_bits, len(languages)))
    counts[cells["bucket"].to_numpy(), cells["label"].to_numpy()] = cells[
        "count"
    ].to_numpy()
    likelihoods = (1 - smoothing) * counts / counts.sum(axis=0) + smoothing / len(
        counts
    )
    likelihoods = np.column_stack([likelihoods, np.full(len(counts), 1 / len(counts))])
    priors = np.append(doc_counts / max(doc_counts.sum(), 1), _NOISE_PRIOR)
    return LanguageModel(
        languages,
        np.log(priors),
        np.log(likelihoods).astype(np.float32),
        orders,
        bucket_bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full ``text``, without a shuffle.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages.
    Ties go to the language whose name sorts first. Rows are scored independently, without deduplication or truncation.
    Existing output columns are overwritten, others are preserved, and empty input gives empty output.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        docs,
        lambda texts: broadcast.value.predict(texts),
        "lang_pred string, score double",
        sanitize_utf8_text(),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, that are predicted as one of ``languages`` (default: all) with at least ``min_score``."""
    predictions_df = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    is_target_lang = (
        col("lang_pred") != UNDETERMINED
        if languages is None
        else col("lang_pred").isin(languages)
    )
    return predictions_df.filter(is_target_lang & (col("score") >= min_score)).select(
        "row.*"
    )
