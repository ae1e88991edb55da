"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), one for each language of a corpus.

Tokens are the UTF-8 bytes of the text, with every digit normalized to 0. This needs no vocabulary, and is far
less prone than a word-level model to memorize its training documents. An n-gram is packed into one integer
with its last byte least significant, so Spark gets its context with a bit shift and its suffix with a mask.

The model is a table of ``hash`` and ``value``. An n-gram's value is its discounted conditional probability, and a
context's value is its backoff weight for the next lower order. Tasks hold the model as two arrays sorted by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    get,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from staytrace.llm.arrays import distinct, flatten, owners, mix64, iter_row_slices
from staytrace.llm.corpus import text_or_empty
from staytrace.llm.steps import MaterializedTable, add_columns, map_batches, store
from staytrace.scale.joins import lookup

ORDER = 5
MAX_BROADCAST_ENTRIES = 8_000_000
BLOCK_BYTES = 32 << 20
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

_BOS_BYTE = 0xFF
_DIGIT_NORMALIZATION_TABLE = bytes.maketrans(b"123456789", b"000000000")
_WINDOW = 1 << 19
_SLICE_BYTES = 4 << 20
_MAX_BUFFERED_COUNTS = 1 << 19


class HashArrays:
    """An in-memory lookup table for a full or partial model, using 12 bytes per entry."""

    def __init__(self, entries: pa.Table, order: int) -> None:
        entries = entries.sort_by("hash")
        self.hashes = entries["hash"].to_numpy()
        self.values = entries["value"].to_numpy()
        self.order = order

    def log_loss(self, texts: pa.Array, languages: pa.Array) -> np.ndarray:
        """Return each text's negative log-likelihood, in nats, under the model for its language."""
        losses = np.zeros(len(texts))
        for language, rows, ngrams in _iter_ngrams(texts, languages, self.order):
            losses -= np.bincount(
                rows,
                np.log(self.probabilities(language, ngrams, self.order)),
                len(texts),
            )
        return losses

    def probabilities(
        self, language: int, ngrams: np.ndarray, order: int
    ) -> np.ndarray:
        """Return the conditional probability of each n-gram's last byte given its context."""
        if order == 0:
            return np.full(len(ngrams), 1 / 256)
        ngrams, inverse = distinct(ngrams)
        lower_order_probs = self.probabilities(
            language, ngrams & _ngram_mask(order - 1), order - 1
        )
        ngram_hashes, context_hashes = _entry_hashes(language, order, ngrams)
        return (
            self._find(ngram_hashes, 0.0)
            + self._find(context_hashes, 1.0) * lower_order_probs
        )[inverse]

    def _find(self, hashes: np.ndarray, default: float) -> np.ndarray:
        values = np.full(len(hashes), default)
        if len(self.hashes):
            # Search in sorted order for CPU cache locality.
            order = np.argsort(hashes)
            indices = np.minimum(
                np.searchsorted(self.hashes, hashes[order]), len(self.hashes) - 1
            )
            values[order] = np.where(
                self.hashes[indices] == hashes[order], self.values[indices], default
            )
        return values


@dataclass(frozen=True)
class KneserNeyModel:
    entries: MaterializedTable
    order: int


def language_key() -> Column:
    """Hash ``lang`` into the model's language key. Null is treated as a separate language."""
    return xxhash64("lang")


def _ngram_mask(order: int) -> int:
    return (1 << 8 * order) - 1


def _entry_hashes(language, order, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams and of their contexts."""
    ngram_keys = ngrams | (2 * order) << 56
    context_keys = ngrams >> 8 | (2 * order + 1) << 56
    return mix64(ngram_keys ^ language).view(np.int64), mix64(
        context_keys ^ language
    ).view(np.int64)


def _iter_ngrams(
    texts: pa.Array, languages: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (language, row indices, n-grams) with one n-gram per text byte, one window of bytes at a time."""
    language_keys, row_language_idx = distinct(languages.to_numpy())
    for language_idx, language in enumerate(language_keys):
        rows = np.flatnonzero(row_language_idx == language_idx)
        data, offsets = flatten(texts.take(rows))
        data = np.frombuffer(
            data.tobytes().translate(_DIGIT_NORMALIZATION_TABLE), np.uint8
        )
        data = np.insert(data, np.repeat(offsets[:-1], 7), _BOS_BYTE)
        offsets = offsets + 7 * np.arange(len(offsets))
        packed_8grams = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
        for start in range(0, len(packed_8grams), _WINDOW):
            ngrams = packed_8grams[start : start + _WINDOW] & _ngram_mask(order)
            in_text = data[start + 7 : start + 7 + _WINDOW] != _BOS_BYTE
            yield language, rows[
                owners(np.clip(offsets - start, 0, len(ngrams)))[in_text]
            ], ngrams[in_text]


def _count_partition_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts. ``low`` and ``high`` are hashes of two source texts, equal if there is only one."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        aggregations = [("count", "sum"), ("low", "min"), ("high", "max")]
        merged = (
            pa.concat_tables(tables)
            .group_by(["language", "gram"], use_threads=False)
            .aggregate(aggregations)
        )
        return merged.rename_columns(
            {f"{name}_{function}": name for name, function in aggregations}
        )

    buffer = []
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(batch["text"], _SLICE_BYTES)
    ):
        row_hashes = chunk["content"].to_numpy().astype(np.int32)
        for language, rows, ngrams in _iter_ngrams(
            chunk["text"], chunk["language"], order
        ):
            ngrams, inverse = distinct(ngrams)
            first = np.empty(len(ngrams), np.int32)
            last = np.empty(len(ngrams), np.int32)
            doc_hashes = row_hashes[rows]
            first[inverse[::-1]], last[inverse] = doc_hashes[::-1], doc_hashes
            keys = {"language": np.full(len(ngrams), language), "gram": ngrams}
            hash_columns = {
                "low": np.minimum(first, last),
                "high": np.maximum(first, last),
            }
            buffer.append(
                pa.table({**keys, "count": np.bincount(inverse), **hash_columns})
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > 0.75 * _MAX_BUFFERED_COUNTS:
                    yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def train_kneser_ney(docs: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Train one model per ``lang`` from the counts of all n-grams in ``text``.

    Two rules limit memorization, so that a model can score its own training corpus: an n-gram found in only one
    text passes all its probability mass to the lower order, and texts are deduplicated within each language.
    """
    if not 1 <= order <= 7:
        raise ValueError("order must be between 1 and 7")
    texts_df = _deduplicate_texts(docs.select(language_key().alias("language"), "text"))
    schema = "language long, gram long, count long, low int, high int"
    partial_counts_df = map_batches(
        texts_df, partial(_count_partition_ngrams, order), schema
    )
    hash_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    top_level = store(
        partial_counts_df.groupBy("language", "gram").agg(
            F.sum("count").alias("count"), *hash_aggs
        )
    )
    levels = {order: top_level.rows}
    for level in range(order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
        suffix = F.col("gram").bitwiseAND(_ngram_mask(level)).alias("gram")
        levels[level] = (
            levels[level + 1]
            .groupBy("language", suffix)
            .agg(F.count("*").alias("count"), *hash_aggs)
        )
    counts = store(
        reduce(
            DataFrame.union,
            (df.withColumn("order", lit(n)) for n, df in levels.items()),
        )
    )

    # A context has at most 256 continuations, so these window partitions are small.
    context = Window.partitionBy("language", "order", shiftright("gram", 8))
    discount = get("discounts", least("count", lit(3)).cast("int") - 1)
    total = F.sum("count").over(context)
    discount = when(F.col("low") == F.col("high"), F.col("count")).otherwise(discount)
    probs_df = lookup(
        counts.rows,
        store(_estimate_discounts(counts.rows)).for_join(),
        ["language", "order"],
    ).select(
        "language",
        F.col("order").cast("long"),
        "gram",
        ((F.col("count") - discount) / total).cast("float").alias("share"),
        (F.sum(discount).over(context) / total).cast("float").alias("left_over"),
        (F.col("gram") == F.min("gram").over(context)).alias("is_first"),
    )
    entries = store(
        map_batches(probs_df, _hash_model_entries, "hash long, value float")
    )
    top_level.discard()
    counts.discard()
    return KneserNeyModel(entries, order)


def _deduplicate_texts(texts_df: DataFrame) -> DataFrame:
    """Deduplicate rows and add a ``content`` hash. If few texts have duplicates, only those are shuffled."""
    hashed_df = texts_df.withColumn("content", xxhash64("language", "text"))
    duplicate_hashes = store(
        hashed_df.groupBy("content").count().filter(F.col("count") > 1)
    )
    if not duplicate_hashes.is_small:
        return hashed_df.distinct()
    deduplicated_df = hashed_df.join(
        duplicate_hashes.for_join(), "content", "left_semi"
    ).distinct()
    return hashed_df.join(duplicate_hashes.for_join(), "content", "left_anti").union(
        deduplicated_df
    )


def _estimate_discounts(counts_df: DataFrame) -> DataFrame:
    """Estimate the three ``discounts`` per language and order from the number of n-grams with counts 1 to 4."""
    count_of_counts = {
        count: count_if(F.col("count") == count) for count in (1, 2, 3, 4)
    }
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    discounts = []
    for count, default in enumerate(DEFAULT_DISCOUNTS, 1):
        estimate = count - (count + 1) * ratio * try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        discounts.append(
            when((estimate > 0) & (estimate < count), estimate).otherwise(default)
        )
    return counts_df.groupBy("language", "order").agg(
        array(*discounts).alias("discounts")
    )


def _hash_model_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ngram_hashes, context_hashes = _entry_hashes(
            *(batch[col].to_numpy() for col in ("language", "order", "gram"))
        )
        needs_backoff_entry = pc.and_(batch["is_first"], pc.less(batch["left_over"], 1))
        yield pa.record_batch({"hash": ngram_hashes, "value": batch["share"]}).filter(
            pc.greater(batch["share"], 0)
        )
        yield pa.record_batch(
            {"hash": context_hashes, "value": batch["left_over"]}
        ).filter(needs_backoff_entry)


def apply_model(
    df: DataFrame,
    model: KneserNeyModel,
    score_fn: Callable[[HashArrays, pa.Array, pa.Array], Sequence[np.ndarray]],
    schema: str,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``schema`` columns returned by ``score_fn(arrays, texts, language keys)``.

    A model with up to ``broadcast_entries`` entries is broadcast. A larger one stays distributed: the texts are
    hash-partitioned into blocks, and a join fetches only the entries each block needs. Both give the same results.
    """
    if model.entries.count <= broadcast_entries:
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            HashArrays(model.entries.rows.toArrow(), model.order)
        )

        def score_batch(texts: pa.Array, languages: pa.Array) -> Sequence[np.ndarray]:
            return score_fn(broadcast_model.value, texts, languages)

        scored_df = add_columns(
            df, score_batch, schema, "text", language_key(), slice_bytes=_SLICE_BYTES
        )
        return scored_df.drop("text")

    order = model.order
    new_schema = StructType.fromDDL(schema)
    base_schema = df.drop("text").schema
    indexed_df = df.withColumns(
        {"language": language_key(), "number": monotonically_increasing_id()}
    )
    stored = store(indexed_df, bytes=F.sum(octet_length(text_or_empty()) + 64))
    block = pmod(
        xxhash64("number"), lit((stored.totals["bytes"] or 0) // block_bytes + 1)
    ).alias("block")

    def iter_chunks(texts: pa.Table) -> Iterator[tuple[pa.Array, pa.Array]]:
        for batch in texts.to_batches():
            yield from (
                (batch["text"][rows], batch["language"][rows])
                for rows in iter_row_slices(batch["text"], _SLICE_BYTES)
            )

    def get_hashes(key: tuple, texts: pa.Table) -> pa.Table:
        required_hashes = [
            hashes
            for chunk in iter_chunks(texts)
            for hashes in _iter_required_hashes(*chunk, order)
        ]
        hashes = pa.chunked_array(required_hashes, pa.int64()).unique()
        return pa.table({"block": pa.repeat(key[0], len(hashes)), "hash": hashes})

    def score_block(texts: pa.Table, entries: pa.Table) -> pa.Table:
        arrays = HashArrays(entries, order)
        columns = map(
            np.concatenate,
            zip(*(score_fn(arrays, *chunk) for chunk in iter_chunks(texts))),
        )
        return pa.table(
            [*texts.select(base_schema.names).columns, *columns],
            names=[*base_schema.names, *new_schema.names],
        )

    hashes_df = (
        stored.rows.select(block, "text", "language")
        .groupBy("block")
        .applyInArrow(get_hashes, "block long, hash long")
    )
    entries_by_block = lookup(hashes_df, model.entries.rows, ["hash"]).groupBy("block")
    texts_by_block = stored.rows.select("*", block.alias("block")).groupBy("block")
    return texts_by_block.cogroup(entries_by_block).applyInArrow(
        score_block, StructType([*base_schema, *new_schema])
    )


def _iter_required_hashes(
    texts: pa.Array, languages: pa.Array, highest_order: int
) -> Iterator[np.ndarray]:
    for language, _, ngrams in _iter_ngrams(texts, languages, highest_order):
        for order in range(highest_order, 0, -1):
            ngrams = distinct(ngrams & _ngram_mask(order))[0]
            yield from _entry_hashes(language, order, ngrams)
