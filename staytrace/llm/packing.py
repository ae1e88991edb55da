"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. Chunks are hash-partitioned into groups of a
few thousand, and each group is bin-packed independently using first-fit decreasing. Groups are small enough
to fit in any task, and large enough to keep padding well under one percent.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from staytrace.llm.arrays import lengths_to_offsets, unflatten
from staytrace.llm.corpus import sanitize_utf8_text
from staytrace.llm.steps import add_columns, columns_except, prepare_workers, store
from staytrace.llm.token_ids import ID_TYPE, WordCache

SEQUENCE_LENGTH = 1024
GROUP_SIZE = 4096

_WORDS_PER_CALL = 2048
_SEQUENCE_BITS = 24


@dataclass
class _Tokenizer:
    """Wrapper around a serialized ``tokenizers`` definition, loaded once per worker."""

    definition: str

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._word_cache:
            return self._word_cache.encode(texts)
        encodings = (
            self._library.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_cache(self) -> WordCache | None:
        """Return a word cache for plain byte-level BPE, which encodes each word independently, or None otherwise."""
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        is_cacheable = (
            (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and all(token["special"] for token in config["added_tokens"])
            and sum(len(token) == 1 for token in model["vocab"]) == 256
        )
        return WordCache(self._encode_words) if is_cacheable else None

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._library.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [word.decode() for word in words[start : start + _WORDS_PER_CALL]]
            ids += self._library.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, ID_TYPE)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, words))),
        )
        return unflatten(ids, offsets).to_numpy(zero_copy_only=False).tolist()


def tokenize(docs: DataFrame, tokenizer_file: Path | str, end_id: int) -> DataFrame:
    """Add ``ids``: the token ids of ``text`` followed by ``end_id``, as little-endian unsigned 32-bit integers.

    Null or empty text yields only ``end_id``. Special token strings in the input are encoded as ordinary text.
    Text is never truncated, and an existing ``ids`` column is overwritten.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        _Tokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    encoded = add_columns(
        docs,
        lambda texts: [broadcast_tokenizer.value.encode(texts)],
        "ids binary",
        sanitize_utf8_text(),
    )
    return encoded.withColumn(
        "ids", concat("ids", lit(np.array(end_id, ID_TYPE).tobytes()))
    )


def chunk_documents(
    tokenized: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split each document into full chunks and a remainder: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    with_token_counts = tokenized.select(
        "doc_id",
        "ids",
        (octet_length("ids") / bytes_per_id).cast("long").alias("doc_tokens"),
    )
    starts = when(
        col("doc_tokens") > 0,
        sequence(lit(0), col("doc_tokens") - 1, lit(sequence_length)),
    )
    return with_token_counts.select("*", explode(starts).alias("start")).select(
        "doc_id",
        "start",
        least(col("doc_tokens") - col("start"), lit(sequence_length)).alias("length"),
        "doc_tokens",
        substring(
            "ids",
            (col("start") * bytes_per_id + 1).cast("int"),
            sequence_length * bytes_per_id,
        ).alias("ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin with enough capacity, and return the bin indices and offsets.

    Each leaf of a tournament tree holds a bin's remaining capacity and each internal node holds the maximum of
    its two children, so both finding the bin and updating the tree take logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node > 1 and remaining[node // 2] != (
            max_remaining := max(remaining[node], remaining[node ^ 1])
        ):
            node //= 2
            remaining[node] = max_remaining
    return bins, offsets


def pack_chunks(
    chunks: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    group_size: int = GROUP_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row of ``doc_id``, ``start`` and ``length``.

    Chunks in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive. Duplicate rows
    and null ids are packed like any others, ties in length are broken by id, and empty input returns no rows.
    Other columns are carried through the shuffle, so drop the token ids first if only the layout is needed.
    """
    if not 0 < 4 * group_size < 1 << _SEQUENCE_BITS:
        raise ValueError(
            f"group_size must be between 1 and {(1 << _SEQUENCE_BITS) // 4 - 1}"
        )
    prepare_workers(chunks.sparkSession)
    chunk = struct(*columns_except(chunks, "sequence_id", "offset")).alias("piece")
    stored = store(
        chunks.select(
            chunk,
            "doc_id",
            "start",
            "length",
            monotonically_increasing_id().alias("number"),
        )
    )
    num_groups = lit(max(-(-stored.count // group_size), 1))
    partitioned = stored.rows.withColumn(
        "group", pmod(xxhash64(lit(seed), "doc_id", "start", "length"), num_groups)
    )
    # Only duplicate or null ids can skew a group. Redistribute its chunks by hashing their row numbers.
    skewed_groups = store(
        partitioned.groupBy("group").count().filter(col("count") > 2 * group_size)
    ).for_join()
    group = when(col("count").isNull(), col("group")).otherwise(
        pmod(xxhash64("number"), num_groups)
    )

    def pack_group(members: pa.Table) -> pa.Table:
        members = members.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = first_fit(members["length"].to_pylist(), sequence_length)
        sequence_ids = (members["group"].to_numpy() << _SEQUENCE_BITS) + bins
        return pa.table(
            {"piece": members["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([partitioned.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    rebalanced = partitioned.join(skewed_groups, "group", "left").withColumn(
        "group", group
    )
    return (
        rebalanced.groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to full length and its chunks' ``doc_ids`` and ``lengths``."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.select(
        "sequence_id", padded, "pieces.doc_id", "pieces.length"
    ).toDF("sequence_id", "ids", "doc_ids", "lengths")
