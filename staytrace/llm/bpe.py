"""Byte-level BPE encoding and decoding of documents, using the transducers in :mod:`staytrace.llm.transducers`.

Both jobs map over the rows without a shuffle. Only the vocabulary, a fixed file, is broadcast. Each Python
worker lazily builds the part of the transducers that its texts need, and caches it across tasks.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Regex, normalizers

from staytrace.llm.arrays import flatten
from staytrace.llm.steps import add_columns
from staytrace.llm.token_ids import ID_TYPE, SPLIT_PATTERN, WordCache
from staytrace.llm.transducers import BpeTransducer, StreamingDecoder


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which serve as both merge order and token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: Path | str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a tiktoken rank file, which has a base64 token and its rank on each line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


@dataclass
class Codec:
    """Encodes and decodes Arrow batches. Ids are packed as little-endian unsigned 32-bit integers."""

    vocabulary: Vocabulary

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.vocabulary.pattern == SPLIT_PATTERN:
            return self._word_cache.encode(texts)
        return pa.array(
            self._encode_each(texts.cast(pa.large_binary()).fill_null(b"").to_pylist()),
            pa.binary(),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = flatten(packed_ids, ID_TYPE)
        rows = (memoryview(ids[start:end]) for start, end in zip(offsets, offsets[1:]))
        return pa.array(
            ["".join(self._decoder.stream(row)) for row in rows], pa.string()
        )

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        split, encode = self._pieces, self._encoder.encode
        return [
            b"".join(
                [
                    encode(piece.encode())
                    for piece in split(text.decode(errors="replace"))
                ]
            )
            for text in texts
        ]

    def _pieces(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` with the pattern, following the Unicode tables of the tokenizer libraries.

        The ``regex`` package recognizes letters and digits that those libraries still treat as unassigned. During
        matching, they are masked with a Unicode noncharacter so that the split points agree with the libraries.
        """
        masked_text = (
            text if text.isascii() else self._hide_unassigned.normalize_str(text)
        )
        if masked_text == text and not self._pattern.groups:
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    @cached_property
    def _pattern(self) -> regex.Pattern:
        return regex.compile(self.vocabulary.pattern)

    @cached_property
    def _hide_unassigned(self) -> normalizers.Normalizer:
        return normalizers.Replace(Regex(r"\p{Cn}"), "\uffff")

    @cached_property
    def _encoder(self) -> BpeTransducer:
        return BpeTransducer(self.vocabulary.ranks)

    @cached_property
    def _decoder(self) -> StreamingDecoder:
        return StreamingDecoder(self.vocabulary.ranks)

    @cached_property
    def _word_cache(self) -> WordCache:
        return WordCache(self._encode_each)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize the full ``text``, adding ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    Each match of the vocabulary's pattern is encoded separately, and there are no special tokens. A null or
    empty text has no ids. With ``decode_again`` the ids are also decoded into ``decoded`` in the same pass.
    Merges of equal rank apply leftmost first. Rows are processed independently, without deduplication or truncation.
    Existing output columns are overwritten, others are preserved (including nulls), and empty input gives empty output.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_codec.value.encode(texts)
        return [ids, broadcast_codec.value.decode(ids)] if decode_again else [ids]

    schema = "ids binary, decoded string" if decode_again else "ids binary"
    encoded_df = add_columns(docs, encode_batch, schema, "text")
    return encoded_df.withColumn(
        "n_tokens", (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into ``decoded``. Null becomes empty text; unknown ids and truncated characters become U+FFFD."""
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(Codec(vocabulary))
    return add_columns(
        encoded_df,
        lambda ids: [broadcast_codec.value.decode(ids)],
        "decoded string",
        "ids",
    )
