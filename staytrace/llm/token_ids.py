"""Byte-packed token ids, and batch tokenization with a cache that avoids re-encoding repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staytrace.llm.arrays import flatten, hash_spans, is_whitespace, unflatten

ID_TYPE = np.dtype("<u4")
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CACHE_BYTES = 16 << 20

# Non-ASCII Unicode whitespace code points.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_SUFFIX_TABLE = np.zeros((256, 256), bool)
_MULTIBYTE_SPACE_SUFFIX_TABLE[
    tuple(zip(*(chr(space).encode()[-2:] for space in _MULTIBYTE_SPACES)))
] = True


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Caching text encoder for tokenizers that encode each :data:`SPLIT_PATTERN` match independently.

    Texts are split only at guaranteed match boundaries, so the token ids are the same as for the unsplit text.
    ``encode_words`` converts UTF-8 words to packed ids and is called only on cache misses. The cache is cleared
    when it exceeds ``cache_bytes``. It is stored in flat arrays, which use a quarter of the memory of a
    dictionary.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], list[bytes]],
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = cache_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text, treating null as empty."""
        data, offsets = flatten(texts)
        split_points = _find_safe_split_points(data, offsets)
        words = unflatten(data, split_points).dictionary_encode()
        ids, word_offsets = flatten(self._look_up(words.dictionary).take(words.indices))
        return unflatten(ids, word_offsets[np.searchsorted(split_points, offsets)])

    def _forget(self) -> None:
        # The empty word is a sentinel that keeps the arrays non-empty. It is never looked up.
        self._words = self._ids = pa.array([b""])
        self._hashes, self._entries = np.zeros(1, np.uint64), np.zeros(1, np.int32)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for distinct words. Entries are found by hash, then compared to rule out collisions."""
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        data, offsets = flatten(words)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        entries = np.empty(len(words), np.int32)
        positions = np.searchsorted(self._hashes, hashes[order])
        entries[order] = self._entries.take(positions, mode="clip")
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )[order]
        if len(miss_indices := order[is_miss]):
            encoded = self._encode_words(
                words.take(miss_indices).to_numpy(zero_copy_only=False).tolist()
            )
            entries[miss_indices] = len(self._words) + np.arange(len(miss_indices))
            self._hashes = np.insert(
                self._hashes, positions[is_miss], hashes[miss_indices]
            )
            self._entries = np.insert(
                self._entries, positions[is_miss], entries[miss_indices]
            )
            self._words = pa.concat_arrays([self._words, words.take(miss_indices)])
            self._ids = pa.concat_arrays([self._ids, pa.array(encoded, pa.binary())])
        return self._ids.take(entries).cast(pa.large_binary())


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, whitespace after non-whitespace, and commas or periods after a-z."""
    is_space = is_whitespace(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_byte, next_byte = data[:-1], data[1:]
    ends_clause = (
        (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
        & ((next_byte == ord(",")) | (next_byte == ord(".")))
    )
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | ends_clause
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (prev_byte >= 0x80)) + 1
    is_boundary[after_multibyte] = ~_MULTIBYTE_SPACE_SUFFIX_TABLE[
        data[after_multibyte - 2], data[after_multibyte - 1]
    ]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
