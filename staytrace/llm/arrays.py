"""Batches of texts as flat numpy arrays.

A batch is one array of values and an array of ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = " \t\n\v\f\r"
SLICE_BYTES = 1 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """A tokenized batch: a 64-bit hash per word, and the row offsets into those hashes."""

    hashes: np.ndarray
    offsets: np.ndarray


def iter_row_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with about ``slice_bytes`` bytes of text each. Rows are never split."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    bounds = [0, *(np.flatnonzero(np.diff(ends // slice_bytes)) + 1), len(texts)]
    return (slice(start, end) for start, end in zip(bounds, bounds[1:]) if start < end)


def flatten(
    texts: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values, viewed as ``dtype``, and offsets of a string or binary array. Null rows become empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from values and offsets. This is the inverse of :func:`flatten`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``starts[i], ..., starts[i] + lengths[i] - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order of appearance, and the place of each value among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split each row on :data:`WHITESPACE` and hash the resulting words."""
    in_word = np.concatenate([[False], ~is_whitespace(data), [False]])
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    return Words(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span, in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), extra_blocks)
    blocks = (
        windows[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, span_idx, mix64(blocks + offsets.astype(np.uint64) * ODD_MULTIPLIER)
    )
    return mix64(hashes)


def hash_word_ngrams(
    words: Words, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and starting word index of each n-gram within a row, and the row offsets into both."""
    counts = np.maximum(np.diff(words.offsets) - ngram_size + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = np.zeros(max(len(words.hashes) - ngram_size + 1, 0), np.uint64)
    for shift in range(ngram_size):
        hashes *= ODD_MULTIPLIER
        hashes += words.hashes[shift : shift + len(hashes)]
    return hashes[starts], starts, lengths_to_offsets(counts)


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given edges ``left[i]``-``right[i]``."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
