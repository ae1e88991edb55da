"""Build, sketch and compare word shingle sets within a single task.

Each shingle is stored as a 64-bit hash of its words. The probability of a hash collision within a compared
pair of documents is below one in ten billion, even at 20,000 words each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staytrace.llm.arrays import (
    Words,
    label_connected_components,
    flatten,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mix64,
    split_words,
    hash_word_ngrams,
)

SIGNATURE_LENGTH = 128

_PERMUTATIONS = mix64(np.arange(1, SIGNATURE_LENGTH + 1)).astype(np.uint32) | np.uint32(
    1
)
_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, and the per-text offsets into them.

    A text with fewer than ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(*flatten(pc.ascii_lower(texts)))
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    )
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    shingles, _, offsets = hash_word_ngrams(
        Words(padded_hashes, padded_offsets), shingle_size
    )
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return shingles[unique_indices[:-1]].view(np.int64), np.searchsorted(
        unique_indices, offsets
    )


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compute a 128-bit fingerprint of each shingle set."""
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]


def compute_minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature of 32-bit values per set. The per-position match probability is the Jaccard similarity."""
    signatures = np.zeros((len(offsets) - 1, SIGNATURE_LENGTH), np.uint32)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    hashes = (shingles >> 32).astype(np.uint32)
    starts = offsets[nonempty_rows]
    permuted = np.empty_like(hashes)
    for i, multiplier in enumerate(_PERMUTATIONS):
        signatures[nonempty_rows, i] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return signatures


def cluster_by_sketch(
    sketches: np.ndarray, offsets: np.ndarray, min_matches: int
) -> np.ndarray:
    """Compare sketches pairwise within each group and cluster those that match in at least ``min_matches`` positions."""
    labels = rows = np.arange(len(sketches))
    group_end = offsets[1:][owners(offsets)]
    for distance in range(1, np.diff(offsets).max(initial=0)):
        rows = rows[rows + distance < group_end[rows]]
        candidates = rows[labels[rows] != labels[rows + distance]]
        match_counts = np.bitwise_count(
            (sketches[candidates] == sketches[candidates + distance]).view(np.uint64)
        ).sum(axis=1)
        matched_rows = candidates[match_counts >= min_matches]
        if len(matched_rows):
            labels = label_connected_components(
                len(labels), labels[matched_rows], labels[matched_rows + distance]
            )[labels]
    return labels


def meets_jaccard_threshold(
    intersection_size, left_size, right_size, threshold_percent: int
):
    """Check whether the Jaccard similarity is at least ``threshold_percent``, using exact integer arithmetic."""
    return 100 * intersection_size >= threshold_percent * (
        left_size + right_size - intersection_size
    )


def cluster_by_exact_jaccard(
    shingles: np.ndarray, offsets: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Cluster sets by exact pairwise Jaccard similarity, labelling each with the lowest index in its connected component."""
    sizes = np.diff(offsets)
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    set_ids = owners(offsets)[order]
    equals_previous = np.concatenate(
        [[False], sorted_shingles[1:] == sorted_shingles[:-1], [False]]
    )
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int32)
    num_columns = columns.max(initial=-1) + 1
    block_size = _MATRIX_CELLS // len(sizes)
    for start in range(0, num_columns, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        incidence = np.zeros(
            (len(sizes), min(block_size, num_columns - start)), np.float32
        )
        incidence[set_ids[block], columns[block] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    is_similar = np.triu(
        meets_jaccard_threshold(
            intersection_sizes.astype(np.int64),
            sizes[:, None],
            sizes,
            threshold_percent,
        ),
        1,
    )
    return label_connected_components(len(sizes), *np.nonzero(is_similar))
