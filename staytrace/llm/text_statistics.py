"""Text statistics that measure length, noise and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staytrace.llm.arrays import (
    Words,
    count_per_row,
    flatten,
    is_whitespace,
    owners,
    split_words,
    hash_word_ngrams,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Compute the ``SCHEMA`` columns over each full text, with all zeros for null. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.
    """
    data, offsets = flatten(texts)
    words = split_words(data, offsets)
    char_counts = pc.utf8_length(texts).fill_null(0).to_numpy()
    return [
        np.diff(words.offsets),
        char_counts - count_per_row(is_whitespace(data), offsets),
        count_bytes(data, offsets, SYMBOLS),
        np.array(
            [
                _count_duplicate_lines(data[start:end].tobytes())
                for start, end in zip(offsets, offsets[1:])
            ]
        ),
        _count_repeated_words(words),
    ]


def count_bytes(
    data: np.ndarray, offsets: np.ndarray, target_bytes: bytes
) -> np.ndarray:
    """Count the bytes in each row that appear in ``target_bytes``."""
    mask = data.tobytes().translate(bytes(byte in target_bytes for byte in range(256)))
    return count_per_row(np.frombuffer(mask, bool), offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, ngram_starts, offsets = hash_word_ngrams(words, REPEAT_WINDOW)
    row_salted_hashes = hashes + owners(offsets).astype(np.uint64)
    sorted_hashes = np.sort(row_salted_hashes)
    is_repeated = pc.is_in(
        row_salted_hashes,
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    ngram_starts = ngram_starts[is_repeated.to_numpy(zero_copy_only=False)]
    in_repeated_ngram = np.zeros(len(words.hashes), bool)
    for shift in range(REPEAT_WINDOW):
        in_repeated_ngram[ngram_starts + shift] = True
    return count_per_row(in_repeated_ngram, words.offsets)
