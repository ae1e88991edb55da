import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staytrace.llm import packing, queries
from staytrace.llm.packing import (
    assemble_sequences,
    chunk_documents,
    first_fit,
    pack_chunks,
    tokenize,
)
from staytrace.llm.token_ids import ID_TYPE, vocabulary_file
from tests.llm.support import to_multiset, documents, create_dataframe, prose
from tests.llm.test_bpe import EDGE_CASE_CHARS, unpack


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(vocabulary_file(queries.TRAINING_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def cached_tokenizer():
    return packing._Tokenizer(
        vocabulary_file(queries.TRAINING_TOKENIZER).read_text(encoding="utf-8")
    )


def count_tokens_per_sequence(chunks, capacity=1024):
    """Return each sequence's token count, asserting that its chunks are contiguous from 0 and within capacity."""
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert all(count <= capacity for count in token_counts.values())
    return token_counts


def assert_tokens_preserved(chunks, docs_df, reference_tokenizer):
    expected = []
    for doc_id, text in docs_df.select("doc_id", "text").collect():
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            ID_TYPE,
        )
        doc_chunks = [
            (start, ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        ]
        expected += [
            (doc_id, start, len(tokens), zlib.crc32(tokens), len(ids))
            for start, tokens in doc_chunks
        ]
    assert to_multiset(chunk[:5] for chunk in chunks) == to_multiset(expected)


@given(st.lists(st.integers(1, 10), max_size=40))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 10)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 10))) == expected


@settings(max_examples=300)
@given(
    texts=st.lists(
        st.text(EDGE_CASE_CHARS, max_size=30) | st.just("a <|endoftext|>"),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_preserves_token_ids(cached_tokenizer, library, texts):
    assert cached_tokenizer._word_cache
    actual = list(map(unpack, cached_tokenizer.encode(pa.array(texts)).to_pylist()))
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    tokenizer_path = vocabulary_file("word_bpe_49k.json")
    text = "Two  WORDS, here."
    (row,) = tokenize(documents(spark, [text]), tokenizer_path, end_id=7).collect()
    assert unpack(row.ids) == [
        *Tokenizer.from_file(str(tokenizer_path))
        .encode(text, add_special_tokens=False)
        .ids,
        7,
    ]


def test_packs_all_corpus_tokens_with_minimal_padding(spark, typical, corpus, library):
    chunks = queries.packed_sequences(spark, typical).collect()
    assert_tokens_preserved(chunks, corpus, library)
    assert np.mean(list(count_tokens_per_sequence(chunks).values())) > 0.99 * 1024


def test_handles_edge_case_rows_and_empty_input(odd, nothing, library):
    chunks = queries.packing_layout(odd).collect()
    assert_tokens_preserved(chunks, odd, library)
    count_tokens_per_sequence(chunks)
    assert queries.packing_layout(nothing).collect() == []


def test_duplicate_rows_are_distributed_across_groups(spark):
    chunks = pack_chunks(
        create_dataframe(
            spark, [(1, 0, 3)] * 900, "doc_id long, start long, length long"
        ),
        9,
        50,
    ).collect()
    assert sum(count_tokens_per_sequence(chunks, 9).values()) == 2700
    assert (
        max(
            Counter(
                chunk.sequence_id >> packing._SEQUENCE_BITS for chunk in chunks
            ).values()
        )
        <= 100
    )


def test_layout_depends_on_the_seed_and_not_on_partitioning(spark):
    chunks_df = create_dataframe(
        spark,
        [(n, 0, n % 9 + 1) for n in range(300)],
        "doc_id long, start long, length long",
    )
    layout = to_multiset(pack_chunks(chunks_df, 10, 40))
    assert (
        layout
        == to_multiset(pack_chunks(chunks_df.repartition(5), 10, 40))
        != to_multiset(pack_chunks(chunks_df, 10, 40, seed=1))
    )


def test_assembled_sequences_contain_chunks_and_padding(spark):
    docs_df = documents(spark, [prose(seed, seed) for seed in range(30)])
    packed_df = pack_chunks(
        chunk_documents(
            tokenize(docs_df, vocabulary_file(queries.TRAINING_TOKENIZER), 0), 32
        ),
        32,
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: unpack(row.ids)
        for row in assemble_sequences(packed_df, 9, 32).collect()
    }
    for chunk in chunks:
        assert sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ] == unpack(chunk.ids)
    assert all(
        sequences[sequence_id][end:] == [9] * (32 - end)
        for sequence_id, end in count_tokens_per_sequence(chunks, 32).items()
    )
