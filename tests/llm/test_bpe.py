import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from staytrace.llm import queries, token_ids
from staytrace.llm.bpe import Codec, Vocabulary, decode_documents, encode_documents
from staytrace.llm.token_ids import ID_TYPE, WordCache, vocabulary_file
from staytrace.llm.transducers import BpeTransducer, StreamingDecoder
from tests.llm.support import make_edge_case_rows, prose

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_CHARS = "as'tl. ,\n\r\t\x1c\x85\xa0  　éßà7²日🙂<|>"


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def unpack(ids):
    return np.frombuffer(ids, ID_TYPE).tolist()


@pytest.fixture(scope="module")
def codec():
    return Codec(Vocabulary.from_rank_file(vocabulary_file(queries.MULTILINGUAL_RANKS)))


@pytest.fixture(scope="module")
def library(codec):
    return build_tiktoken_encoding(codec.vocabulary)


@settings(max_examples=400)
@given(
    texts=st.lists(
        st.none() | st.text(EDGE_CASE_CHARS, max_size=30), min_size=1, max_size=4
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert list(map(unpack, ids.to_pylist())) == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [text or "" for text in texts]


@pytest.mark.parametrize("seed", range(40))
def test_transducer_handles_random_merge_order_and_full_transition_table(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    vocabulary = Vocabulary(
        BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    )
    transducer = BpeTransducer(vocabulary.ranks, max_transitions=10)
    reference = build_tiktoken_encoding(vocabulary)
    for text in ("".join(rng.choices("ab", k=length)) for length in range(1, 40)):
        assert unpack(transducer.encode(text.encode())) == reference.encode_ordinary(
            text
        )


@pytest.mark.parametrize(
    "piece",
    [b"a" * 20_000, prose(1, 4000).replace(" ", "").encode()],
    ids=["run", "letters"],
)
def test_stream_emits_tokens_with_bounded_lookahead(codec, library, piece):
    bytes_emitted = 0
    for bytes_read, ids in enumerate(
        BpeTransducer(codec.vocabulary.ranks).stream(piece)
    ):
        bytes_emitted += len(library.decode_bytes(unpack(ids)))
        assert bytes_read - bytes_emitted < 64
    assert bytes_emitted == len(piece)


def test_tokenization_matches_tiktoken_across_unicode_planes(codec, library):
    recently_assigned = [0x558, 0xA7CE, 0x11DE0, 0x323B0]
    code_points = [
        cp
        for cp in (*recently_assigned, *range(0x80, 0x110000, 101))
        if not 0xD800 <= cp < 0xE000
    ]
    texts = [f"{chr(cp)}'s 1{chr(cp)} a" for cp in code_points]
    assert list(map(unpack, codec.encode(pa.array(texts)).to_pylist())) == list(
        map(library.encode_ordinary, texts)
    )


@pytest.mark.parametrize(
    "pattern", [r"\S+\s*|\s+", r"(\w)+(,)?|\W"], ids=["plain", "with groups"]
)
def test_supports_custom_pretokenization_pattern(codec, pattern):
    vocabulary = Vocabulary(codec.vocabulary.ranks, pattern)
    text = "one, two  three.\n"
    (ids,) = Codec(vocabulary).encode(pa.array([text])).to_pylist()
    assert unpack(ids) == build_tiktoken_encoding(vocabulary).encode_ordinary(text)


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        token_ids,
        "hash_spans",
        lambda data, starts, lengths: np.ones(len(starts), np.uint64),
    )
    cache = WordCache(lambda words: [word.upper() for word in words])
    for text in ("a b a", "", "b c, a"):
        assert cache.encode(pa.array([text])).to_pylist() == [text.upper().encode()]


def test_word_cache_resets_when_full():
    cache = WordCache(lambda words: [word.upper() for word in words], cache_bytes=1)
    for text in ("a b a", "b c, a"):
        assert cache.encode(pa.array([text])).to_pylist() == [text.upper().encode()]


@given(
    st.lists(
        st.sampled_from(
            b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf1\xf4\xf5"
        ),
        max_size=12,
    )
)
def test_invalid_utf8_decoding_matches_python(ids):
    assert "".join(StreamingDecoder(BYTE_RANKS).stream(ids)) == bytes(ids).decode(
        errors="replace"
    )


def test_decoder_buffers_incomplete_multibyte_character():
    assert list(StreamingDecoder(BYTE_RANKS).stream([*"€".encode(), 999])) == [
        "",
        "",
        "€",
        "�",
        "",
    ]


def test_handles_edge_case_rows_and_empty_input(odd, nothing, codec, library):
    rows = decode_documents(
        encode_documents(odd, codec.vocabulary), codec.vocabulary
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        expected = library.encode_ordinary(row.text or "")
        assert (unpack(row.ids), row.n_tokens, row.decoded) == (
            expected,
            len(expected),
            row.text or "",
        )
    assert encode_documents(nothing, codec.vocabulary).collect() == []


def test_corpus_digests_match_reference(spark, typical, corpus, library):
    for row in queries.bpe_round_trip(spark, typical).join(corpus, "doc_id").collect():
        ids = np.array(library.encode_ordinary(row.text), ID_TYPE)
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
