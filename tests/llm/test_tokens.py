"""Test byte-level BPE encoding and token counts against the reference tokenizer libraries."""

import base64
import codecs
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ladderlake.llm.byte_bpe import SPLIT_PATTERN, decode, encode, load_codec
from ladderlake.llm.corpus import tokenizer_file
from ladderlake.llm.kernels.transducer import Transducer, Utf8StreamDecoder
from ladderlake.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from ladderlake.llm.token_counts import count_tokens, load_counter
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aaeinst  \n\t'.-=01",
    "the",
    "ing",
    "'ll",
    "'S",
    "É",
    "é",
    "İ",
    "Σ",
    "ß",
    "日本",
    "😀",
    " ",
    "\x1c",
]
SPECIAL_TOKEN_TEXTS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS + SPECIAL_TOKEN_TEXTS), max_size=40).map(
        "".join
    ),
    min_size=1,
    max_size=5,
)
LONG_PIECES = [
    "".join(random.Random(1).choices(letters, k=20_000))
    for letters in ("etaoinshr", "-=", "01", "ab")
]


def load_mergeable_ranks(name: str) -> dict[bytes, int]:
    entries = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_tiktoken_encoding(name: str = BYTE_VOCABULARY) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=load_mergeable_ranks(name),
        special_tokens={},
    )


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, "byte_bpe_multi_50k.tiktoken"])
def either_vocabulary(request):
    return load_codec(tokenizer_file(request.param)), build_tiktoken_encoding(
        request.param
    )


@pytest.fixture(scope="module")
def codec():
    return load_codec(tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def counter():
    return load_counter(tokenizer_file(WORD_VOCABULARY))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None)
@given(TEXTS)
def test_transducer_token_ids_match_tiktoken(either_vocabulary, texts):
    bpe_codec, reference = either_vocabulary
    token_ids = bpe_codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == reference.encode_ordinary_batch(
        texts, num_threads=1
    )
    assert bpe_codec.decode(token_ids) == texts


def test_lookahead_is_bounded_on_long_pieces_and_cache_eviction_preserves_output():
    transducer = Transducer(load_mergeable_ranks(BYTE_VOCABULARY), most_arcs=50)
    reference = build_tiktoken_encoding()
    for long_piece in [*LONG_PIECES, "-" * 5000]:
        pieces = [long_piece, *(long_piece[pos : 2 * pos] for pos in range(1, 150))]
        assert transducer.encode(
            pa.array(pieces)
        ).to_pylist() == reference.encode_ordinary_batch(pieces, num_threads=1)
        assert transducer.lookahead < 300


@given(
    st.lists(
        st.lists(st.sampled_from(b"A\x80\x9f\xbf\xc3\xe2\xed\xf0\xff"), max_size=4).map(
            bytes
        )
    )
)
def test_utf8_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join([*map(decoder.feed, chunks), decoder.close()]) == codecs.decode(
        b"".join(chunks), errors="replace"
    )


def test_decode_stream_emits_character_on_its_last_token(codec):
    assert list(
        codec.decode_stream(build_tiktoken_encoding().encode_ordinary("a😀"))
    ) == ["a", "", "😀", ""]


def test_edge_case_rows_round_trip(spark, codec):
    encoded_df = encode(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows()), "token_ids"
        ),
        codec,
    )
    result = decode(encoded_df, codec).collect()
    reference = build_tiktoken_encoding()
    assert [row.token_ids for row in result] == [
        reference.encode_ordinary(text or "") for _, text in make_edge_case_rows()
    ]
    assert all(row.decoded_text == (row.text or "") for row in result)
    assert preserves_conflicting_columns(result)


def test_invalid_token_ids_decode_to_replacement_characters(spark, codec):
    partial_char_ids = build_tiktoken_encoding().encode_ordinary("😀")[:1]
    tokens_df = make_documents_df(
        spark,
        zip([None, [64, -1, None, 10**6], partial_char_ids, [64]]),
        "token_ids array<int>",
    )
    assert [row.decoded_text for row in decode(tokens_df, codec).collect()] == [
        "",
        "a���",
        "�",
        "a",
    ]


@settings(deadline=None)
@given(TEXTS)
def test_vectorized_bpe_counts_match_reference_tokenizer(counter, library_count, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_handles_characters_classified_differently_across_unicode_versions(
    codec, counter, library_count
):
    texts = [
        f"the{char}'s 1{char}2 {char}. e{char}\u0301"
        for char in "\u088f\ua7cb\ua7dc\u1df9\U00011de0\U000323b0"
    ]
    assert codec.encode(
        pa.array(texts)
    ).to_pylist() == build_tiktoken_encoding().encode_ordinary_batch(
        texts, num_threads=1
    )
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_count_tokens_handles_edge_cases_and_long_pieces(spark, counter, library_count):
    rows = [*make_edge_case_rows(), *enumerate(LONG_PIECES)]
    result = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows), "n_tokens"), counter
    ).collect()
    assert [row.n_tokens for row in result] == [library_count(text) for _, text in rows]
    assert preserves_conflicting_columns(result)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        load_counter(tokenizer_file("byte_bpe_50k.json"))


def test_handles_empty_input(spark, codec, counter):
    docs_df = make_documents_df(spark, [])
    assert (
        decode(encode(docs_df, codec), codec).collect()
        == count_tokens(docs_df, counter).collect()
        == []
    )
