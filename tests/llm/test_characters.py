"""Check every code point against the tokenizer libraries' Unicode tables, to detect version drift on either side."""

import sys
import unicodedata

import pytest
import regex
import tiktoken
from tokenizers import Regex, normalizers, pre_tokenizers

from ladderlake.llm.kernels.characters import normalize_and_lowercase, pretokenize

SURROGATES = range(0xD800, 0xE000)


@pytest.fixture(scope="module")
def all_characters() -> str:
    return "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point not in SURROGATES
    )


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tokenizer_libraries(all_characters, pattern):
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
    matched_chars = set(
        "".join(pretokenize([all_characters], regex.compile(pattern))[0])
    )
    assert not matched_chars ^ set(
        encoding.decode(encoding.encode_ordinary(all_characters))
    )
    assert not matched_chars ^ set(
        "".join(piece for piece, _ in splitter.pre_tokenize_str(all_characters))
    )


def test_nfc_and_lowercasing_match_tokenizers_library(all_characters):
    assigned_chars = regex.findall(r"[^\p{Cn}\p{Co}\n]", all_characters)
    decomposed_chars = [
        unicodedata.normalize("NFD", char)
        for char in assigned_chars
        if unicodedata.decomposition(char)
    ]
    out_of_order_marks = [
        f"aͅ{mark}̴́" for mark in assigned_chars if unicodedata.combining(mark)
    ]
    text = "\n".join([*assigned_chars, *decomposed_chars, *out_of_order_marks])
    expected_text = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str(text)
    pairs = zip(
        normalize_and_lowercase(text).split("\n"),
        expected_text.split("\n"),
        strict=True,
    )
    assert [
        (actual, expected) for actual, expected in pairs if actual != expected
    ] == []
