"""Count the tokens in each document without materializing them."""

import json
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ladderlake.llm.corpus import text_or_empty
from ladderlake.llm.kernels.merging import Merges, TokenCounter
from ladderlake.llm.kernels.ragged import SLICE_BYTES, text_slices
from ladderlake.llm.steps import broadcast_vocabulary


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 maps to itself, the rest sequentially from U+0100."""
    fallback_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def load_counter(path: str) -> TokenCounter:
    """Load a counter from a tokenizer JSON file. Only lowercasing BPE with an end-of-word suffix is accepted."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    steps = [
        step["type"]
        for step in [
            *(config.get("normalizer") or {}).get("normalizers", []),
            *pre_tokenizers,
        ]
    ]
    if steps != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or not model.get(
        "end_of_word_suffix"
    ):
        raise ValueError(f"{path} is not a lower-casing BPE tokenizer with word ends")
    vocab = model["vocab"]
    merge_pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return TokenCounter(
        Merges(
            *zip(
                *(
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in merge_pairs
                )
            )
        ),
        inner=[vocab[char] for char in _bytes_to_unicode()],
        final=[
            vocab[char + model["end_of_word_suffix"]] for char in _bytes_to_unicode()
        ],
        pattern=pre_tokenizers[0]["pattern"]["Regex"],
        specials=[token["content"] for token in config["added_tokens"]],
    )


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, excluding BOS and EOS tokens.

    Rows are processed independently with no shuffle, so ids may be null or duplicated. A null, empty or blank text has
    0 tokens. Identical pairs are merged left to right. The fixed-size vocabulary is broadcast.
    """
    broadcast_counter = broadcast_vocabulary(docs.sparkSession, counter)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, 2 * SLICE_BYTES):
                yield pa.array(broadcast_counter.value.count(texts[row_slice]))

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty()))
