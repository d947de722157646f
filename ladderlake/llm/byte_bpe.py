"""Encode documents into byte-level BPE token ids, and decode ids back into text.

Rows are processed independently with no shuffle, so document ids may be null or duplicated. The fixed-size vocabulary
is loaded on the driver and broadcast; each worker process builds only the part of the transducer that its texts need.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from ladderlake.llm.corpus import text_or_empty, with_struct_fields
from ladderlake.llm.kernels.ragged import (
    SLICE_BYTES,
    list_lengths,
    to_struct_array,
    slice_by_weight,
    text_slices,
)
from ladderlake.llm.kernels.transducer import Codec
from ladderlake.llm.steps import broadcast_vocabulary

# Pre-tokenization regex used by the GPT-2 family of tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_codec(path: str, pattern: str = SPLIT_PATTERN) -> Codec:
    """Load a codec from a rank file with one base64-encoded token and its rank per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return Codec(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode(docs: DataFrame, codec: Codec, round_trip: bool = False) -> DataFrame:
    """Add `token_ids` for each full text. If `round_trip` is set, also decode the ids into `decoded_text`.

    Null or empty text produces no ids. Special tokens are not recognized and are encoded as ordinary text. Ties
    between pairs are broken by merging the leftmost first.
    """
    broadcast_codec = broadcast_vocabulary(docs.sparkSession, codec)

    @arrow_udf("token_ids array<int>" + ", decoded_text string" * round_trip)
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                ids = broadcast_codec.value.encode(texts[row_slice])
                decoded = (
                    {
                        "decoded_text": pa.array(
                            broadcast_codec.value.decode(ids), texts.type
                        )
                    }
                    if round_trip
                    else {}
                )
                yield to_struct_array(token_ids=ids, **decoded)

    return with_struct_fields(docs, encode_batches(text_or_empty()))


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Decode the `token_ids` column into a `decoded_text` column.

    A null array decodes to an empty string. Null or unknown ids and invalid byte sequences become U+FFFD.
    """
    broadcast_codec = broadcast_vocabulary(df.sparkSession, codec)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in batches:
            for row_slice in slice_by_weight(list_lengths(sequences), SLICE_BYTES // 4):
                yield pa.array(
                    broadcast_codec.value.decode(sequences[row_slice]), pa.string()
                )

    return df.withColumn(
        "decoded_text", decode_batches(col("token_ids").cast("array<long>"))
    )
