"""Ragged arrays: variable-length sequences stored as a flat values array plus per-sequence lengths."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a kernel processes at a time. Bounds memory use regardless of Spark's batch size.
SLICE_BYTES = 2 * 1024**2


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each integer sequence. Empty sequences sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte length of each. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def split_texts(
    data: np.ndarray, lengths: np.ndarray, splits: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split the output of `flatten_bytes` at text boundaries and at the offsets in `splits`.

    Returns the pieces, the index of each piece's parent text, and each piece's start offset within that text.
    """
    offsets = lengths_to_offsets(lengths)
    splits = np.sort(np.concatenate([splits, offsets]), kind="stable")
    splits = splits[run_starts(splits)]
    text_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
    pieces = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return pieces, text_idx, splits[:-1] - offsets[text_idx]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    return flat.filter(is_word), sums(is_word, list_lengths(pieces))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total weight, excluding the last row, is at most `limit`."""
    starts = np.flatnonzero(run_starts(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_weight(pc.binary_length(texts).to_numpy(), limit)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about `limit` bytes in its `text` column."""
    return (
        batch[rows] for batch in batches for rows in text_slices(batch["text"], limit)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch like `rebatch_by_size`, but never split a group across batches. Rows must be sorted by `key`."""
    pending = []
    for batch in rebatch_by_size(batches, limit):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(np.flatnonzero(run_starts(combined[key].to_numpy()))[-1])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
