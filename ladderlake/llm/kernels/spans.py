"""Half-open intervals within a text, stored as parallel arrays of start and stop offsets."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ladderlake.llm.kernels.ragged import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    to_struct_array,
)

Spans = tuple[np.ndarray, np.ndarray]
SPANS_TYPE = "array<struct<start: int, stop: int>>"


def from_arrow(lists: pa.ListArray) -> Iterator[Spans]:
    """Yield the spans of each row. Null rows yield empty arrays."""
    starts, stops = (field.to_numpy() for field in lists.flatten().flatten())
    return (
        (starts[low:high], stops[low:high])
        for low, high in pairwise(lengths_to_offsets(list_lengths(lists)).tolist())
    )


def to_arrow(rows: Sequence[Spans]) -> pa.ListArray:
    starts, stops = (np.concatenate(bounds).astype(np.int32) for bounds in zip(*rows))
    return to_list_array(
        to_struct_array(start=starts, stop=stops),
        np.array([len(row[0]) for row in rows]),
    )


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    if len(starts) < 2:
        return starts, stops
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.concatenate([[True], starts[1:] > stops[:-1], [True]])
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def gaps(starts: np.ndarray, stops: np.ndarray, length: int) -> Spans:
    """Return the complement of the given spans within `[0, length)`, as maximal spans."""
    gap_starts = np.concatenate([[0], np.sort(stops)])
    gap_stops = np.concatenate([np.sort(starts), [length]])
    return gap_starts[gap_starts < gap_stops], gap_stops[gap_starts < gap_stops]


def remove_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    return (
        b"".join(
            data[start:stop] for start, stop in zip(*gaps(starts, stops, len(data)))
        )
        if len(starts)
        else data
    )
