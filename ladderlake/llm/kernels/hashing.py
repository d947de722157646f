"""64-bit word and n-gram hashing, and winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

from ladderlake.llm.kernels.ragged import lengths_to_offsets, run_starts

# The two multipliers of the SplitMix64 generator.
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)
_LOW_32_MASK = np.uint64(2**32 - 1)
_HALF_BITS = np.uint64(32)
# Number of windows winnowed per block, sized to keep the working arrays in the CPU cache.
_BLOCK_SIZE = 2**15


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into order-sensitive hashes."""
    mixed = first * _FIRST_FACTOR
    mixed ^= mixed >> _HALF_BITS
    mixed += second
    return mixed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    mixed = combine(values, _SECOND_FACTOR) * _SECOND_FACTOR
    return mixed ^ (mixed >> _HALF_BITS)


def word_hashes(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    return hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )[encoded.indices.to_numpy()]


def _rolling_reduce(values: np.ndarray, window_size: int, reduce_fn) -> np.ndarray:
    """Reduce each sliding window of `window_size` values by doubling. The combined sub-windows may overlap."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = reduce_fn(values[:-step], values[step:])
        width = width + step
    return values


def ngram_hashes(tokens: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` consecutive tokens."""
    return mix64(
        _rolling_reduce(tokens.astype(np.uint64, copy=False), ngram_size, combine)
    )


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. Positions are token offsets from the start of the text."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    anchor_hash: np.ndarray


def _anchor_changes(
    tokens: np.ndarray, base: int, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    hashes = ngram_hashes(tokens[base : base + _BLOCK_SIZE + window - 1], gram)
    sort_keys = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _rolling_reduce(sort_keys, window - gram + 1, np.minimum)
    changes = np.flatnonzero(run_starts(min_keys))
    anchors = (min_keys[changes] & _LOW_32_MASK).astype(np.int64)
    return base + changes, base + anchors, hashes[anchors].view(np.int64)


def winnow(
    tokens: np.ndarray, lengths: np.ndarray, window: int, gram: int
) -> AnchorRuns:
    """Select an anchor for each window of each text: the leftmost n-gram of `gram` tokens with the minimum hash.

    The selection depends only on the window's contents, so identical windows have the same anchor at the same offset.
    """
    blocks = [
        _anchor_changes(tokens, base, window, gram)
        for base in range(0, len(tokens) - window + 1, _BLOCK_SIZE)
    ]
    if not blocks:
        return AnchorRuns(*np.empty((5, 0), np.int64))
    changes, anchors, hashes = map(np.concatenate, zip(*blocks))
    offsets = lengths_to_offsets(lengths)
    starts = np.sort(
        np.concatenate([changes[run_starts(anchors)], offsets[:-1][lengths > 0]])
    )
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(tokens)), offsets[text_idx + 1] - window + 1
    )
    is_nonempty = starts < stops
    text_idx = text_idx[is_nonempty]
    starts = starts[is_nonempty]
    stops = stops[is_nonempty]
    change_idx = np.searchsorted(changes, starts, "right") - 1
    base = offsets[text_idx]
    return AnchorRuns(
        text_idx,
        starts - base,
        stops - base,
        anchors[change_idx] - base,
        hashes[change_idx],
    )
