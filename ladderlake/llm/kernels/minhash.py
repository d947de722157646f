"""Shingle sets, one-permutation MinHash signatures, and exact verification of candidate pairs."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from ladderlake.llm.kernels.hashing import combine, ngram_hashes, mix64, word_hashes
from ladderlake.llm.kernels.ragged import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    slice_by_weight,
    rebatch_by_size,
    split_words,
    sums,
    rebatch_by_group,
)

Batches = Iterable[pa.RecordBatch]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct `width`-word shingle hashes of each text. A shorter text is a single shingle."""
    words, lengths = split_words(pc.ascii_lower(texts))
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    offsets = lengths_to_offsets(padded_lengths)
    tokens = np.zeros(offsets[-1], np.uint64)
    tokens[concat_ranges(offsets[:-1], lengths)] = word_hashes(words)
    hashes = ngram_hashes(tokens, width)
    sorted_hashes = (
        np.sort(hashes[start : max(end - width + 1, start)])
        for start, end in pairwise(offsets.tolist())
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def with_shingles(batches: Batches, width: int) -> Batches:
    """Replace the `text` column with a `shingles` column containing each row's shingle set."""
    for batch in rebatch_by_size(batches):
        sets = shingle_sets(batch["text"], width)
        lists = to_list_array(
            np.concatenate(sets).view(np.int64),
            np.array([len(shingles) for shingles in sets]),
        )
        yield batch.drop_columns("text").append_column("shingles", lists)


def _bin_index(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Map each hash to one of `n_bins` equal-width bins."""
    return (((hashes >> np.uint64(32)) * np.uint64(n_bins)) >> np.uint64(32)).astype(
        np.int64
    )


def signatures(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Return each set's minimum hash per bin, using optimal densification (Shrivastava, 2017).

    An empty bin copies the first non-empty bin in its own random probe sequence, which is the same for all sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    cells = parent_indices(sizes) * n_bins + _bin_index(hashes, n_bins)
    is_min = run_starts(cells)
    values = np.zeros(len(sets) * n_bins, np.uint64)
    is_occupied = np.zeros(len(sets) * n_bins, bool)
    values[cells[is_min]], is_occupied[cells] = hashes[is_min], True
    empty_cells = np.flatnonzero(~is_occupied & np.repeat(sizes > 0, n_bins))
    bins = empty_cells % n_bins
    probe_seeds = np.arange(n_bins, dtype=np.uint64)
    while len(empty_cells):
        probe_seeds += np.uint64(n_bins)
        probed_cells = (
            empty_cells
            + (_bin_index(mix64(probe_seeds), n_bins) - np.arange(n_bins))[bins]
        )
        is_hit = is_occupied[probed_cells]
        values[empty_cells[is_hit]] = values[probed_cells[is_hit]]
        empty_cells = empty_cells[~is_hit]
        bins = bins[~is_hit]
    return values.reshape(len(sets), n_bins)


def sign_documents(
    batches: Batches, width: int, n_bands: int, band_rows: int
) -> Batches:
    """Yield the size and digest of each document's shingle set, and the LSH bucket for each band of its signature."""
    for input_batch in batches:
        for rows in slice_by_weight(
            pc.binary_length(input_batch["text"]).to_numpy() + 4 * n_bands * band_rows,
            SLICE_BYTES,
        ):
            batch = input_batch[rows]
            sets = shingle_sets(batch["text"], width)
            bands = signatures(sets, n_bands * band_rows).reshape(
                len(sets), band_rows, n_bands
            )
            buckets = np.tile(np.arange(n_bands, dtype=np.uint64), (len(sets), 1))
            for row in range(band_rows):
                buckets = combine(buckets, bands[:, row])
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int32()),
                    "n_shingles": np.array(
                        [len(shingles) for shingles in sets], np.int64
                    ),
                    "set_digest": pa.array(
                        [xxh3_128_digest(shingles) for shingles in sets], pa.binary()
                    ),
                    "buckets": to_list_array(
                        buckets.view(np.int64).ravel(), np.full(len(sets), n_bands)
                    ),
                }
            )


def _find_spanning_edges(
    sets: list[np.ndarray], is_guest: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the graph that links sets with a Jaccard similarity of at least `percent` percent.

    If any set is flagged `is_guest`, only edges involving a flagged set are considered. Each set in turn is the pivot
    and is compared with those outside its connected component. A set that shares too few shingles with all other
    sets combined cannot have an edge and is pruned up front.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_shared = np.bincount(codes)[codes] > 1
    codes = codes[is_shared]
    n_shared = sums(is_shared, sizes)
    offsets = lengths_to_offsets(n_shared)
    component = np.arange(len(sets))
    is_pending = 100 * n_shared >= percent * sizes
    in_pivot = np.zeros(len(encoded.dictionary), np.int32)
    for pivot in np.flatnonzero(
        is_pending & is_guest if is_guest.any() else is_pending
    ):
        is_pending[pivot] = False
        can_match = (100 + percent) * np.minimum(
            n_shared, n_shared[pivot]
        ) >= percent * (sizes + sizes[pivot])
        candidates = np.flatnonzero(
            is_pending & can_match & (component != component[pivot])
        )
        if not len(candidates):
            continue
        pivot_codes = codes[offsets[pivot] : offsets[pivot + 1]]
        counts = n_shared[candidates]
        in_pivot[pivot_codes] = 1
        overlap = np.add.reduceat(
            in_pivot[codes[concat_ranges(offsets[candidates], counts)]],
            lengths_to_offsets(counts)[:-1],
            dtype=int,
        )
        in_pivot[pivot_codes] = 0
        neighbors = candidates[
            100 * overlap >= percent * (sizes[candidates] + sizes[pivot] - overlap)
        ]
        merged_components, representative_idx = np.unique(
            component[neighbors], return_index=True
        )
        component[np.isin(component, merged_components)] = component[pivot]
        yield from ((pivot, neighbor) for neighbor in neighbors[representative_idx])


def confirm_links(batches: Batches, width: int, percent: int) -> Batches:
    """Yield edges between documents, verified against their full shingle sets. Input must be grouped by `tile`."""
    for batch in rebatch_by_group(batches, "tile"):
        sets, nodes = shingle_sets(batch["text"], width), batch["node"].to_numpy()
        is_guest = batch["is_guest"].to_numpy(zero_copy_only=False)
        tile_bounds = pairwise(
            [*np.flatnonzero(run_starts(batch["tile"].to_numpy())).tolist(), len(batch)]
        )
        edges = [
            (start + src, start + dst)
            for start, end in tile_bounds
            for src, dst in _find_spanning_edges(
                sets[start:end], is_guest[start:end], percent
            )
        ]
        endpoints = nodes[np.array(edges, np.int64).reshape(-1, 2)]
        yield pa.record_batch(
            {"node": endpoints.max(axis=1), "parent": endpoints.min(axis=1)}
        )
