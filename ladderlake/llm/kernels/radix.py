"""Suffix bucketing and depth-limited radix sort.

Adjacent suffixes in the same bucket are shuffled as one segment: `text` holds the bytes their windows cover, and
`start` is its byte offset in the document. `copies` is the segment's occurrence count; its location only matters when
that count is 1.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from ladderlake.llm.kernels import spans
from ladderlake.llm.kernels.hashing import winnow
from ladderlake.llm.kernels.ragged import (
    SLICE_BYTES,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    run_starts,
    slice_by_weight,
    rebatch_by_size,
    text_slices,
    rebatch_by_group,
)

Batches = Iterable[pa.RecordBatch]

# Approximate number of segment bytes per sort, small enough to keep the radix passes in the CPU cache.
_SORT_BYTES = 256 * 1024


def bucket_census(batches: Batches, depth: int, gram: int) -> Batches:
    """Yield each batch's suffix buckets, with their segment count and the suffix range of one sample segment."""
    for batch in rebatch_by_size(batches):
        runs = winnow(*flatten_bytes(batch["text"]), depth, gram)
        buckets, sample_idx, counts = np.unique(
            runs.anchor_hash, return_index=True, return_counts=True
        )
        columns = {
            name: batch[name].take(runs.text[sample_idx]) for name in ("id", "digest")
        }
        columns |= {
            "start": runs.start[sample_idx].astype(np.int32),
            "stop": runs.stop[sample_idx].astype(np.int32),
        }
        yield pa.record_batch(columns | {"bucket": buckets, "copies": counts})


def deal_stretches(batches: Batches, depth: int, gram: int) -> Batches:
    """Split and bucket segments by n-grams of `gram` bytes, deduplicating locally before the shuffle."""
    for batch in rebatch_by_size(batches):
        data, lengths = flatten_bytes(batch["text"])
        runs, data = winnow(data, lengths, depth, gram), data.tobytes()
        starts = lengths_to_offsets(lengths)[runs.text] + runs.start
        sizes = runs.stop - runs.start + depth - 1
        for chunk in slice_by_weight(sizes, SLICE_BYTES):
            bounds = zip(
                starts[chunk].tolist(), (starts[chunk] + sizes[chunk]).tolist()
            )
            encoded = pa.array(
                [data[start:stop] for start, stop in bounds], batch["text"].type
            ).dictionary_encode()
            codes = encoded.indices.to_numpy()
            sample_idx = chunk.start + np.unique(codes, return_index=True)[1]
            row_idx = runs.text[sample_idx]
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_idx),
                    "digest": batch["digest"].take(row_idx),
                    "start": (
                        batch["start"].to_numpy()[row_idx] + runs.start[sample_idx]
                    ).astype(np.int32),
                    "text": encoded.dictionary,
                    "copies": np.bincount(
                        codes, batch["copies"].to_numpy()[runs.text[chunk]]
                    ).astype(np.int64),
                    "bucket": runs.anchor_hash[sample_idx],
                }
            )


def _unresolved_ranges(batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    rows, starts, segments = [], [], []
    for row, (text, unique_spans) in enumerate(
        zip(batch["text"].to_pylist(), spans.from_arrow(batch["unique"]))
    ):
        for start, stop in zip(*spans.gaps(*unique_spans, len(text) - depth + 1)):
            rows.append(row)
            starts.append(start)
            segments.append(text[start : stop + depth - 1])
    columns = {
        name: batch[name].take(np.array(rows, np.int64)) for name in ("id", "digest")
    }
    columns |= {
        "start": np.array(starts, np.int32),
        "text": pa.array(segments, batch["text"].type),
    }
    return pa.record_batch(columns | {"copies": np.ones(len(rows), np.int64)})


def deal_documents(batches: Batches, depth: int, gram: int) -> Batches:
    """Return bucketed segments for all suffixes not yet marked `unique`."""
    return deal_stretches(
        (_unresolved_ranges(batch, depth) for batch in rebatch_by_size(batches)),
        depth,
        gram,
    )


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Radix sort each group's suffixes by their first `depth` bytes and return those still tied, in sorted order.

    Each pass sorts by the next digit within the groups formed by earlier digits, then drops singleton groups.
    A digit is as many bytes as fit in a 64-bit key alongside the group id.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    prefixes = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    groups, offset = groups.astype(np.uint64), 0
    while offset < depth and len(suffixes):
        width = min((63 - int(groups[-1]).bit_length()) // 8, depth - offset)
        keys = (groups << np.uint64(8 * width)) | (
            prefixes[offset:][suffixes] >> np.uint64(64 - 8 * width)
        )
        order = np.argsort(keys, kind="stable")
        is_start = run_starts(keys[order])
        is_tied = ~(is_start & np.append(is_start[1:], True))
        suffixes = suffixes[order[is_tied]]
        groups = np.cumsum(is_start[is_tied], dtype=np.uint64)
        offset = offset + width
    return suffixes


def unique_suffixes(batches: Batches, depth: int) -> Batches:
    """Yield the ranges of suffixes whose window occurs exactly once. Input segments must be grouped by bucket."""
    for batch in rebatch_by_group(batches, "bucket", _SORT_BYTES):
        data, lengths = flatten_bytes(batch["text"])
        offsets = lengths_to_offsets(lengths)[:-1]
        is_singleton = batch["copies"].to_numpy() == 1
        bucket_ids = np.cumsum(run_starts(batch["bucket"].to_numpy()))
        # Skip buckets in which every segment is duplicated: none of their suffixes can be unique.
        counts = np.where(
            np.isin(bucket_ids, bucket_ids[is_singleton]), lengths - depth + 1, 0
        )
        suffixes = concat_ranges(offsets, counts)
        is_unique = np.zeros(len(data), bool)
        is_unique[suffixes] = np.repeat(is_singleton, counts)
        is_unique[
            find_tied_suffixes(data, suffixes, np.repeat(bucket_ids, counts), depth)
        ] = False
        is_boundary = run_starts(is_unique)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        starts = bounds[is_unique[bounds]]
        stops = np.append(bounds[1:], len(data))[is_unique[bounds]]
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        shift = batch["start"].to_numpy()[row_idx] - offsets[row_idx]
        span_columns = {
            "start": (starts + shift).astype(np.int32),
            "stop": (stops + shift).astype(np.int32),
        }
        yield pa.record_batch(
            {name: batch[name].take(row_idx) for name in ("id", "digest")}
            | span_columns
        )


def remove_repeats(
    texts: pa.Array, unique_spans: pa.Array, depth: int
) -> Iterator[pa.Array]:
    """Remove from each text the `depth`-byte windows of all suffixes outside `unique_spans`."""
    for rows in text_slices(texts):
        data, repeats = texts[rows].to_pylist(), []
        for text, row_spans in zip(data, spans.from_arrow(unique_spans[rows])):
            starts, stops = spans.gaps(*row_spans, len(text) - depth + 1)
            repeats.append(spans.merge_spans(starts, stops + depth - 1))
        yield to_struct_array(
            kept_bytes=pa.array(
                [
                    spans.remove_spans(text, *ranges)
                    for text, ranges in zip(data, repeats)
                ],
                texts.type,
            ),
            repeats=spans.to_arrow(repeats),
            n_bytes=np.array([len(text) for text in data], np.int64),
            n_removed=np.array(
                [(stops - starts).sum() for starts, stops in repeats], np.int64
            ),
        )
