"""Executor-side functions for the peer search: compute Z-order keys and find nearest neighbours along a curve."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Each curve covers a grid of 2**32 cells per axis, with cells much finer than a factor's three-decimal precision.
_CELLS_PER_UNIT = 2**14


def _profile_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["profile"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _z_order_keys(points: np.ndarray, seed: int) -> pa.Array:
    """Return binary sort keys for the points on a randomly rotated and shifted Z-order curve."""
    n_points, n_axes = points.shape
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(n_axes, n_axes)))
    cells = points @ rotation * _CELLS_PER_UNIT + rng.uniform(2**30, 3 * 2**30, n_axes)
    bits = np.unpackbits(
        cells.clip(0, 2**32 - 1)
        .astype(">u4")
        .view(np.uint8)
        .reshape(n_points, n_axes, 4),
        axis=2,
    )
    interleaved = np.packbits(bits.transpose(0, 2, 1).reshape(n_points, -1), axis=1)
    return pa.Array.from_buffers(
        pa.binary(4 * n_axes), n_points, [None, pa.py_buffer(interleaved)]
    ).cast(pa.binary())


def place_on_curves(n_curves: int, batches: Batches) -> Batches:
    """Emit each row once per curve, adding the `curve` index and the row's Z-order key as `place`."""
    for batch in filter(len, batches):
        for curve in range(n_curves):
            curve_batch = batch.append_column(
                "curve", pa.array(np.full(batch.num_rows, curve, np.int32))
            )
            yield curve_batch.append_column(
                "place", _z_order_keys(_profile_matrix(batch), curve)
            )


def nearest_in_segment(table: pa.Table, length: int, k: int, radius: int) -> pa.Table:
    """Find the `k` nearest neighbours of each of a segment's `length` rows, searching at least `radius` rows each way.

    Overlap rows from adjacent segments are used only as candidates.
    """
    (segment,) = table.sort_by("step").combine_chunks().to_batches()
    start, stop = np.searchsorted(
        segment["step"].to_numpy() // length,
        segment["stretch"][0].as_py() + np.arange(2),
    )
    points = _profile_matrix(segment)
    k = min(k, segment.num_rows - 1)
    nearest = np.empty((stop - start, k), np.int64)
    for chunk_start in range(start, stop, radius):
        chunk_stop = min(chunk_start + radius, stop)
        window_start = max(chunk_start - radius, 0)
        # Centre the points to keep the expanded form of the squared distance numerically stable.
        window = (
            points[window_start : chunk_stop + radius]
            - points[(chunk_start + chunk_stop) // 2]
        )
        query_indices = np.arange(chunk_start, chunk_stop) - window_start
        rows = np.arange(chunk_stop - chunk_start)
        partial_distances = -2 * window[query_indices] @ window.T
        partial_distances += (window**2).sum(axis=1)
        selected = query_indices
        for rank in range(k):
            partial_distances[rows, selected] = np.inf
            selected = partial_distances.argmin(axis=1)
            nearest[chunk_start - start : chunk_stop - start, rank] = (
                selected + window_start
            )
    distances = np.linalg.norm(points[nearest] - points[start:stop, None], axis=2)
    peer_names = segment["country"].take(nearest.ravel())
    peers = pa.StructArray.from_arrays(
        [distances.ravel(), peer_names], ["distance", "peer"]
    )
    peer_lists = pa.ListArray.from_arrays(k * np.arange(len(nearest) + 1), peers)
    return pa.table([segment["country"][start:stop], peer_lists], ["country", "peers"])
