"""Star contraction of a subgraph, preserving its connected components."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = [
        batch[column].to_numpy() for column in ("node", "parent") for batch in batches
    ]
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})


def contract(
    batches: Iterable[pa.RecordBatch], most_links: int
) -> Iterable[pa.RecordBatch]:
    """Link each node directly to the smallest node it can reach within a chunk of about `most_links` edges."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= most_links:
            yield _contract_to_stars(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _contract_to_stars(buffer)
