"""Executor-side k-means steps that process several runs in one pass. `runs` holds the centroids of each run."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def bid_for_centres(runs: list[np.ndarray], batches: Batches) -> Batches:
    """Yield each batch's highest-priority candidate for the next centroid of each run (k-means++ initialization).

    A point's priority (`bid`) is its squared distance to the nearest centroid divided by an exponential random variate
    (`waits`), so taking the maximum samples points with probability proportional to that squared distance.
    """
    for batch in filter(len, batches):
        points = _to_matrix(batch["point"])
        weights = [
            (
                _squared_distances(points, centroids).min(axis=1)
                if len(centroids)
                else np.ones(len(points))
            )
            for centroids in runs
        ]
        priorities = np.array(weights) / _to_matrix(batch["waits"]).T
        candidates = batch["point"].take(priorities.argmax(axis=1))
        yield pa.record_batch(
            {
                "run": np.arange(len(runs)),
                "bid": priorities.max(axis=1),
                "point": candidates,
            }
        )


def add_up_clusters(runs: list[np.ndarray], batches: Batches) -> Batches:
    """Yield this partition's point count, sum of squared distances and coordinate sums for each run and cluster."""
    sums = [np.zeros((len(centroids), 2 + centroids.shape[1])) for centroids in runs]
    for batch in filter(len, batches):
        points = _to_matrix(batch["point"])
        for centroids, run_sums in zip(runs, sums):
            sq_distances = _squared_distances(points, centroids)
            membership = (
                sq_distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
            )
            run_sums += membership @ np.column_stack(
                [np.ones(len(points)), sq_distances.min(axis=1), points]
            )
    for run, run_sums in enumerate(sums):
        yield pa.record_batch(
            {
                "run": np.full(len(run_sums), run),
                "cluster": np.arange(len(run_sums)),
                "sums": list(run_sums),
            }
        )
