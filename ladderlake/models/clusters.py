"""k-means over standardized factor profiles.

Several runs are initialized with k-means++ over all countries and updated together, in one aggregation per iteration.
The run with the lowest cost over all countries continues until convergence. Only centres and sums are collected.
Random draws are derived from hashes of the country names, so results do not depend on partitioning.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from ladderlake.models import cluster_tasks
from ladderlake.runtime import materialize, create_small_df
from ladderlake.schema import FACTORS

_RESTARTS = 12
_MAX_PASSES = 100
_CONVERGENCE_FRACTION = 0.01
# The best run is selected once an iteration reduces no run's cost by more than this fraction.
_MIN_IMPROVEMENT = 0.01
_SAME_POINT_TOLERANCE = 1e-20


def _standardize(profiles: DataFrame) -> DataFrame | None:
    stat_exprs = [
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in FACTORS
    ]
    n_countries, *stats = profiles.agg(count("*"), *stat_exprs).first()
    scaled = {
        name: (col(name) - mean) / stddev if varies else lit(0.0)
        for name, (mean, stddev, varies) in zip(FACTORS, stats)
    }
    return profiles.withColumns(scaled) if n_countries else None


def _init_kmeans_runs(vectors: DataFrame, k: int) -> list[np.ndarray]:
    """Return the k-means++ centres of each run; fewer than `k` if there are not enough distinct points."""
    runs = [np.empty((0, len(FACTORS)))] * _RESTARTS
    for centre_index in range(k):
        uniform = f"(shiftrightunsigned(xxhash64(country, run, {centre_index}), 12) + 0.5D) / {2**52}"
        draws = f"transform(sequence(1, {_RESTARTS}), run -> -ln({uniform})) AS waits"
        sample_fn = partial(cluster_tasks.bid_for_centres, list(runs))
        samples = vectors.selectExpr("point", draws).mapInArrow(
            sample_fn, "run long, bid double, point array<double>"
        )
        for run, best in (
            samples.filter("bid > 0")
            .groupBy("run")
            .agg(F.max(struct("bid", "point")))
            .collect()
        ):
            runs[run] = np.vstack([runs[run], best.point])
    return runs


def _best_initial_centres(points: DataFrame, k: int) -> np.ndarray:
    vectors = points.select("country", array(*FACTORS).alias("point"))
    runs = _init_kmeans_runs(vectors, k)
    costs = np.inf
    sum_expr = array(
        *(F.sum(col("sums")[index]) for index in range(2 + len(FACTORS)))
    ).alias("sums")
    for _ in range(_MAX_PASSES):
        sum_fn = partial(cluster_tasks.add_up_clusters, runs)
        partial_sums = vectors.mapInArrow(
            sum_fn, "run long, cluster long, sums array<double>"
        )
        clusters = sorted(
            partial_sums.groupBy("run", "cluster")
            .agg(sum_expr)
            .filter("sums[0] > 0")
            .collect()
        )
        sums = [
            np.array([cluster.sums for cluster in clusters if cluster.run == run])
            for run in range(_RESTARTS)
        ]
        runs = [total[:, 2:] / total[:, :1] for total in sums]
        prev_costs = costs
        costs = np.array([total[:, 1].sum() for total in sums]).round(6)
        if np.all(costs >= (1 - _MIN_IMPROVEMENT) * prev_costs):
            break
    return np.unique(runs[costs.argmin()], axis=0)


def _squared_distances(centres: np.ndarray) -> Column:
    def squared_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow({name} - ({value!r}D), 2)" for name, value in zip(FACTORS, centre)
        )

    return expr(f"array({', '.join(map(squared_distance_sql, centres.tolist()))})")


def _nearest_cluster(distances_col: str) -> Column:
    return (array_position(distances_col, array_min(distances_col)) - 1).cast("int")


def _iterate_until_converged(
    points: DataFrame, centres: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until almost no country changes cluster, then return the centres and the means of their clusters."""
    previous = None
    for _ in range(_MAX_PASSES):
        distances = points.withColumns(
            {
                "now": _squared_distances(centres),
                "then": _squared_distances(centres if previous is None else previous),
            }
        )
        clusters = distances.groupBy(_nearest_cluster("now").alias("cluster")).agg(
            count("*").alias("size"),
            count_if(_nearest_cluster("now") != _nearest_cluster("then")).alias(
                "moved"
            ),
            array(*map(avg, FACTORS)).alias("mean"),
            F.max(array_min("now")).alias("radius"),
        )
        clusters = sorted(clusters.collect())
        means = np.array([cluster.mean for cluster in clusters])
        if (
            len(means) < k
            and max(cluster.radius for cluster in clusters) > _SAME_POINT_TOLERANCE
        ):
            farthest = (
                distances.orderBy(array_min("now").desc(), "country")
                .select(*FACTORS)
                .first()
            )
            previous = None
            centres = np.vstack([means, farthest])
            continue
        reassigned_fraction = sum(cluster.moved for cluster in clusters) / sum(
            cluster.size for cluster in clusters
        )
        if previous is not None and reassigned_fraction <= _CONVERGENCE_FRACTION:
            return previous, centres
        previous = centres if len(means) == len(centres) else None
        centres = means
    raise RuntimeError(f"The clusters did not settle within {_MAX_PASSES} passes")


def cluster_countries(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return each country's `cluster`, from 0 to `k` - 1, and its standardized `distance` to the cluster mean."""
    points = _standardize(materialize(profiles))
    if points is None:
        return create_small_df(
            profiles.sparkSession, [], "country string, cluster int, distance double"
        )
    centres, means = _iterate_until_converged(
        points, _best_initial_centres(points, k), k
    )
    return (
        points.withColumn("to_centres", _squared_distances(centres))
        .withColumn("cluster", _nearest_cluster("to_centres"))
        .select(
            "country",
            "cluster",
            sqrt(_squared_distances(means)[col("cluster")]).alias("distance"),
        )
    )
