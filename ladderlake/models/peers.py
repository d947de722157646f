"""Approximate nearest neighbours by sorting along space-filling curves (after Zhang, Li and Jestes, 2012).

Countries that are close on a curve are close in feature space, and using several curves recovers neighbours that any
one curve misses. The work per country is constant. Each curve is split into segments by exact row position, and rows
near a boundary are replicated to both segments, so the result does not depend on the number of tasks.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    flatten,
    posexplode,
    sort_array,
)

from ladderlake.models import peer_tasks
from ladderlake.operators.sequences import with_range_blocks, with_neighbours
from ladderlake.runtime import materialize, get_shuffle_partitions
from ladderlake.schema import FACTORS

_WINDOWS_PER_SEGMENT = 32


def nearest_peers(
    profiles: DataFrame, k: int = 5, n_curves: int = 5, reach: int = 256
) -> DataFrame:
    """Return each country's `k` nearest neighbours, ranked by `position`, with their exact Euclidean `distance`.

    On each curve, a country is compared with at least `reach` others on either side. The defaults give about
    97 percent recall; more curves increase it.
    """
    if k > reach:
        raise ValueError("reach must be at least k")
    vectors = materialize(profiles.select("country", array(*FACTORS).alias("profile")))
    keyed = vectors.mapInArrow(
        partial(peer_tasks.place_on_curves, n_curves),
        "country string, profile array<double>, curve int, place binary",
    )
    length = _WINDOWS_PER_SEGMENT * reach

    def search_segment(segment: pa.Table) -> pa.Table:
        return peer_tasks.nearest_in_segment(segment, length, k, reach)

    sort_cols = ["place", "country"]
    numbered = with_neighbours(
        with_range_blocks(keyed, ["curve"], sort_cols), ["curve"], sort_cols
    )
    segments_sql = f"explode(sequence((position - 1 - {reach}) DIV {length}, (position - 1 + {reach}) DIV {length}))"
    candidates = (
        numbered.selectExpr(
            "country",
            "profile",
            "curve",
            "position - 1 AS step",
            f"{segments_sql} AS stretch",
        )
        .repartition(get_shuffle_partitions(vectors.sparkSession), "curve", "stretch")
        .groupBy("curve", "stretch")
        .applyInArrow(
            search_segment,
            "country string, peers array<struct<distance: double, peer: string>>",
        )
    )
    nearest = F.slice(array_distinct(sort_array(flatten(collect_list("peers")))), 1, k)
    return (
        candidates.groupBy("country")
        .agg(nearest.alias("peers"))
        .select("country", posexplode("peers"))
        .select(
            "country", (col("pos") + 1).alias("position"), "col.peer", "col.distance"
        )
    )
