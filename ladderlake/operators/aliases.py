"""Resolve country aliases to canonical names.

The alias table grows with the data and reports may be heavily skewed towards one name, so the table is broadcast
only when it is small, and a hot key is never joined row by row in a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col

from ladderlake.operators.joins import lookup_join
from ladderlake.runtime import can_broadcast, materialize


def apply_aliases(
    df: DataFrame, aliases: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Replace each alias in `country` with its canonical name, without following chains.

    If `country` may be skewed, pass columns that vary within a country as `spread_by` to salt it; see `lookup_join`.
    """
    lookup = aliases.selectExpr("alias_name AS country", "canonical_name")
    if spread_by:
        joined = lookup_join(df, lookup, ["country"], spread_by, "left")
    else:
        joined = df.join(lookup, "country", "left")
    return joined.withColumn("country", coalesce("canonical_name", "country")).drop(
        "canonical_name"
    )


def aggregate_by_country(
    df: DataFrame,
    aliases: DataFrame,
    condense: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame] | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows by canonical country name using `condense`, dropping null countries.

    `condense` must return few rows per country and `spread_by` value. If the aliases are too large to broadcast,
    it runs before the join as a pre-aggregation to reduce skew. `combine`, which defaults to `condense`, then merges
    the partial aggregates that resolve to the same name.
    """
    # Later joins imply this filter. Applying it here gives all consumers the same subplan, so they reuse one shuffle.
    has_country = "country IS NOT NULL"
    if can_broadcast(aliases):
        return condense(apply_aliases(df, broadcast(aliases)).filter(has_country))
    # Materialize before a salted join, which reads its input twice.
    preaggregated = materialize(condense(df)) if spread_by else condense(df)
    return (combine or condense)(
        apply_aliases(preaggregated, aliases, spread_by).filter(has_country)
    )


def _jump_pointers(active_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Run one pointer-jumping step: extend each active path with the path that starts at its current endpoint."""
    successors = all_paths.selectExpr(
        "alias_name AS name", "struct(name, n_steps, least, state) AS next"
    )
    # If two consecutive paths have the same minimum name, they cover a full cycle and that name is the cycle's minimum.
    closes_cycle = "next.state = 'walking' AND next.least = least"
    return lookup_join(
        active_paths, successors, ["name"], ["alias_name"], "left"
    ).selectExpr(
        "alias_name",
        f"IF({closes_cycle}, least, coalesce(next.name, name)) AS name",
        "n_steps + coalesce(next.n_steps, 0) AS n_steps",
        "least(least, next.least) AS least",
        f"IF({closes_cycle}, 'looped', coalesce(next.state, 'ended')) AS state",
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve aliases transitively, returning `alias_name`, `final_name`, `n_steps` and `in_loop`.

    A chain ends at a name that is not an alias or maps to itself. A chain that enters a cycle has a null step count,
    and its final name is the cycle's smallest member in code point order.

    Each iteration doubles the length of the active paths, so a chain of n names takes about log2(n) iterations, each
    materialized to truncate the lineage. A path tracks its endpoint in `name` and its smallest earlier name in `least`.
    """
    is_active = "state = 'walking'"
    is_resolved = "state != 'walking'"
    paths = aliases.selectExpr(
        "alias_name",
        "canonical_name AS name",
        "IF(alias_name = canonical_name, 0L, 1L) AS n_steps",
        "alias_name AS least",
        "IF(alias_name = canonical_name, 'ended', 'walking') AS state",
    )
    resolved = paths.filter(is_resolved)
    active = paths.filter(is_active)
    while not active.isEmpty():
        paths = materialize(_jump_pointers(active, resolved.unionByName(active)))
        resolved = resolved.unionByName(paths.filter(is_resolved))
        active = paths.filter(is_active)
    return resolved.selectExpr(
        "alias_name",
        "name AS final_name",
        "IF(state = 'ended', INT(n_steps), NULL) AS n_steps",
        "state = 'looped' AS in_loop",
    )


def flatten_aliases(aliases: DataFrame) -> DataFrame:
    """Return an alias table that maps every alias directly to its final name."""
    return resolve_alias_chains(aliases).select(
        "alias_name", col("final_name").alias("canonical_name")
    )
