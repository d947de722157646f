"""Identify notable countries by rank: consistent leaders, improvers and decliners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ladderlake.functions.columns import value_in_year, year_bitmask
from ladderlake.operators.sequences import top_n_per_group, top_n
from ladderlake.schema import FIRST_YEAR, LAST_YEAR, RANK, YEARS

N_MOVERS = 5
N_LEADERS = 8
LEADING_RANK = 5


def rank_pivot(
    panel: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Pivot ranks into `rank_<year>` columns for countries present in every panel year. `delta` is the rank gain."""
    all_years_mask = panel.agg(year_bitmask()).scalar()
    return (
        panel.groupBy("country")
        .agg(
            year_bitmask().alias("years"),
            *(value_in_year(year, RANK).alias(f"rank_{year}") for year in YEARS),
        )
        .filter(col("years") == all_years_mask)
        .selectExpr("* EXCEPT (years)", f"rank_{start} - rank_{end} AS delta")
    )


def rank_movers(
    panel: DataFrame,
    count: int = N_MOVERS,
    start: int = FIRST_YEAR,
    end: int = LAST_YEAR,
) -> DataFrame:
    """Return the `count` largest (`improver`) and smallest (`decliner`) `rank_pivot` deltas, regardless of sign.

    The panel's years are known only after a full scan. To avoid a second scan, take the top countries for each year
    bitmask, then filter that small result to the bitmask that covers all years.
    """
    rank_changes = (
        panel.groupBy("country")
        .agg(
            year_bitmask().alias("years"),
            (value_in_year(start, RANK) - value_in_year(end, RANK)).alias("delta"),
        )
        .selectExpr(
            "*",
            "stack(2, 'improver', -delta, 'decliner', delta) AS (direction, standing)",
        )
    )
    return (
        top_n_per_group(
            rank_changes, ["years", "direction"], ["standing", "country"], count
        )
        .selectExpr("*", "bit_or(years) OVER (PARTITION BY direction) AS every_year")
        .filter("years = every_year AND delta IS NOT NULL")
        .select("direction", "position", "country", "delta")
    )


def consistent_top(
    panel: DataFrame, count: int = N_LEADERS, max_rank: int = LEADING_RANK
) -> DataFrame:
    """Return the `count` countries with the most years ranked `max_rank` or better, breaking ties by name."""
    appearances = (
        panel.filter(f"{RANK} <= {max_rank}")
        .groupBy("country")
        .agg(F.count("*").alias("n_years"))
    )
    return top_n(appearances, ["-n_years", "country"], count)


def select_notable_countries(panel: DataFrame) -> DataFrame:
    """Return up to N_LEADERS + 2 * N_MOVERS rows of `role` (leader, improver or decliner), `position` and `country`."""
    leaders = consistent_top(panel).selectExpr(
        "'leader' AS role", "position", "country"
    )
    return leaders.unionByName(
        rank_movers(panel).selectExpr("direction AS role", "position", "country")
    )
