"""Country rankings and value distributions within each year.

Each year holds a fifth of the panel, too much for the single task a ranking window would use. Values have three
decimals and repeat often, so ranks are computed from the counts of distinct values and then joined back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, explode, expr, get, lit

from ladderlake.functions.columns import value_in_year
from ladderlake.functions.numbers import thousandths
from ladderlake.operators.joins import lookup_join
from ladderlake.operators.sequences import top_n_per_group, with_running_total
from ladderlake.runtime import materialize
from ladderlake.schema import FACTORS, FIRST_YEAR, LAST_YEAR, MEASURES, RANK, SCORE


def _unpivot_measures(panel: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot the measures into one row per non-null `value`, with the measure's `index`."""
    explode_expr = f"posexplode(array({', '.join(measures)})) AS (index, value)"
    return panel.selectExpr("*", explode_expr).filter("value IS NOT NULL")


def _with_score_rank_counts(panel: DataFrame) -> DataFrame:
    """Add `before`, the number of higher scores in the row's year, and `total`, the row count for that year."""
    scores = materialize(panel.select("year", "country", SCORE, RANK))
    # Materializing gives the counts a known size, usually a few thousand rows per year, which avoids shuffling the panel.
    counts = materialize(scores.groupBy("year", SCORE).count())
    cumulative_counts = with_running_total(
        counts, ["year"], [f"{SCORE} DESC"], block=f"rint(-{SCORE})", weight="count"
    )
    return lookup_join(
        scores, cumulative_counts.drop("count"), ["year", SCORE], ["country"]
    )


def recompute_ranks(panel: DataFrame) -> DataFrame:
    """Rank rows by score within each year, with ties sharing a rank, and compute the gap to the published rank."""
    return _with_score_rank_counts(panel).selectExpr(
        "year",
        "country",
        SCORE,
        RANK,
        "before + 1 AS score_rank",
        f"{RANK} - (before + 1) AS rank_gap",
    )


def decile_moves(
    panel: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Count countries for each score decile transition from `start` to `end`. Decile 1 is best; 0 means absent."""
    return (
        _with_score_rank_counts(panel.filter(f"year IN ({start}, {end})"))
        .selectExpr("year", "country", "INT(1 + (10 * before) DIV total) AS decile")
        .groupBy("country")
        .agg(
            *(
                value_in_year(year, "decile").alias(f"decile_{year}")
                for year in (start, end)
            )
        )
        .fillna(0)
        .groupBy(f"decile_{start}", f"decile_{end}")
        .agg(count("*").alias("n_countries"))
    )


def factor_leaders(panel: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return the countries ranked up to `max_rank` by descending value for each factor and year, including ties."""
    factor_values = _unpivot_measures(panel, FACTORS)
    counts = factor_values.groupBy("year", "index", "value").count()
    higher_count_expr = (
        "sum(count) OVER (PARTITION BY year, index ORDER BY position) - count"
    )
    # Small enough to broadcast: at most `max_rank` values per year and factor.
    top_values = (
        top_n_per_group(counts, ["year", "index"], ["value DESC"], max_rank)
        .selectExpr("year", "index", "value", f"{higher_count_expr} + 1 AS factor_rank")
        .filter(f"factor_rank <= {max_rank}")
    )
    return (
        factor_values.join(broadcast(top_values), ["year", "index", "value"])
        .withColumn("factor", get(lit(list(FACTORS)), "index"))
        .selectExpr(
            "year",
            "factor",
            "country",
            "value",
            "INT(factor_rank) AS factor_rank",
            RANK,
        )
    )


def percentiles(
    panel: DataFrame,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute nearest-rank percentiles for each year and measure.

    Each is the smallest value with at least `percent` percent of the `n_values` at or below it. Counting by value is
    cheaper than a quantile sketch here, and is exact and deterministic.
    """
    counts = materialize(
        _unpivot_measures(panel, measures).groupBy("year", "index", "value").count()
    )
    return (
        with_running_total(
            counts, ["year", "index"], ["value"], block="rint(value)", weight="count"
        )
        .withColumn("percent", explode(lit(list(percents))))
        .filter(
            "greatest(percent * total, 1) BETWEEN 100 * before + 1 AND 100 * (before + count)"
        )
        .withColumn("measure", get(lit(list(measures)), "index"))
        .selectExpr("year", "measure", "percent", "total AS n_values", "value")
    )


def outliers(panel: DataFrame, reach: int = 3) -> DataFrame:
    """Return values more than `reach` interquartile ranges outside the quartiles of their year and measure."""
    materialized_panel = materialize(panel)
    quartiles = percentiles(materialized_panel, (25, 75)).withColumn(
        "value", thousandths("value")
    )
    margin = f"{reach} * (max(value) - min(value))"
    # Small enough to broadcast: one row per year and measure.
    fences = quartiles.groupBy("year", "measure").agg(
        expr(f"(min(value) - {margin}) / 1000 AS low_fence"),
        expr(f"(max(value) + {margin}) / 1000 AS high_fence"),
    )
    return (
        materialized_panel.unpivot(
            ["year", "country"], list(MEASURES), "measure", "value"
        )
        .join(broadcast(fences), ["year", "measure"])
        .filter("value < low_fence OR value > high_fence")
        .select("year", "country", "measure", "value", "low_fence", "high_fence")
    )
