"""Gold marts built on the panel, and additive totals for updating the yearly marts incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from ladderlake.functions.numbers import exact_mean, exact_totals, mean_from_totals
from ladderlake.schema import FACTORS, MEASURES, RANK, SCORE

TOP_RANK = 10


def top_ranked(panel: DataFrame, max_rank: int = TOP_RANK) -> DataFrame:
    """Return rows with a published rank up to `max_rank`. Ties and gaps can change the number of rows per year."""
    return panel.filter(f"{RANK} <= {max_rank}").select("year", "country", RANK, SCORE)


def rank_history(panel: DataFrame) -> DataFrame:
    """Return each country's rank and score by year."""
    return panel.select("country", "year", RANK, SCORE)


def means(
    panel: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the row count (`n_countries`) and each measure's exact mean (`avg_<measure>`) by `group_cols`."""
    avg_exprs = [exact_mean(name).alias(f"avg_{name}") for name in measures]
    return panel.groupBy(*group_cols).agg(count("*").alias("n_countries"), *avg_exprs)


def score_averages(panel: DataFrame) -> DataFrame:
    """Compute the mean score per year."""
    return means(panel, ["year"], [SCORE]).drop("n_countries")


def factor_averages(panel: DataFrame) -> DataFrame:
    """Compute the mean of each factor per year, ignoring nulls."""
    return means(panel, ["year"], FACTORS).drop("n_countries")


def year_summary(panel: DataFrame) -> DataFrame:
    """Compute the mean score and country count per year."""
    return means(panel, ["year"], [SCORE]).selectExpr(
        "year", f"avg_{SCORE} AS avg_score", "n_countries"
    )


def compute_yearly_totals(panel: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the row count and each measure's `exact_totals` per year. Rows with a `weight` of -1 are subtracted."""
    sum_exprs = [
        f"{sql} AS {part}_{name}"
        for name in MEASURES
        for part, sql in exact_totals(name, weight).items()
    ]
    return panel.groupBy("year").agg(
        expr(f"sum({weight or 1}) AS n_countries"), *map(expr, sum_exprs)
    )


def add_totals(first: DataFrame, second: DataFrame) -> DataFrame:
    """Sum two outputs of `compute_yearly_totals` by year."""
    sum_exprs = [
        expr(f"sum({name}) AS {name}") for name in first.columns if name != "year"
    ]
    return first.unionByName(second).groupBy("year").agg(*sum_exprs)


def means_from_totals(yearly: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Derive each year's `avg_<measure>` from the output of `compute_yearly_totals`. The values match `means`."""
    avg_exprs = {
        f"avg_{name}": mean_from_totals(
            f"count_{name}", f"total_{name}", f"vast_{name}"
        )
        for name in measures
    }
    return yearly.withColumns(avg_exprs).select("year", *avg_exprs)
