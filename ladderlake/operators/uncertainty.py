"""Score intervals and rank ranges derived from the score uncertainty published in the early reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from ladderlake.functions.numbers import exact_difference, parse_measure
from ladderlake.operators.aliases import aggregate_by_country
from ladderlake.operators.conform import valid_reports
from ladderlake.operators.joins import lookup_join
from ladderlake.operators.sequences import with_running_total
from ladderlake.runtime import materialize
from ladderlake.schema import PANEL_KEY, SCORE

UNCERTAINTY_COLUMNS = ("score_error", "score_low", "score_high")


def compute_score_intervals(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute the interval from `score_low` to `score_high` that covers all valid reports for each country and year.

    A report's interval covers its score, its stated bounds, and two standard errors on either side if available.
    """

    def merge_intervals(df: DataFrame) -> DataFrame:
        return df.groupBy(*PANEL_KEY).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )

    bounds = (
        valid_reports(reports)
        .withColumns({name: parse_measure(name) for name in UNCERTAINTY_COLUMNS})
        .select(
            *PANEL_KEY,
            least(SCORE, "score_low", exact_difference(SCORE, "2 * score_error")).alias(
                "low"
            ),
            greatest(
                SCORE, "score_high", exact_difference(SCORE, "-2 * score_error")
            ).alias("high"),
        )
    )
    return aggregate_by_country(bounds, aliases, merge_intervals).toDF(
        *PANEL_KEY, "score_low", "score_high"
    )


def with_rank_ranges(intervals: DataFrame) -> DataFrame:
    """Add the `best_rank` and the `worst_rank` that a country can have if every score lies within its interval.

    At best, it ranks behind only the countries whose lower bound exceeds its upper bound; at worst, behind all whose
    upper bound is at least its lower bound. To avoid pairwise comparisons, bounds are counted by value and accumulated
    in descending order.
    """
    materialized_intervals = materialize(intervals)
    # Lower-bound counts are looked up by upper bound and vice versa, so include those join keys with zero weight.
    stack_expr = "stack(4, 'low', score_low, 1, 'low', score_high, 0, 'high', score_high, 1, 'high', score_low, 0)"
    weighted_bounds = materialized_intervals.selectExpr(
        "year", f"{stack_expr} AS (side, value, n)"
    )
    counts = materialize(
        weighted_bounds.groupBy("year", "side", "value").agg(F.sum("n").alias("n"))
    )
    cumulative_counts = with_running_total(
        counts, ["year", "side"], ["value DESC"], block="rint(-value)", weight="n"
    )
    best_ranks = cumulative_counts.filter("side = 'low'").selectExpr(
        "year", "value AS score_high", "before + 1 AS best_rank"
    )
    worst_ranks = cumulative_counts.filter("side = 'high'").selectExpr(
        "year", "value AS score_low", "before + n AS worst_rank"
    )
    with_best_rank = lookup_join(
        materialized_intervals, best_ranks, ["year", "score_high"], ["country"]
    )
    with_both_ranks = lookup_join(
        with_best_rank, worst_ranks, ["year", "score_low"], ["country"]
    )
    return with_both_ranks.select(*intervals.columns, "best_rank", "worst_rank")
