"""Per-country trends over time. A country has at most one row per year, so its groups are always small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ladderlake.functions.columns import value_in_year
from ladderlake.functions.numbers import exact_difference, exact_mean, thousandths
from ladderlake.operators.marts import TOP_RANK
from ladderlake.schema import FACTORS, FIRST_YEAR, LAST_YEAR, MEASURES, RANK, SCORE

# SQL window specification over each country's years.
COUNTRY_WINDOW = "PARTITION BY country ORDER BY year"


def yearly_changes(panel: DataFrame) -> DataFrame:
    """Compute each row's rank and score improvement since the country's previous year in the panel."""
    with_rank_change = panel.selectExpr(
        "country",
        "year",
        RANK,
        SCORE,
        f"lag(year) OVER ({COUNTRY_WINDOW}) AS previous_year",
        f"lag({RANK}) OVER ({COUNTRY_WINDOW}) - {RANK} AS rank_change",
    )
    return with_rank_change.withColumn(
        "score_change", exact_difference(SCORE, f"lag({SCORE}) OVER ({COUNTRY_WINDOW})")
    )


def country_trends(panel: DataFrame) -> DataFrame:
    """Compute each country's year coverage, best and worst rank, mean score, and least-squares slope in points per year."""
    # Use integer arithmetic until the final division so that exact halves round correctly.
    slope_millionths = "try_divide(1000 * (count(*) * sum(x * y) - sum(x) * sum(y)), count(*) * sum(x * x) - sum(x) * sum(x))"
    return (
        panel.withColumns({"x": col("year") - FIRST_YEAR, "y": thousandths(SCORE)})
        .groupBy("country")
        .agg(
            count("*").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min(RANK).alias("best_rank"),
            F.max(RANK).alias("worst_rank"),
            exact_mean(SCORE).alias("avg_score"),
            expr(f"round({slope_millionths}) / 1000000 AS score_slope"),
        )
    )


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Fill in missing years between each country's first and last year, linearly interpolating their scores."""
    spans = panel.selectExpr(
        "country",
        "year",
        SCORE,
        f"coalesce(lead(year) OVER ({COUNTRY_WINDOW}) - year, 1) AS length",
        f"lead({SCORE}) OVER ({COUNTRY_WINDOW}) - {SCORE} AS rise",
    )
    return spans.selectExpr("*", "explode(sequence(0, length - 1)) AS step").selectExpr(
        "country",
        "year + step AS year",
        f"IF(step > 0, {SCORE} + rise * step / length, {SCORE}) AS {SCORE}",
        "step > 0 AS is_filled",
    )


def top_turnover(panel: DataFrame, max_rank: int = TOP_RANK) -> DataFrame:
    """Return the countries that `entered`, `stayed` in or `left` the top `max_rank` between consecutive years."""
    is_in_top = f"{RANK} <= {max_rank}"
    was_in_top = f"previous_rank <= {max_rank}"
    transitions = [
        f"{year}, rank_{year - 1}, rank_{year}"
        for year in range(FIRST_YEAR + 1, LAST_YEAR + 1)
    ]
    status_expr = f"CASE WHEN {is_in_top} AND {was_in_top} THEN 'stayed' WHEN {is_in_top} THEN 'entered' ELSE 'left' END"
    return (
        panel.groupBy("country")
        .agg(
            *(
                value_in_year(year, RANK).alias(f"rank_{year}")
                for year in range(FIRST_YEAR, LAST_YEAR + 1)
            )
        )
        .selectExpr(
            "country",
            f"stack({len(transitions)}, {', '.join(transitions)}) AS (year, previous_rank, {RANK})",
        )
        .filter(f"{is_in_top} OR {was_in_top}")
        .selectExpr(
            "year", "country", f"{status_expr} AS status", "previous_rank", RANK
        )
    )


def leading_factor_changes(
    panel: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Return the rank and score improvement and the factor that changed most, for countries present in both years.

    Factors that are null in either year are ignored, and ties go to the factor listed first in `FACTORS`.
    """
    endpoint_values = [
        value_in_year(year, name).alias(f"{name}_{year}")
        for year in (start, end)
        for name in (RANK, *MEASURES)
    ]
    changes = {
        name: exact_difference(f"{name}_{end}", f"{name}_{start}") for name in MEASURES
    }
    candidates = [
        f"IF({name} IS NULL, NULL, struct(abs({name}) AS size, {-index} AS place, '{name}' AS name, {name} AS change))"
        for index, name in enumerate(FACTORS)
    ]
    return (
        panel.groupBy("country")
        .agg(*endpoint_values)
        .withColumns({"delta": expr(f"{RANK}_{start} - {RANK}_{end}"), **changes})
        .filter("delta IS NOT NULL")
        .selectExpr(
            "country",
            "delta",
            f"{SCORE} AS score_change",
            f"greatest({', '.join(candidates)}) AS most",
        )
        .selectExpr(
            "* EXCEPT (most)", "most.name AS driver", "most.change AS driver_change"
        )
    )
