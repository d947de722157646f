"""Forecast each country's score one year ahead.

Scores are modelled as a shared yearly level plus country-specific noise. The model learns how much of a country's
latest change relative to that level reverts, and adds the level's average yearly drift.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ladderlake.models.linear import fit_linear, with_deviations, yearly_percentiles
from ladderlake.operators.trends import COUNTRY_WINDOW
from ladderlake.runtime import materialize
from ladderlake.schema import LAST_YEAR, SCORE

_SCORE_DEVIATION = f"off_{SCORE}"
_PRIOR_YEARS_WINDOW = (
    f"{COUNTRY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_FEATURES = {
    "standing": _SCORE_DEVIATION,
    "to_earlier_mean": f"coalesce(avg({_SCORE_DEVIATION}) OVER ({_PRIOR_YEARS_WINDOW}) - {_SCORE_DEVIATION}, 0)",
    "to_previous": f"coalesce(lag({_SCORE_DEVIATION}) OVER ({COUNTRY_WINDOW}) - {_SCORE_DEVIATION}, 0)",
}


def _next_year_value(column: str) -> str:
    return f"IF(lead(year) OVER ({COUNTRY_WINDOW}) = year + 1, lead({column}) OVER ({COUNTRY_WINDOW}), NULL)"


def forecast_scores(panel: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Return `last_score`, `predicted_score` and, if known, `actual_score` for each country present in `year` - 1.

    The model is trained only on data before `year`, so comparing with `actual_score` is a held-out test.
    """
    scores = materialize(panel.select("year", "country", SCORE))
    yearly_stats = yearly_percentiles(scores.filter(f"year < {year}"), [SCORE])
    medians = {
        train_year: stats.usual for train_year, stats in yearly_stats[SCORE].items()
    }
    drift = (
        (medians[max(medians)] - medians[min(medians)]) / (max(medians) - min(medians))
        if len(medians) > 1
        else 0.0
    )
    features_df = with_deviations(scores, yearly_stats).selectExpr(
        "*",
        *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
        f"{_next_year_value(_SCORE_DEVIATION)} - {_SCORE_DEVIATION} AS next_move",
        f"{_next_year_value(SCORE)} AS actual_score",
    )
    predicted_change = fit_linear(
        features_df.filter(f"year + 1 < {year}"), list(_FEATURES), "next_move"
    )
    return features_df.filter(f"year + 1 = {year}").select(
        "country",
        col(SCORE).alias("last_score"),
        (col(SCORE) + drift + predicted_change).alias("predicted_score"),
        "actual_score",
    )
