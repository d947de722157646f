"""Yearly mean scores adjusted for country coverage, using country and year fixed effects."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ladderlake.functions.columns import value_in_year, year_bitmask
from ladderlake.functions.numbers import thousandths
from ladderlake.runtime import create_small_df
from ladderlake.schema import SCORE, YEARS

_SCHEMA = "year int, n_countries bigint, plain_score double, adjusted_score double"


def _fit_year_effects(
    sizes: np.ndarray, present: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Fit least-squares year effects relative to the first year; NaN for years not connected to it by shared countries.

    Each row of `present` and `totals` is one cohort of `sizes` countries. Demeaning by country removes the country
    fixed effects and leaves one equation per year.
    """
    n_years = present.sum(axis=1, keepdims=True)
    overlap = present.T @ (present * sizes[:, None] / n_years)
    normal_matrix = np.diag(sizes @ present) - overlap
    deviations = (totals - present * totals.sum(axis=1, keepdims=True) / n_years).sum(
        axis=0
    )
    connected = np.flatnonzero(np.linalg.matrix_power(overlap > 0, len(overlap))[0])[1:]
    effects = np.full(len(overlap), np.nan)
    effects[0] = 0.0
    effects[connected] = np.linalg.solve(
        normal_matrix[np.ix_(connected, connected)], deviations[connected]
    )
    return effects


def adjusted_year_means(panel: DataFrame) -> DataFrame:
    """Return each year's mean as `plain_score`, and the first year's mean plus the year effect as `adjusted_score`.

    Countries present in the same set of years form a cohort, and the fit needs only per-cohort sums. Five years
    give at most 31 cohorts, so the exact solution takes one pass.
    """
    scores = {f"score_{year}": value_in_year(year, "score") for year in YEARS}
    cohorts = (
        panel.withColumn("score", thousandths(SCORE))
        .groupBy("country")
        .agg(
            year_bitmask().alias("years"),
            *(score.alias(name) for name, score in scores.items()),
        )
        .groupBy("years")
        .agg(count("*"), *map(F.sum, scores))
        .drop("years")
        .collect()
    )
    if not cohorts:
        return create_small_df(panel.sparkSession, [], _SCHEMA)
    cohort_stats = np.array(cohorts, dtype=float)
    year_mask = ~np.isnan(cohort_stats[:, 1:]).all(axis=0)
    sizes = cohort_stats[:, 0]
    sums = cohort_stats[:, 1:][:, year_mask] / 1000
    present = ~np.isnan(sums)
    totals = np.nan_to_num(sums)
    counts = sizes @ present
    means = totals.sum(axis=0) / counts
    adjusted = [
        None if np.isnan(effect) else means[0] + effect
        for effect in _fit_year_effects(sizes, present, totals)
    ]
    return create_small_df(
        panel.sparkSession,
        zip(np.array(YEARS)[year_mask], counts.astype(int), means, adjusted),
        _SCHEMA,
    )
