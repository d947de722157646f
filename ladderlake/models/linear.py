"""Shared helpers for forecasting and imputation: deviations from the yearly median and linear regression."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ladderlake.operators.standings import percentiles
from ladderlake.schema import YEARS

# The low-order bits of floating-point sums depend on partitioning, so coefficients are rounded to drop that noise.
_COEFFICIENT_DECIMALS = 6
# Keeps sums of squares finite even where outliers are common.
_MAX_DEVIATION = 1e100


class Percentiles(NamedTuple):
    """A measure's 1st percentile, median and 99th percentile in one year."""

    low: float
    usual: float
    high: float


def yearly_percentiles(
    panel: DataFrame, measures: Sequence[str]
) -> dict[str, dict[int, Percentiles]]:
    """Return the `Percentiles` of each measure for each year in which it has values."""
    grouped: dict[str, dict[int, list[float]]] = {name: {} for name in measures}
    for year, name, _, _, value in sorted(
        percentiles(panel, (1, 50, 99), measures).collect()
    ):
        grouped[name].setdefault(year, []).append(value)
    return {
        name: {year: Percentiles(*values) for year, values in by_year.items()}
        for name, by_year in grouped.items()
    }


def _lookup_by_year(values: Mapping[int, float]) -> str:
    """Build SQL to look up the row's year in `values`. Missing years default to the mean; null if `values` is empty."""
    if not values:
        return "DOUBLE(NULL)"
    literals = ", ".join(
        f"{values.get(year, fmean(values.values()))!r}D"
        for year in range(YEARS[0], YEARS[-1] + 1)
    )
    return f"array({literals})[year - {YEARS[0]}]"


def with_deviations(
    panel: DataFrame, yearly_stats: Mapping[str, Mapping[int, Percentiles]]
) -> DataFrame:
    """Add `usual_<measure>`, the yearly median, and `off_<measure>`, the deviation from it with outliers clipped."""
    exprs = []
    for name, by_year in yearly_stats.items():
        median = _lookup_by_year({year: stats.usual for year, stats in by_year.items()})
        bound = _lookup_by_year(
            {
                year: min(stats.high - stats.low, _MAX_DEVIATION)
                for year, stats in by_year.items()
            }
        )
        deviation = f"IF({name} IS NULL, NULL, least(greatest({name} - {median}, -{bound}), {bound}))"
        exprs += [f"{median} AS usual_{name}", f"{deviation} AS off_{name}"]
    return panel.selectExpr("*", *exprs)


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> Column:
    """Fit a least-squares regression of `target` on non-null `features` and return the prediction column.

    Rows with a null target are ignored, and there is no intercept. All-zero or collinear features get minimum-norm
    weights. With no training rows, the prediction is zero.
    """
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    products = ", ".join(f"sum({columns[a]} * {columns[b]})" for a, b in pairs)
    (totals,) = (
        df.filter(f"{target} IS NOT NULL").selectExpr(f"array({products})").first()
    )
    gram = np.zeros((len(columns), len(columns)))
    for (a, b), total in zip(pairs, totals):
        gram[a, b] = gram[b, a] = total or 0.0
    weights = np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=1e-8)[0].round(
        _COEFFICIENT_DECIMALS
    )
    return expr(
        " + ".join(
            f"{name} * {weight!r}D" for name, weight in zip(features, weights.tolist())
        )
    )
