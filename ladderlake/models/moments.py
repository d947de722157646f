"""Correlations and the regression of the score on the factors, each computed from pairwise moments in one pass."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, groupby

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    lit,
    nanvl,
    stddev_pop,
    try_divide,
    when,
)

from ladderlake.runtime import create_small_df
from ladderlake.schema import FACTORS, MEASURES

# Eigenvalues of the factor correlation matrix below this are treated as zero, allowing for floating-point error.
_DEPENDENCE_TOLERANCE = 1e-12


def _pair_moments(df: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Compute moments per year and index pair (`a`, `b`) of the `values` array, over rows where both are non-null."""
    pairs_sql = ", ".join(f"struct({a} AS a, {b} AS b)" for a, b in pairs)
    value_a = col("values")[col("a")]
    value_b = col("values")[col("b")]
    return (
        df.select("year", "values", expr(f"inline(array({pairs_sql}))"))
        .withColumns(
            {
                "x": when(value_b.isNotNull(), value_a),
                "y": when(value_a.isNotNull(), value_b),
            }
        )
        .groupBy("year", "a", "b")
        .agg(
            count("x").alias("n_rows"),
            avg("x").alias("mean_a"),
            covar_pop("x", "y").alias("covariance"),
            (stddev_pop("x") * stddev_pop("y")).alias("spread"),
            # Compare min and max, since floating-point error can give a constant column a small positive variance.
            ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("both_vary"),
        )
    )


def correlations(panel: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of measures per year; null if either measure is constant."""
    names = lit(list(MEASURES))
    pairs = list(combinations(range(len(MEASURES)), 2))
    coefficient = nanvl(try_divide("covariance", "spread"), lit(None))
    return _pair_moments(panel.withColumn("values", array(*MEASURES)), pairs).select(
        "year",
        names[col("a")].alias("measure_a"),
        names[col("b")].alias("measure_b"),
        "n_rows",
        when(col("both_vary"), coefficient).alias("correlation"),
    )


def _solve_regression(moments: Sequence[Row]) -> list[float | None]:
    """Return the intercept, coefficients and R squared from one year's moments, where index 0 is the score."""
    no_fit = [None] * (len(FACTORS) + 2)
    diagonal = [pair for pair in moments if pair.a == pair.b]
    if diagonal[0].n_rows <= len(FACTORS) or not all(
        factor.both_vary for factor in diagonal[1:]
    ):
        return no_fit
    covariance = np.zeros((len(diagonal), len(diagonal)))
    for pair in moments:
        covariance[pair.a, pair.b] = covariance[pair.b, pair.a] = (
            pair.covariance if pair.both_vary else 0.0
        )
    if not np.isfinite(covariance).all():
        return no_fit
    scale = np.sqrt(np.diag(covariance)[1:])
    correlation = covariance[1:, 1:] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _DEPENDENCE_TOLERANCE:
        return no_fit
    slopes = np.linalg.solve(correlation, covariance[0, 1:] / scale) / scale
    intercept = diagonal[0].mean_a - slopes @ [factor.mean_a for factor in diagonal[1:]]
    r_squared = (
        slopes @ covariance[0, 1:] / covariance[0, 0] if diagonal[0].both_vary else None
    )
    return [intercept, *slopes, r_squared]


def score_regression(panel: DataFrame) -> DataFrame:
    """Regress the score on the factors per year over complete rows; null if the least-squares fit is not unique."""
    values = array(*MEASURES)
    complete = panel.withColumn(
        "values", when(sum(map(col, MEASURES)).isNotNull(), values)
    )
    pairs = list(combinations_with_replacement(range(len(MEASURES)), 2))
    moments = sorted(_pair_moments(complete, pairs).drop("spread").collect())
    by_year = {
        year: list(rows) for year, rows in groupby(moments, lambda pair: pair.year)
    }
    fit_ddl = ", ".join(
        f"{name} double"
        for name in ("intercept", *(f"coef_{name}" for name in FACTORS), "r_squared")
    )
    fits = [
        (year, rows[0].n_rows, *_solve_regression(rows))
        for year, rows in by_year.items()
    ]
    return create_small_df(
        panel.sparkSession, fits, f"year int, n_rows bigint, {fit_ddl}"
    )
