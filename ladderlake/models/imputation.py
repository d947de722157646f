"""Impute missing factor values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ladderlake.models.linear import fit_linear, with_deviations, yearly_percentiles
from ladderlake.operators.trends import COUNTRY_WINDOW
from ladderlake.runtime import materialize
from ladderlake.schema import FACTORS, MEASURES


def _mean_of_other_years(column: str) -> str:
    """Build SQL for the leave-one-out mean of `column` per country. The current row never enters the calculation."""
    frames = (
        "UNBOUNDED PRECEDING AND 1 PRECEDING",
        "1 FOLLOWING AND UNBOUNDED FOLLOWING",
    )
    total = " + ".join(
        f"coalesce(sum({column}) OVER ({COUNTRY_WINDOW} ROWS BETWEEN {frame}), 0)"
        for frame in frames
    )
    count = " + ".join(
        f"count({column}) OVER ({COUNTRY_WINDOW} ROWS BETWEEN {frame})"
        for frame in frames
    )
    return f"try_divide({total}, {count})"


def impute_factor(panel: DataFrame, factor: str = "corruption") -> DataFrame:
    """Return each row's `observed` factor value, an `estimate` made without it, and the two coalesced as `filled`.

    The estimate is the yearly median plus a fitted linear combination of the country's mean factor deviation in other
    years and the deviations of the row's other measures. Countries with no other years use separate weights for those
    measures.
    """
    if factor not in FACTORS:
        raise ValueError(f"{factor!r} is not one of the factors {', '.join(FACTORS)}")
    measures_df = materialize(panel.select("year", "country", *MEASURES))
    features = {"own_standing": "coalesce(in_other_years, 0)"}
    for name in MEASURES:
        if name != factor:
            features[f"hint_{name}"] = f"coalesce(off_{name}, 0)"
            features[f"only_hint_{name}"] = (
                f"IF(in_other_years IS NULL, coalesce(off_{name}, 0), 0)"
            )
    features_df = (
        with_deviations(measures_df, yearly_percentiles(measures_df, MEASURES))
        .selectExpr("*", f"{_mean_of_other_years(f'off_{factor}')} AS in_other_years")
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in features.items()))
    )
    estimate = col(f"usual_{factor}") + fit_linear(
        features_df, list(features), f"off_{factor}"
    )
    return features_df.withColumn("estimate", estimate).selectExpr(
        "year",
        "country",
        f"{factor} AS observed",
        "estimate",
        f"coalesce({factor}, estimate) AS filled",
    )
