"""Build the dashboard datasets. `run_col` names the column that identifies the curation run in `curated`."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, size

from ladderlake.functions.numbers import exact_mean
from ladderlake.operators.sequences import top_n_per_group
from ladderlake.schema import FACTORS, SCORE

DISPLAYED_FACTORS = tuple(name for name in FACTORS if name != "corruption")


def mean_scores(panel: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `avg_score` across years, grouped by `group_cols` and country."""
    return panel.groupBy(*group_cols, "country").agg(
        exact_mean(SCORE).alias("avg_score")
    )


def top_countries(scores: DataFrame, run_col: str, count: int = 10) -> DataFrame:
    """Return each run's top `count` countries from the output of `mean_scores`, breaking ties by name."""
    ranked = top_n_per_group(scores, [run_col], ["avg_score DESC", "country"], count)
    return ranked.select(run_col, "position", "country", "avg_score")


def score_trends(curated: DataFrame, run_col: str) -> DataFrame:
    """Return the yearly score of each curated country."""
    return curated.select(run_col, "year", "country", SCORE)


def yearly_factor_means(curated: DataFrame, run_col: str) -> DataFrame:
    """Compute the mean of each displayed factor per run and year."""
    return curated.groupBy(run_col, "year").agg(
        *(exact_mean(name).alias(name) for name in DISPLAYED_FACTORS)
    )


def country_count(curated: DataFrame, runs: DataFrame, run_col: str) -> DataFrame:
    """Count distinct countries per run, including empty runs. Each set is bounded by the names in a single answer."""
    run_countries = curated.select(run_col, "country").unionByName(
        runs.select(run_col), allowMissingColumns=True
    )
    return run_countries.groupBy(run_col).agg(
        size(collect_set("country")).cast("bigint").alias("n_countries")
    )


def unpivot_datasets(datasets: Mapping[str, DataFrame], run_col: str) -> DataFrame:
    """Union all five datasets in long format, one row per displayed value: `dataset`, `year`, `label` and `value`."""
    long_dfs = {
        "top_countries": datasets["top_countries"].selectExpr(
            run_col, "country AS label", "avg_score AS value"
        ),
        "trends": datasets["trends"].withColumnsRenamed(
            {"country": "label", SCORE: "value"}
        ),
        "factors": datasets["factors"].unpivot(
            [run_col, "year"], list(DISPLAYED_FACTORS), "label", "value"
        ),
        "insights": datasets["insights"].withColumnsRenamed(
            {"insight": "label", "rank": "value"}
        ),
        "count": datasets["count"].withColumnRenamed("n_countries", "value"),
    }
    tagged_dfs = [df.withColumn("dataset", lit(name)) for name, df in long_dfs.items()]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return combined.select(
        run_col, "dataset", "year", "label", col("value").cast("double")
    )
