"""Tests for sketches, samples and models, using brute-force pandas/NumPy references or held-out accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from ladderlake.catalog import QUERIES
from ladderlake.models.clusters import cluster_countries
from ladderlake.models.forecast import forecast_scores
from ladderlake.models.imputation import impute_factor
from ladderlake.models.moments import score_regression
from ladderlake.models.peers import nearest_peers
from ladderlake.models.year_effects import adjusted_year_means
from ladderlake.plans.loading import load_panel
from ladderlake.runtime import materialize, create_small_df
from ladderlake.schema import FACTORS
from tests.support import (
    LARGE_TABLE_CONF,
    run_reference_query,
    make_panel_df,
    collect_sorted,
    session_settings,
)

PROFILE_SCHEMA = ", ".join(["country string", *(f"{name} double" for name in FACTORS)])


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def panel(data) -> pd.DataFrame:
    return run_reference_query("silver_panel", data).to_pandas()


@pytest.fixture(scope="module")
def profiles(panel) -> pd.DataFrame:
    return panel.groupby("country")[list(FACTORS)].mean().dropna()


@pytest.fixture(scope="module")
def sample_panel(spark, data_dir):
    return materialize(load_panel(spark, data_dir))


def result(spark, query_name: str, data: str) -> pd.DataFrame:
    return QUERIES[query_name](spark, data).toArrow().to_pandas()


def test_regression_returns_null_without_unique_solution(spark):
    values = np.random.default_rng(0).integers(0, 2000, (30, 7)) / 1000
    values_by_year = {
        2015: values[:6],
        2016: values.copy(),
        2017: values.copy(),
        2018: values[:1, :3],
    }
    values_by_year[2016][:, 6] = (values[:, 1] + values[:, 2]).round(3)
    values_by_year[2017][:, 0] = 5.123
    rows = [
        (year, f"C{index}", 1, *row)
        for year in values_by_year
        for index, row in enumerate(values_by_year[year].tolist())
    ]
    underdetermined, collinear, constant, incomplete = collect_sorted(
        score_regression(make_panel_df(spark, rows))
    )
    assert [underdetermined, collinear, incomplete] == [
        (year, n, *[None] * 8) for year, n in ((2015, 6), (2016, 30), (2018, 0))
    ]
    assert constant[2:] == pytest.approx([5.123, *[0] * 6, None])


def test_adjusted_score_is_null_for_year_disconnected_from_base_year(spark):
    rows = [
        (2015, "A", 1, 5.0),
        (2016, "A", 1, 6.0),
        (2016, "B", 1, 1.0),
        (2017, "B", 1, 3.0),
        (2019, "C", 1, 9.0),
    ]
    adjusted_scores = [
        score
        for *_, score in collect_sorted(adjusted_year_means(make_panel_df(spark, rows)))
    ]
    assert adjusted_scores == pytest.approx([5.0, 6.0, 8.0, None])


@pytest.mark.parametrize("n_countries", [0, 1, 3, 30_000])
def test_identical_profiles_get_up_to_five_distinct_peers(spark, n_countries):
    profiles_df = spark.range(n_countries).selectExpr(
        "STRING(id) AS country", *(f"0.5D AS {name}" for name in FACTORS)
    )
    peers_df = nearest_peers(profiles_df).select("country", "peer", "distance")
    valid_peers_df = peers_df.where("peer != country AND distance = 0").distinct()
    assert (
        peers_df.count()
        == valid_peers_df.count()
        == n_countries * min(5, max(n_countries - 1, 0))
    )


def test_peers_are_independent_of_shuffle_partition_count(spark):
    rows = [
        (f"C{index}", *point)
        for index, point in enumerate(
            np.random.default_rng(0).random((3000, 6)).round(1)
        )
    ]
    results = []
    for n_partitions in (1, 8, 64):
        with session_settings(
            spark,
            LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": str(n_partitions)},
        ):
            results.append(
                collect_sorted(
                    nearest_peers(
                        create_small_df(spark, rows, PROFILE_SCHEMA),
                        n_curves=2,
                        reach=5,
                    )
                )
            )
    assert results[0] == results[1] == results[2] and len(results[0]) == 5 * len(rows)


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 5, replace=False)
    ]
    for _ in range(60):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum()


@pytest.mark.parametrize("n_different", [1, 3, 5])
def test_few_distinct_profiles_get_one_cluster_each(spark, n_different):
    rows = [
        (f"C{index}", float(index if index < n_different else 0), *[0.5] * 5)
        for index in range(5000)
    ]
    clusters = cluster_countries(
        create_small_df(spark, rows, PROFILE_SCHEMA)
    ).selectExpr("cluster", "round(distance, 9)")
    assert collect_sorted(clusters.distinct()) == [
        (cluster, 0) for cluster in range(n_different)
    ]


def test_forecast_beats_naive_baseline_without_data_leakage(sample_panel):
    forecast = forecast_scores(sample_panel)
    train_only_forecast = forecast_scores(
        sample_panel.where("year < 2019").repartition(3)
    )
    assert collect_sorted(
        train_only_forecast, "country", "predicted_score"
    ) == collect_sorted(forecast, "country", "predicted_score")
    mae_exprs = (
        f"avg(abs({prediction_col} - actual_score))"
        for prediction_col in ("predicted_score", "last_score")
    )
    model_mae, naive_mae = forecast.selectExpr(*mae_exprs).first()
    assert model_mae <= 0.95 * naive_mae


def test_imputation_halves_error_of_year_mean_baseline(sample_panel):
    masked_df = sample_panel.selectExpr(
        "* EXCEPT (corruption)",
        "IF(pmod(hash(year, country), 10) = 0, NULL, corruption) AS corruption",
    )
    comparison = (
        impute_factor(masked_df)
        .toPandas()
        .merge(sample_panel.toPandas(), on=["year", "country"])
    )
    comparison["year_mean"] = comparison.groupby("year")["observed"].transform("mean")
    held_out = comparison[comparison.observed.isna()].dropna(subset="corruption")
    mae = (
        held_out[["estimate", "year_mean"]]
        .sub(held_out.corruption, axis=0)
        .abs()
        .mean()
    )
    assert len(held_out) > 1000 and mae.estimate <= 0.5 * mae.year_mean


def test_year_without_observations_is_imputed_from_other_years(spark):
    rows = [(2015, "A", 1, 5.0, 1.0), (2015, "B", 2, 5.0, 1.0), (2016, "C", 1, 5.0)]
    assert (
        collect_sorted(
            impute_factor(make_panel_df(spark, rows), "gdp_per_capita"), "filled"
        )
        == [(1.0,)] * 3
    )
    assert (
        collect_sorted(impute_factor(make_panel_df(spark, rows), "health"), "filled")
        == [(None,)] * 3
    )


@pytest.mark.parametrize(
    "name",
    [
        *[
            "year_effects",
            "country_clusters",
            "score_forecast",
            "factor_imputation",
            "insight_fact_check",
        ],
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
