"""Queries that return approximate statistics or model estimates."""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.models.clusters import cluster_countries
from ladderlake.models.forecast import forecast_scores
from ladderlake.models.imputation import impute_factor
from ladderlake.models.moments import score_regression
from ladderlake.models.peers import nearest_peers
from ladderlake.models.profiles import factor_profiles
from ladderlake.models.year_effects import adjusted_year_means
from ladderlake.operators.standings import percentiles
from ladderlake.plans.loading import load_panel, load_reports, load_standings
from ladderlake.sources.inputs import read_aliases


def approx_panel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate yearly percentiles of the score and each factor, to show the spread around the mart means."""
    return percentiles(load_panel(spark, data_dir))


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean scores adjusted for changes in country coverage."""
    return adjusted_year_means(load_standings(spark, data_dir))


def score_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the score on the six factors for each year."""
    return score_regression(load_panel(spark, data_dir))


def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five approximate nearest neighbors by factor profile."""
    return nearest_peers(factor_profiles(load_panel(spark, data_dir)))


def country_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the countries into five clusters by factor profile."""
    return cluster_countries(factor_profiles(load_panel(spark, data_dir)))


def score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's final-year score from earlier years and return it alongside the actual score."""
    return forecast_scores(load_standings(spark, data_dir))


def factor_imputation(
    spark: SparkSession, data_dir: str, factor: str = "corruption"
) -> DataFrame:
    """Impute missing values of one factor with model predictions."""
    return impute_factor(load_panel(spark, data_dir), factor)
