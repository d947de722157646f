"""Queries for country trends and comparisons."""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.models.moments import correlations
from ladderlake.operators import regions, standings, trends, uncertainty
from ladderlake.plans.loading import (
    load_panel,
    load_regions,
    load_reports_with,
    load_standings,
)
from ladderlake.schema import FIRST_YEAR, LAST_YEAR
from ladderlake.sources.inputs import read_aliases


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's change in rank and score since its previous year in the panel."""
    return trends.yearly_changes(load_standings(spark, data_dir))


def country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's coverage, best and worst rank, mean score and score trend."""
    return trends.country_trends(load_standings(spark, data_dir))


def panel_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each country's yearly scores by linear interpolation."""
    return trends.fill_gaps(load_standings(spark, data_dir))


def top_ten_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries that entered, stayed in or left the top ten in each year."""
    return trends.top_turnover(load_standings(spark, data_dir))


def factor_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's change from the first year to the last, with the factor that changed most."""
    return trends.leading_factor_changes(
        load_panel(spark, data_dir, years=(FIRST_YEAR, LAST_YEAR))
    )


def rank_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each year's ranks from the scores and return them alongside the published ranks."""
    return standings.recompute_ranks(load_standings(spark, data_dir))


def rank_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's best and worst possible rank for the years that report score uncertainty."""
    reports = load_reports_with(spark, data_dir, *uncertainty.UNCERTAINTY_COLUMNS)
    return uncertainty.with_rank_ranges(
        uncertainty.compute_score_intervals(reports, read_aliases(spark, data_dir))
    )


def score_decile_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the countries in each score decile transition from the first year to the last."""
    return standings.decile_moves(
        load_standings(spark, data_dir, years=(FIRST_YEAR, LAST_YEAR))
    )


def factor_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries per year and factor."""
    return standings.factor_leaders(load_panel(spark, data_dir))


def panel_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's score and factor outliers, which distort the means in the marts."""
    return standings.outliers(load_panel(spark, data_dir))


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of the score and factors for each year."""
    return correlations(load_panel(spark, data_dir))


def region_year_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and factor means per region and year."""
    return regions.compute_region_averages(
        regions.with_region(load_panel(spark, data_dir), load_regions(spark, data_dir))
    )


def region_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-ranked countries per region and year."""
    return regions.region_leaders(
        regions.with_region(
            load_standings(spark, data_dir), load_regions(spark, data_dir)
        )
    )


def region_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of countries, stratified by region, with their full histories."""
    return regions.region_sample(
        regions.with_region(
            load_standings(spark, data_dir), load_regions(spark, data_dir)
        )
    )
