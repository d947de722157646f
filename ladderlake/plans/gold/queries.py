"""Queries that build individual marts from the raw tables, plus the summaries used as curation input."""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.operators import marts, movers
from ladderlake.plans.loading import create_temp_lakehouse, load_panel, load_standings
from ladderlake.plans.tables import FACTOR_AVERAGES, RANKINGS, SCORE_AVERAGES, TOP_TEN
from ladderlake.schema import RANK


def gold_top_ten_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of countries ranked in each year's top ten."""
    mart_df = marts.top_ranked(load_standings(spark, data_dir, max_rank=marts.TOP_RANK))
    return (
        create_temp_lakehouse(spark, data_dir)
        .write(TOP_TEN, mart_df)
        .select(*mart_df.columns)
        .orderBy("year", RANK, "country")
    )


def gold_rankings_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of ranks and scores by country and year."""
    mart_df = marts.rank_history(load_standings(spark, data_dir))
    return (
        create_temp_lakehouse(spark, data_dir)
        .write(RANKINGS, mart_df)
        .orderBy("country", "year")
    )


def gold_avg_score_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of yearly mean scores."""
    mart_df = marts.score_averages(load_standings(spark, data_dir))
    return (
        create_temp_lakehouse(spark, data_dir)
        .write(SCORE_AVERAGES, mart_df)
        .orderBy("year")
    )


def gold_factor_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of yearly means for the six factors."""
    mart_df = marts.factor_averages(load_panel(spark, data_dir))
    return (
        create_temp_lakehouse(spark, data_dir)
        .write(FACTOR_AVERAGES, mart_df)
        .orderBy("year")
    )


def year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and country count for each year."""
    return marts.year_summary(load_standings(spark, data_dir))


def rank_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ranks by year for the countries present in every year, and add their overall rank change."""
    return movers.rank_pivot(load_standings(spark, data_dir))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five risers and top five fallers by rank change from the first year to the last."""
    return movers.rank_movers(load_standings(spark, data_dir))


def consistent_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight countries most often ranked in the top five."""
    return movers.consistent_top(
        load_standings(spark, data_dir, max_rank=movers.LEADING_RANK)
    )
