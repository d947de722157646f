"""Queries that build the dashboard for the latest answers and each chart's dataset for every logged answer."""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.operators import dashboard
from ladderlake.operators.answers import get_latest_answers, explode_insights
from ladderlake.operators.picks import build_curated_panels, count_valid_picks
from ladderlake.operators.sequences import sort_within_groups
from ladderlake.plans.curation.jobs import curate
from ladderlake.plans.dashboard.jobs import refresh_dashboard
from ladderlake.plans.loading import (
    create_temp_lakehouse,
    load_countries,
    load_panel,
    load_parsed,
    load_standings,
)
from ladderlake.plans.silver.jobs import store_panel
from ladderlake.sources.inputs import read_responses

_RUN_COLUMN = "response_id"


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and curate the panel, refresh the five dashboard datasets, and return their values in long format."""
    lake = create_temp_lakehouse(spark, data_dir)
    store_panel(lake, load_panel(spark, data_dir))
    curate(lake, read_responses(spark, data_dir))
    return refresh_dashboard(lake)


def dashboard_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard insights from each model's latest valid answer, ordered by model and rank."""
    insights = explode_insights(get_latest_answers(load_parsed(spark, data_dir)))
    return insights.select("llm_model", "rank", "insight").orderBy("llm_model", "rank")


def dashboard_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten curated countries by mean score for each answer."""
    scores = dashboard.mean_scores(load_standings(spark, data_dir))
    return dashboard.top_countries(
        build_curated_panels(load_parsed(spark, data_dir), scores), _RUN_COLUMN
    )


def dashboard_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly scores of each answer's curated countries."""
    curated = build_curated_panels(
        load_parsed(spark, data_dir), load_standings(spark, data_dir)
    )
    return sort_within_groups(
        dashboard.score_trends(curated, _RUN_COLUMN), _RUN_COLUMN, "year", "country"
    )


def dashboard_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly means of five factors across each answer's curated countries."""
    curated = build_curated_panels(
        load_parsed(spark, data_dir), load_panel(spark, data_dir)
    )
    return sort_within_groups(
        dashboard.yearly_factor_means(curated, _RUN_COLUMN), _RUN_COLUMN, "year"
    )


def dashboard_country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct curated countries for each valid answer."""
    return count_valid_picks(
        load_parsed(spark, data_dir), load_countries(spark, data_dir)
    )
