"""Queries for curating the panel using rules or logged model answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ladderlake.operators import answers, picks, prompts
from ladderlake.operators.claims import check_insights
from ladderlake.operators.movers import select_notable_countries
from ladderlake.operators.recordings import replay_calls
from ladderlake.operators.regions import with_region
from ladderlake.plans.curation.jobs import curate
from ladderlake.plans.loading import (
    create_temp_lakehouse,
    load_countries,
    load_panel,
    load_parsed,
    load_regions,
    load_standings,
)
from ladderlake.plans.silver.jobs import store_panel
from ladderlake.plans.tables import (
    ALL_CURATED,
    ALL_INSIGHTS,
    CURATED,
    PARSED_RESPONSES,
    REJECTED_RESPONSES,
    REPLAYED_CALLS,
    RULE_CURATED,
)
from ladderlake.runtime import materialize
from ladderlake.sources.inputs import (
    read_aliases,
    read_archived_insights,
    read_recordings,
    read_requests,
    read_responses,
)


def curation_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the full panel in a prompt that asks a model to pick the most informative countries."""
    return prompts.curation_prompt(load_standings(spark, data_dir))


def curation_model_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and log each pending request from the recorded calls, with a 900-token limit and a 120-second timeout."""
    calls = replay_calls(
        read_requests(spark, data_dir), read_recordings(spark, data_dir)
    )
    return create_temp_lakehouse(spark, data_dir).write(REPLAYED_CALLS, calls)


def rule_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries selected by the rules, each with its category and position in that category."""
    return select_notable_countries(load_standings(spark, data_dir))


def rule_curated_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a rule-based curated panel of the consistent leaders, top risers and top fallers."""
    panel = load_panel(spark, data_dir)
    curated = picks.build_rule_curated_panel(panel, select_notable_countries(panel))
    return create_temp_lakehouse(spark, data_dir).write(RULE_CURATED, curated)


def response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all parsed model responses, and copy invalid ones to the reject table with their raw text."""
    lake = create_temp_lakehouse(spark, data_dir)
    parsed = load_parsed(spark, data_dir).withColumn(
        "raw", when(col("status") != "ok", col("raw"))
    )
    stored = lake.write(PARSED_RESPONSES, parsed.distinct())
    lake.write(REJECTED_RESPONSES, answers.invalid_responses(stored))
    return stored.drop("answered_at", "raw")


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid responses with their raw text for inspection or retry."""
    return answers.invalid_responses(load_parsed(spark, data_dir))


def curation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel, curate it using each model's latest answer, and return the curated table."""
    lake = create_temp_lakehouse(spark, data_dir)
    store_panel(lake, load_panel(spark, data_dir))
    curate(lake, read_responses(spark, data_dir))
    return lake.read(CURATED)


def gold_ai_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated panel for every logged answer, covering all years of each valid country pick."""
    curated = picks.build_curated_panels(
        load_parsed(spark, data_dir), load_panel(spark, data_dir)
    )
    return create_temp_lakehouse(spark, data_dir).write(ALL_CURATED, curated)


def gold_ai_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the insights from every logged answer as numbered rows."""
    insights = answers.explode_insights(load_parsed(spark, data_dir))
    return (
        create_temp_lakehouse(spark, data_dir)
        .write(ALL_INSIGHTS, insights)
        .orderBy("response_id", "rank")
    )


def pick_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each picked country name exists in the panel."""
    return picks.validate_picks(
        load_parsed(spark, data_dir), load_countries(spark, data_dir)
    )


def pick_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picks that fail validation, with the country each would match after name normalization."""
    countries = materialize(load_countries(spark, data_dir))
    return picks.repair_picks(
        load_parsed(spark, data_dir), countries, read_aliases(spark, data_dir)
    )


def pick_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often and by how many models each country was picked."""
    return picks.compute_consensus(
        load_parsed(spark, data_dir), load_countries(spark, data_dir)
    )


def pick_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each answer's coverage of the leaders, risers and fallers listed in the prompt."""
    panel = load_standings(spark, data_dir)
    countries = panel.select("country").distinct()
    return picks.compute_rule_agreement(
        load_parsed(spark, data_dir), countries, select_notable_countries(panel)
    )


def pick_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each model's picks change between consecutive answers."""
    return picks.compute_stability(
        load_parsed(spark, data_dir), load_countries(spark, data_dir)
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each model's answers parse, pick valid countries and follow the prompt."""
    return picks.build_scorecard(
        load_parsed(spark, data_dir), load_countries(spark, data_dir)
    )


def curated_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scores of each model's curated countries with those of the full panel."""
    return picks.compute_selection_bias(
        load_parsed(spark, data_dir), load_standings(spark, data_dir)
    )


def insight_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boilerplate sentences that the models repeat as insights."""
    return answers.repeated_insights(load_parsed(spark, data_dir))


def insight_fact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact-check each insight, returning its claim, the evidence from the panel and a verdict."""
    panel = with_region(load_panel(spark, data_dir), load_regions(spark, data_dir))
    return check_insights(answers.explode_insights(load_parsed(spark, data_dir)), panel)


def archived_insight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same checks as `insight_fact_check` on the archived insights from earlier answers."""
    exploded = read_archived_insights(spark, data_dir).selectExpr(
        "response_id", "posexplode(key_insights)"
    )
    panel = with_region(load_panel(spark, data_dir), load_regions(spark, data_dir))
    return check_insights(
        exploded.selectExpr("response_id", "pos + 1L AS rank", "col AS insight"), panel
    )
