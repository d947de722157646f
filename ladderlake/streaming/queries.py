"""Queries that replay stored input through a streaming job, with restarts, and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.operators.conform import source_columns
from ladderlake.plans import tables
from ladderlake.plans.corrections.jobs import apply_pending_changes
from ladderlake.plans.gold.jobs import rebuild_marts
from ladderlake.plans.loading import create_temp_lakehouse, load_countries, load_panel
from ladderlake.plans.silver.jobs import store_panel, read_current_panel
from ladderlake.runtime import staged
from ladderlake.schema import PANEL_KEY, RANK, SCORE
from ladderlake.sources.inputs import (
    read_aliases,
    read_deliveries,
    read_raw_tables,
    read_responses,
)
from ladderlake.streaming import jobs
from ladderlake.streaming.replay import replay


def stream_landing_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every delivered file exactly once and return the raw reports."""
    lake = create_temp_lakehouse(spark, data_dir)
    replay(
        [read_deliveries(spark, data_dir)],
        lambda deliveries: jobs.ingest_files(lake, deliveries),
    )
    return lake.read(tables.RAW_REPORTS)


def stream_silver_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rows of all raw tables and return the stored panel."""
    lake = create_temp_lakehouse(spark, data_dir)
    aliases = read_aliases(spark, data_dir)
    raw_tables = {
        year: source_columns(df, year)
        for year, df in read_raw_tables(spark, data_dir).items()
    }
    replay(
        list(raw_tables.values()),
        lambda *streams: jobs.upsert_panel_stream(
            lake, dict(zip(raw_tables, streams)), aliases
        ),
    )
    apply_pending_changes(lake)
    return read_current_panel(lake)


def stream_gold_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-ten mart from the raw tables, stream all delivered corrections and return the updated mart."""
    lake = create_temp_lakehouse(spark, data_dir)
    aliases = read_aliases(spark, data_dir)
    store_panel(lake, load_panel(spark, data_dir))
    rebuild_marts(lake, [tables.TOP_TEN])
    replay(
        [read_deliveries(spark, data_dir)],
        lambda deliveries: jobs.upsert_top_ten_stream(lake, deliveries, aliases),
    )
    return lake.read(tables.TOP_TEN).select(*PANEL_KEY, RANK, SCORE)


def stream_latest_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses and return each model's current selection."""
    lake = create_temp_lakehouse(spark, data_dir)
    with staged(spark, load_countries(spark, data_dir)) as countries:
        replay(
            [read_responses(spark, data_dir)],
            lambda responses: jobs.upsert_selections_stream(lake, responses, countries),
        )
    return lake.read(tables.SELECTIONS)


def stream_daily_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses and return the daily counts of usable and malformed responses per model."""
    lake = create_temp_lakehouse(spark, data_dir)
    replay(
        [read_responses(spark, data_dir)],
        lambda responses: jobs.count_daily_responses(lake, responses),
    )
    return lake.read(tables.DAILY_RESPONSES)
