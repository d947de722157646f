"""Queries that store the panel built from the raw tables and then apply the delivered files to it."""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.operators.corrections import file_outcomes, version_history
from ladderlake.operators.deliveries import delivered_reports
from ladderlake.plans.corrections.jobs import (
    merge_and_refresh,
    merge_deliveries,
    restate_year,
)
from ladderlake.plans.gold.jobs import YEARLY_MARTS, rebuild_marts
from ladderlake.plans.loading import (
    create_temp_lakehouse,
    load_files,
    load_panel,
    load_standings,
)
from ladderlake.plans.silver.jobs import store_panel, read_current_panel
from ladderlake.plans.tables import PANEL, PANEL_HISTORY
from ladderlake.schema import LAST_YEAR, PANEL_COLUMNS
from ladderlake.sources.inputs import read_aliases, read_deliveries
from ladderlake.sources.lakehouse import Lakehouse


def _create_lakehouse_with_panel(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = create_temp_lakehouse(spark, data_dir)
    store_panel(lake, load_panel(spark, data_dir))
    return lake


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries and return the stored panel, with the source file ID of each corrected row."""
    lake = _create_lakehouse_with_panel(spark, data_dir)
    merge_deliveries(
        lake, read_deliveries(spark, data_dir), read_aliases(spark, data_dir)
    )
    return lake.read(PANEL).select(*PANEL_COLUMNS, "file_id")


def silver_year_replace(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Restate one year from its delivered files and return the stored panel."""
    lake = _create_lakehouse_with_panel(spark, data_dir)
    restate_year(
        lake, year, read_deliveries(spark, data_dir), read_aliases(spark, data_dir)
    )
    return read_current_panel(lake)


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each country's yearly rank and score with its validity period (SCD Type 2)."""
    reports = delivered_reports(load_files(spark, data_dir))
    versions = version_history(
        load_standings(spark, data_dir), reports, read_aliases(spark, data_dir)
    )
    return create_temp_lakehouse(spark, data_dir).write(PANEL_HISTORY, versions)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries, incrementally refresh the yearly marts, and report the changes per year."""
    lake = _create_lakehouse_with_panel(spark, data_dir)
    rebuild_marts(lake, YEARLY_MARTS)
    return merge_and_refresh(
        lake, read_deliveries(spark, data_dir), read_aliases(spark, data_dir)
    )


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each non-empty accepted file that are invalid, superseded or current after the merge."""
    return file_outcomes(
        delivered_reports(load_files(spark, data_dir)), read_aliases(spark, data_dir)
    )
