"""Queries that build the panel from the raw tables and report on data quality."""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.operators import aliases, names, quality
from ladderlake.operators.panel import build_panel, profile_panel
from ladderlake.plans.loading import (
    create_temp_lakehouse,
    load_countries,
    load_panel,
    load_reports,
    load_reports_with,
    load_standings,
)
from ladderlake.plans.silver.jobs import store_panel
from ladderlake.plans.tables import REJECTED_ROWS
from ladderlake.sources.inputs import read_aliases


def conform_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all raw tables under standard column names, adding the year and leaving string values unchanged."""
    return load_reports(spark, data_dir)


def silver_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, valid candidate rows for the panel, with their occurrence counts."""
    return quality.get_dedup_candidates(
        load_reports(spark, data_dir), read_aliases(spark, data_dir)
    )


def silver_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the yearly raw tables into the silver table, with one cleaned row per country and year."""
    return store_panel(
        create_temp_lakehouse(spark, data_dir), load_panel(spark, data_dir)
    )


def silver_realias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with aliases resolved transitively, so that a country renamed twice has one history."""
    return build_panel(
        load_reports(spark, data_dir),
        aliases.flatten_aliases(read_aliases(spark, data_dir)),
    )


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's row count, country count and year coverage."""
    return profile_panel(load_standings(spark, data_dir))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's distinct country names, sorted. Only these count as valid picks."""
    return load_countries(spark, data_dir).orderBy("country")


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that fail validation, each with its rejection reason."""
    return create_temp_lakehouse(spark, data_dir).write(
        REJECTED_ROWS, quality.get_rejected_reports(load_reports(spark, data_dir))
    )


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each year's raw row counts by outcome: incomplete, invalid rank, duplicate or kept."""
    return quality.reconcile_row_counts(
        load_reports(spark, data_dir), read_aliases(spark, data_dir)
    )


def silver_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries reported more than once in a year and measure how much the duplicates differ."""
    return quality.find_duplicate_keys(
        load_reports(spark, data_dir), read_aliases(spark, data_dir)
    )


def raw_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric raw column by year: nulls, unparseable values and value range."""
    return quality.profile_numeric_columns(load_reports(spark, data_dir))


def score_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows whose factors and residual parse as numbers but do not sum to the score."""
    return quality.find_score_sum_mismatches(
        load_reports_with(spark, data_dir, "residual")
    )


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and when each alias is used, and in how many years it co-occurs with its canonical name."""
    return names.summarize_alias_usage(
        load_reports(spark, data_dir), read_aliases(spark, data_dir)
    )


def alias_chain_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its final name and detect cycles in the alias table."""
    return aliases.resolve_alias_chains(read_aliases(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for panel names that differ only in case, spacing, Unicode form or an ampersand."""
    return names.find_name_variants(load_standings(spark, data_dir))


def name_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings: panel names at edit distance 1 that never occur in the same year."""
    return names.find_typo_pairs(load_standings(spark, data_dir))
