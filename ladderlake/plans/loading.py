"""Shared helpers that load query inputs from a data directory and create a temporary lakehouse for query output."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ladderlake.operators.answers import parse_responses
from ladderlake.operators.conform import conform
from ladderlake.operators.deliveries import inspect_files
from ladderlake.operators.panel import build_panel, get_panel_countries
from ladderlake.operators.regions import resolve_country_regions
from ladderlake.runtime import new_work_folder
from ladderlake.schema import EXTRA_COLUMNS, FACTORS, YEARS
from ladderlake.sources.inputs import (
    read_aliases,
    read_deliveries,
    read_raw_tables,
    read_responses,
    get_report_size_bytes,
)
from ladderlake.sources.lakehouse import LAYERS, Lakehouse

_BYTES_PER_SHARD = 4 * 1024**3


def load_reports(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Load the raw tables with standard column names and string values."""
    return conform(read_raw_tables(spark, data_dir, years))


def load_reports_with(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the reports with `extra_columns` included, for the years that have at least one of them."""
    years = [
        year
        for year, columns in EXTRA_COLUMNS.items()
        if set(columns) & set(extra_columns)
    ]
    return conform(read_raw_tables(spark, data_dir, years), extra_columns)


def load_panel(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Build the panel from the raw tables."""
    return build_panel(
        load_reports(spark, data_dir, years), read_aliases(spark, data_dir)
    )


def load_standings(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = YEARS,
    max_rank: int | None = None,
) -> DataFrame:
    """Build the panel without its factors, reading only three of the nine source columns."""
    return build_panel(
        load_reports(spark, data_dir, years).drop(*FACTORS),
        read_aliases(spark, data_dir),
        max_rank,
    )


def load_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct countries in the panel."""
    return get_panel_countries(
        load_reports(spark, data_dir).drop(*FACTORS), read_aliases(spark, data_dir)
    )


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each country's region from the early raw tables, where available."""
    return resolve_country_regions(
        load_reports_with(spark, data_dir, "region"), read_aliases(spark, data_dir)
    )


def load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and inspect the delivered files."""
    return inspect_files(read_deliveries(spark, data_dir))


def load_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the logged model responses."""
    return parse_responses(read_responses(spark, data_dir))


def compute_shard_count(n_bytes: int) -> int:
    """Return the shards per year needed to keep panel partitions to a few GB, since merges rewrite whole partitions."""
    return max(1, math.ceil(n_bytes / len(YEARS) / _BYTES_PER_SHARD))


def create_temp_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Empty layers of their own below `spark.checkpoint.dir`, so that queries never disturb each other's results."""
    root = new_work_folder(spark, "lake")
    namespaces = {layer: f"{root.name}_{layer}" for layer in LAYERS}
    shards = compute_shard_count(get_report_size_bytes(spark, data_dir))
    lake = Lakehouse(
        spark,
        root.uri,
        **namespaces,
        shards=shards,
        catalog=spark.catalog.currentCatalog(),
    )
    lake.set_up()
    return lake
