"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ladderlake.runtime import (
    MAX_BYTES_PER_TASK,
    estimate_size_bytes,
    run_in_parallel,
    create_small_df,
    compute_parse_task_count,
)
from ladderlake.schema import (
    ALIAS_SCHEMA,
    ARCHIVE_SCHEMA,
    DELIVERY_SCHEMA,
    PUBLISHED_ALIASES,
    RECORDING_SCHEMA,
    REQUEST_SCHEMA,
    RESPONSE_SCHEMA,
    YEARS,
)
from ladderlake.sources.filesystem import SharedPath


def _get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _read_text_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table of long strings, repartitioning it if it may have too few row groups to parse on all cores."""
    df = spark.read.schema(schema).parquet(path)
    n_bytes = estimate_size_bytes(df)
    n_tasks = compute_parse_task_count(spark, n_bytes)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and 2 * n_bytes < n_tasks * MAX_BYTES_PER_TASK
        else df
    )


def read_raw_tables(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> dict[int, DataFrame]:
    """Read each year's raw table with its stored schema so that missing columns can be detected."""
    tables = run_in_parallel(
        spark,
        lambda year: spark.read.parquet(_get_table_path(data_dir, f"raw_{year}")),
        years,
    )
    return dict(zip(years, tables))


def read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping of country aliases to canonical names, which has one row per alias."""
    return spark.read.schema(ALIAS_SCHEMA).parquet(
        _get_table_path(data_dir, "country_aliases")
    )


def get_published_aliases(spark: SparkSession) -> DataFrame:
    """Return the built-in alias table for the published files."""
    return create_small_df(spark, PUBLISHED_ALIASES.items(), ALIAS_SCHEMA)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files, one row per file with its full content."""
    return _read_text_table(
        spark, _get_table_path(data_dir, "landing_files"), DELIVERY_SCHEMA
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model response log, which may contain duplicates."""
    return _read_text_table(
        spark, _get_table_path(data_dir, "model_responses"), RESPONSE_SCHEMA
    )


def read_archived_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived insight lists of older responses that are no longer in the log."""
    return _read_text_table(
        spark, _get_table_path(data_dir, "archived_insights"), ARCHIVE_SCHEMA
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending requests, each with its prompt and target model."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(
        _get_table_path(data_dir, "curation_requests")
    )


def read_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded model endpoint calls: request, latency and response."""
    return spark.read.schema(RECORDING_SCHEMA).parquet(
        _get_table_path(data_dir, "endpoint_replies")
    )


def get_report_size_bytes(spark: SparkSession, data_dir: str) -> int:
    """Return the total on-disk size of the panel's source tables."""
    folder = SharedPath.of(spark, data_dir)
    return sum(
        (folder / f"{table}.parquet").size()
        for table in ("landing_files", *(f"raw_{year}" for year in YEARS))
    )
