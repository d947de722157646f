"""Queries that load the delivered files into an empty lakehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ladderlake.operators.deliveries import column_profile
from ladderlake.plans.loading import create_temp_lakehouse
from ladderlake.plans.medallion.jobs import summarize_layers, load_bronze, run_medallion
from ladderlake.plans.silver.jobs import read_current_panel
from ladderlake.plans.tables import RAW
from ladderlake.schema import YEARS
from ladderlake.sources.inputs import read_aliases, read_deliveries


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the deliveries, load them into one raw table per year, and profile the stored columns."""
    lake = create_temp_lakehouse(spark, data_dir)
    lake.landing.land_new(read_deliveries(spark, data_dir))
    loaded_years = load_bronze(lake)
    return column_profile({year: lake.read(RAW[year]) for year in YEARS}).filter(
        col("year").isin(loaded_years)
    )


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from delivered files to marts, and summarize every layer by year."""
    lake = create_temp_lakehouse(spark, data_dir)
    run_medallion(lake, read_deliveries(spark, data_dir), read_aliases(spark, data_dir))
    return summarize_layers(lake)


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the pipeline partway through the bronze load, resume it, and return the silver table."""
    lake = create_temp_lakehouse(spark, data_dir)
    run_pipeline = partial(
        run_medallion,
        lake,
        read_deliveries(spark, data_dir),
        read_aliases(spark, data_dir),
        "initial-load",
    )
    run_pipeline(stop_after=RAW[YEARS[1]])
    run_pipeline()
    return read_current_panel(lake)
