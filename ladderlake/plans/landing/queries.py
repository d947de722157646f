"""Queries on the delivered files."""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.operators import deliveries
from ladderlake.plans.loading import load_files
from ladderlake.runtime import new_work_folder
from ladderlake.sources.inputs import read_deliveries
from ladderlake.sources.landing import LandingFolder


def landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the deliveries in a new folder and list its files. The second load simulates a retry and is skipped."""
    landing = LandingFolder(new_work_folder(spark, "landing"))
    delivered_files = read_deliveries(spark, data_dir)
    landing.land_once(delivered_files)
    landing.land_once(delivered_files)
    return landing.listing()


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's validation status, including the reason for any rejection."""
    return load_files(spark, data_dir).select(
        "file_id", "year", "status", "problem_columns", "n_rows"
    )


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every header variant delivered for each year, with the standard column it maps to."""
    return deliveries.header_drift(load_files(spark, data_dir))


def landing_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the column types inferred for each accepted file with those inferred for the whole year."""
    return deliveries.inferred_types(load_files(spark, data_dir))


def landing_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were redelivered unchanged. The latest file takes precedence, so these can revert a correction."""
    return deliveries.find_duplicate_files(read_deliveries(spark, data_dir))
