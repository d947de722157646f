"""Propagate regions, which appear only in the early reports, to all years of the panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, struct, xxhash64

from ladderlake.operators.aliases import aggregate_by_country
from ladderlake.operators.marts import means
from ladderlake.operators.sequences import top_n_per_group, with_running_total
from ladderlake.runtime import get_shuffle_partitions
from ladderlake.schema import MEASURES, RANK, SCORE

UNKNOWN_REGION = "Unknown"
_BLOCKS_PER_TASK = 16


def resolve_country_regions(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each country's most frequent region across all reports, valid or not. Ties go to the first by code point."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("country", "region").agg(F.sum("n").alias("n"))

    reported_regions = reports.selectExpr(
        "trim(country) AS country", "trim(region) AS region", "1 AS n"
    ).filter("region != ''")
    return (
        aggregate_by_country(reported_regions, aliases, sum_counts)
        .groupBy("country")
        .agg(expr("min(struct(-n, region)).region AS region"))
    )


def with_region(panel: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each country's `region` to the panel, defaulting to `Unknown`."""
    return panel.join(regions, "country", "left").fillna(UNKNOWN_REGION, ["region"])


def compute_region_averages(regional_panel: DataFrame) -> DataFrame:
    """Compute the country count and the mean of every measure for each region and year."""
    return means(regional_panel, ["region", "year"], MEASURES)


def region_leaders(regional_panel: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` best-ranked countries per region and year, breaking ties by higher score, then by name."""
    leaders = top_n_per_group(
        regional_panel, ["region", "year"], [RANK, f"{SCORE} DESC", "country"], n
    )
    return leaders.select("region", "year", "position", "country", RANK, SCORE)


def region_sample(
    regional_panel: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Return full histories for a stratified sample of exactly one in `one_in` countries per region, rounded up.

    Countries with the lowest hash of name and seed are selected, so the sample is deterministic and independent of
    ranks and scores. The hash's leading bits split even the largest region into blocks that are numbered in parallel.
    """
    histories = (
        regional_panel.groupBy("country", "region")
        .agg(collect_list(struct("year", RANK, SCORE)).alias("history"))
        .withColumn("lot", xxhash64("country", lit(seed)))
    )
    block_bits = (
        _BLOCKS_PER_TASK * get_shuffle_partitions(histories.sparkSession)
    ).bit_length()
    ranked_by_hash = with_running_total(
        histories, ["region"], ["lot", "country"], block=f"lot >> {64 - block_bits}"
    )
    return ranked_by_hash.filter(f"before * {one_in} < total").selectExpr(
        "region", "country", "inline(history)"
    )
