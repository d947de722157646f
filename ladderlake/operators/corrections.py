"""Resolve late and corrected deliveries into current rows, merge metrics and version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from ladderlake.operators.conform import clean_reports, reject_reason, valid_reports
from ladderlake.operators.joins import lookup_join
from ladderlake.operators.panel import deduplicate_reports
from ladderlake.operators.sequences import with_range_blocks, with_neighbours
from ladderlake.runtime import materialize
from ladderlake.schema import MEASURES, PANEL_KEY, RANK, SCORE

ARRIVAL_COLUMNS = ("arrived_at", "file_id")
NEWEST_FIRST = tuple(f"{name} DESC" for name in ARRIVAL_COLUMNS)


def with_null_arrival(panel: DataFrame) -> DataFrame:
    """Add null arrival columns so that panel rows sort as older than any delivered file."""
    return panel.selectExpr(
        "*", "CAST(NULL AS TIMESTAMP_NTZ) AS arrived_at", "BIGINT(NULL) AS file_id"
    )


def latest_corrections(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one valid row per country and year, from the latest file that has one, with its arrival columns."""
    return deduplicate_reports(valid_reports(reports), aliases, prefer=ARRIVAL_COLUMNS)


def file_outcomes(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count each file's rows: total, invalid, superseded by another delivered row, and current."""
    cleaned = clean_reports(reports.select(*PANEL_KEY, RANK, SCORE, *ARRIVAL_COLUMNS))
    flagged = materialize(cleaned.withColumn("is_valid", isnull(reject_reason())))
    current = deduplicate_reports(
        flagged.filter("is_valid"), aliases, prefer=ARRIVAL_COLUMNS
    )
    return (
        flagged.unionByName(
            current.selectExpr("file_id", "year", "true AS wins"),
            allowMissingColumns=True,
        )
        .groupBy("file_id", "year")
        .agg(
            expr("count(is_valid) AS n_rows"),
            expr("count_if(NOT is_valid) AS n_invalid"),
            expr("count_if(is_valid) - count(wins) AS n_superseded"),
            expr("count(wins) AS n_in_force"),
        )
    )


def change_counts(signed_changes: DataFrame) -> DataFrame:
    """Count the panel rows that `signed_changes` inserts and updates in each year."""
    return (
        signed_changes.groupBy(*PANEL_KEY, RANK, *MEASURES)
        .agg(F.sum("sign").alias("sign"))
        .groupBy("year")
        .agg(F.sum("sign").alias("n_inserted"), expr("count_if(sign < 0) AS n_updated"))
    )


def _filter_changed_entries(entries: DataFrame) -> DataFrame:
    """Keep each key's first entry and every entry whose rank or score differs from the previous one."""
    with_previous = with_neighbours(entries, PANEL_KEY, ARRIVAL_COLUMNS, [RANK, SCORE])
    has_changed = (
        f"previous IS NULL OR previous.{RANK} != {RANK} OR previous.{SCORE} != {SCORE}"
    )
    return with_previous.filter(has_changed).select(*entries.columns)


def _build_versions(changes: DataFrame) -> DataFrame:
    validity_exprs = ("arrived_at AS valid_from", "following.arrived_at AS valid_to")
    numbered = with_neighbours(changes, PANEL_KEY, ARRIVAL_COLUMNS)
    return numbered.selectExpr(
        *PANEL_KEY, "INT(position) AS version", RANK, SCORE, "file_id", *validity_exprs
    )


def version_history(
    panel: DataFrame,
    reports: DataFrame,
    aliases: DataFrame,
    skew_threshold: int = 50_000,
) -> DataFrame:
    """Build the SCD Type 2 history of each country's yearly rank and score, with a validity interval per version.

    The panel row comes first, then each file's deduplicated row in arrival order. A country may appear in every file,
    so keys found in more than `skew_threshold` files are split into range blocks. All other keys need one shuffle.
    """
    valid_df = valid_reports(reports.select(*PANEL_KEY, RANK, SCORE, *ARRIVAL_COLUMNS))
    per_file = materialize(deduplicate_reports(valid_df, aliases, per=ARRIVAL_COLUMNS))
    entries = with_null_arrival(panel.select(*PANEL_KEY, RANK, SCORE)).unionByName(
        per_file
    )
    hot_keys = materialize(
        per_file.groupBy(*PANEL_KEY).count().filter(f"count > {skew_threshold}")
    )
    if hot_keys.isEmpty():
        return _build_versions(_filter_changed_entries(entries))
    flagged = lookup_join(
        materialize(entries), hot_keys, PANEL_KEY, ["file_id"], "left"
    )
    regular, skewed = (
        flagged.filter(condition).drop("count")
        for condition in ("count IS NULL", "count IS NOT NULL")
    )
    skewed_changes = materialize(
        _filter_changed_entries(with_range_blocks(skewed, PANEL_KEY, ARRIVAL_COLUMNS))
    )
    return _build_versions(_filter_changed_entries(regular)).unionByName(
        _build_versions(skewed_changes)
    )
