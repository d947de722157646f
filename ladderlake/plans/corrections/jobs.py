"""Jobs that update the stored panel in place. Each is idempotent and safe to restart after a failure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from ladderlake.operators import corrections
from ladderlake.operators.deliveries import delivered_reports, inspect_files
from ladderlake.operators.marts import means_from_totals
from ladderlake.operators.panel import build_panel
from ladderlake.plans.gold.jobs import MARTS, rebuild_marts, refresh_small_marts
from ladderlake.plans.silver.jobs import (
    PRECEDENCE,
    get_latest_changes,
    record_changes,
    read_pending_changes,
)
from ladderlake.plans.tables import (
    PANEL,
    PANEL_CHANGES,
    PANEL_TOTALS,
    RANKINGS,
    REFRESH_REPORT,
)
from ladderlake.runtime import create_small_df, staged
from ladderlake.schema import MEASURES, PANEL_KEY, SCORE, YEARS, get_file_name
from ladderlake.sources.lakehouse import Lakehouse

_COUNT_COLUMNS = ["n_inserted", "n_updated", "n_countries"]
_MEAN_COLUMNS = ["avg_score_before", *(f"avg_{name}" for name in MEASURES)]


def delivered_corrections(deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the best valid row for each country and year from the latest accepted file that has one."""
    return corrections.latest_corrections(
        delivered_reports(inspect_files(deliveries)), aliases
    )


def apply_pending_changes(lake: Lakehouse, compaction_ratio: float = 0.0) -> None:
    """Apply pending changes to the existing marts and the silver table.

    The small marts are always refreshed. The silver table and the rankings mart are as large as the panel, so they are
    rewritten only when the changes exceed `compaction_ratio` times its size in bytes. The change log is cleared last,
    so the next call completes any work interrupted by a failure.
    """
    if not lake.has_files(PANEL_CHANGES):
        return
    refresh_small_marts(lake)
    if (
        lake.location(PANEL_CHANGES).size()
        > compaction_ratio * lake.location(PANEL).size()
    ):
        upserts = read_pending_changes(lake).filter("sign = 1")
        lake.apply(PANEL, get_latest_changes(upserts), PANEL_KEY, log=upserts)
        if lake.exists(RANKINGS):
            rebuild_marts(lake, [RANKINGS])
        lake.clear(PANEL_CHANGES)


def _record_deliveries(
    lake: Lakehouse, deliveries: DataFrame, aliases: DataFrame
) -> None:
    with staged(lake.spark, delivered_corrections(deliveries, aliases)) as updates:
        record_changes(lake, updates)


def merge_deliveries(
    lake: Lakehouse, deliveries: DataFrame, aliases: DataFrame
) -> None:
    """Upsert valid rows from accepted files into the stored panel and its marts. The latest file takes precedence.

    Each row stores its source file's arrival time, so the result does not depend on merge order or batching.
    If neither the marts nor the change log exist, rows are merged directly into the panel.
    """
    if any(map(lake.exists, (PANEL_CHANGES, *MARTS))):
        _record_deliveries(lake, deliveries, aliases)
        apply_pending_changes(lake)
    else:
        with staged(lake.spark, delivered_corrections(deliveries, aliases)) as updates:
            lake.merge(PANEL, updates, PANEL_KEY, PRECEDENCE)


def merge_and_refresh(
    lake: Lakehouse, deliveries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Merge deliveries as in `merge_deliveries` and report the changes to the yearly marts, which must exist."""
    _record_deliveries(lake, deliveries, aliases)
    totals = lake.read(PANEL_TOTALS)
    counts = create_small_df(
        lake.spark, [], "year int, n_inserted long, n_updated long"
    )
    if lake.has_files(PANEL_CHANGES):
        is_new = col("revision") > zeroifnull(totals.agg(F.max("revision")).scalar())
        counts = corrections.change_counts(read_pending_changes(lake).filter(is_new))
    means_before = means_from_totals(totals, [SCORE]).toDF("year", "avg_score_before")
    with staged(lake.spark, counts.join(means_before, "year", "full")) as stats_before:
        apply_pending_changes(lake)
        totals = lake.read(PANEL_TOTALS)
        report = totals.join(stats_before, "year").join(
            means_from_totals(totals, MEASURES), "year"
        )
        return lake.write(
            REFRESH_REPORT,
            report.fillna(0, _COUNT_COLUMNS).select(
                "year", *_COUNT_COLUMNS, *_MEAN_COLUMNS
            ),
        )


def restate_year(
    lake: Lakehouse, year: int, deliveries: DataFrame, aliases: DataFrame
) -> None:
    """Overwrite one year of the stored panel from that year's deliveries, leaving other years' files untouched."""
    if year not in YEARS:
        raise ValueError(f"There is no header dialect for the year {year}")
    reports = delivered_reports(
        inspect_files(deliveries.filter(col("file_name") == get_file_name(year)))
    )
    panel = build_panel(reports, aliases)
    apply_pending_changes(lake)
    lake.replace_where(PANEL, corrections.with_null_arrival(panel), col("year") == year)
