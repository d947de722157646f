"""Read and write the silver panel table.

Changes are first appended to a separate change log, which avoids rewriting the panel. Until they are compacted,
the current panel is the silver table with those changes applied at read time (merge-on-read).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ladderlake.operators.corrections import NEWEST_FIRST, with_null_arrival
from ladderlake.operators.merging import is_bulk, net_changes, apply_net_changes
from ladderlake.operators.panel import DEDUP_ORDER
from ladderlake.operators.sequences import top_n_per_group
from ladderlake.plans.tables import PANEL, PANEL_CHANGES, PANEL_TOTALS
from ladderlake.schema import PANEL_COLUMNS
from ladderlake.sources.lakehouse import Lakehouse

# Deduplication order for rows with the same country and year, shared by all batch and streaming jobs.
PRECEDENCE = (*NEWEST_FIRST, *DEDUP_ORDER)
# The panel's key for joins and windows. Spark sorts fastest with the highest-cardinality column first.
_SORT_KEY = ("country", "year")


def store_panel(lake: Lakehouse, panel: DataFrame, run: str | None = None) -> DataFrame:
    """Overwrite the silver table with `panel`, adding two columns to track which delivery corrected a row."""
    has_changes = lake.has_files(PANEL_CHANGES)
    stored_df = lake.write(
        PANEL, with_null_arrival(panel), None if has_changes else run
    )
    if has_changes:
        lake.clear(PANEL_CHANGES)
        lake.describe(PANEL, run)
    return stored_df.select(*PANEL_COLUMNS)


def read_pending_changes(lake: Lakehouse) -> DataFrame:
    """Read the changes awaiting compaction. Spark needs the partition filter to estimate their size."""
    return lake.read(PANEL_CHANGES).filter("revision > 0")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each key in the given change log rows."""
    return top_n_per_group(changes, _SORT_KEY, ["revision DESC", "sign DESC"], 1).drop(
        "position"
    )


def read_current_rows(lake: Lakehouse) -> DataFrame:
    """Read the panel with pending changes applied, including the arrival metadata of corrected rows."""
    stored_df = lake.read(PANEL)
    if not lake.has_files(PANEL_CHANGES):
        return stored_df
    # Upserts are sufficient: a row is only removed when another row with the same key replaces it.
    upserts = read_pending_changes(lake).filter("sign = 1")
    return apply_net_changes(
        stored_df, get_latest_changes(upserts), _SORT_KEY, log=upserts
    )


def read_current_panel(lake: Lakehouse) -> DataFrame:
    """Read the standard panel columns with pending changes applied."""
    return read_current_rows(lake).select(*PANEL_COLUMNS)


def get_latest_revision(lake: Lakehouse) -> int:
    """Return the latest pending revision, falling back to the latest one in the totals table, or 0."""
    if lake.has_files(PANEL_CHANGES):
        # The table is partitioned by revision, so parsing the file paths avoids a scan.
        return max(
            int(file.split("/")[-2].removeprefix("revision="))
            for file in lake.read(PANEL_CHANGES).inputFiles()
        )
    return (
        (lake.read(PANEL_TOTALS).agg(F.max("revision")).first()[0] or 0)
        if lake.has_files(PANEL_TOTALS)
        else 0
    )


def record_changes(lake: Lakehouse, updates: DataFrame) -> None:
    """Log the `updates` that take precedence over current rows, and the rows they replace, as the next revision.

    This is idempotent. If the panel does not exist, it is created from `updates`. Otherwise they may be read twice.
    """
    if not lake.exists(PANEL):
        lake.write(PANEL, updates)
        return
    # Applying pending changes may shuffle the panel, and a bulk merge would then shuffle all of it again.
    bulk = is_bulk(
        updates, _SORT_KEY, lake.location(PANEL).size()
    ) and not lake.has_files(PANEL_CHANGES)
    changes = net_changes(
        read_current_rows(lake), updates, _SORT_KEY, PRECEDENCE, bulk=bulk
    )
    lake.append(
        PANEL_CHANGES,
        changes.withColumn("revision", lit(get_latest_revision(lake) + 1)),
    )
