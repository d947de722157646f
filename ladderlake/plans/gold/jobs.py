"""Jobs that keep the gold marts in sync with the stored panel.

The panel is aggregated once into counts and sums per year. Both marts of yearly means are derived from those totals.
"""

from collections.abc import Collection

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ladderlake.operators import marts
from ladderlake.plans.silver.jobs import (
    get_latest_changes,
    get_latest_revision,
    read_current_panel,
    read_pending_changes,
)
from ladderlake.plans.tables import (
    FACTOR_AVERAGES,
    PANEL_CHANGES,
    PANEL_TOTALS,
    RANKINGS,
    SCORE_AVERAGES,
    TOP_TEN,
)
from ladderlake.schema import FACTORS, PANEL_KEY, RANK, SCORE
from ladderlake.sources.lakehouse import Lakehouse, Table

YEARLY_MARTS = (PANEL_TOTALS, SCORE_AVERAGES, FACTOR_AVERAGES)
MARTS = (TOP_TEN, RANKINGS, *YEARLY_MARTS)

_MEASURES_BY_MART = {SCORE_AVERAGES: (SCORE,), FACTOR_AVERAGES: FACTORS}


def _write_means(
    lake: Lakehouse, tables: Collection[Table], run_marker: str | None = None
) -> None:
    targets = [mart for mart in _MEASURES_BY_MART if mart in tables]
    lake.write_all(
        {
            mart: marts.means_from_totals(
                lake.read(PANEL_TOTALS), _MEASURES_BY_MART[mart]
            )
            for mart in targets
        },
        run_marker,
    )


def rebuild_marts(
    lake: Lakehouse, tables: Collection[Table] = MARTS, run_marker: str | None = None
) -> None:
    """Recompute the given marts from the full current panel and overwrite them."""
    builders = {
        TOP_TEN: marts.top_ranked,
        RANKINGS: marts.rank_history,
        PANEL_TOTALS: lambda panel: marts.compute_yearly_totals(panel).withColumn(
            "revision", lit(get_latest_revision(lake))
        ),
    }
    lake.write_all(
        {
            mart: build(read_current_panel(lake))
            for mart, build in builders.items()
            if mart in tables
        },
        run_marker,
    )
    _write_means(lake, tables, run_marker)


def refresh_small_marts(lake: Lakehouse) -> None:
    """Apply pending changes to the top-ten and yearly mean marts, if they exist, without reading the panel.

    New rows are added to the totals and retracted rows are subtracted. The totals store the last applied revision as
    a high-water mark, so a rerun does not double-count changes.
    """
    changes = read_pending_changes(lake)
    if lake.exists(TOP_TEN):
        is_top = f"{RANK} <= {marts.TOP_RANK}"
        updates = get_latest_changes(changes.filter(is_top)).withColumn(
            RANK, expr(f"IF(sign = 1, {RANK}, NULL)")
        )
        # Shuffling the whole mart is cheaper than rereading the changes, unless rank ties make it the larger table.
        is_mart_smaller = (
            lake.location(TOP_TEN).size() <= lake.location(PANEL_CHANGES).size()
        )
        lake.merge(
            TOP_TEN,
            updates.select(*PANEL_KEY, RANK, SCORE),
            PANEL_KEY,
            keep=is_top,
            bulk=is_mart_smaller,
        )
    if lake.exists(PANEL_TOTALS):
        totals = lake.read(PANEL_TOTALS)
        new_changes = changes.filter(
            col("revision") > (totals.agg(F.max("revision")).first()[0] or 0)
        )
        updated_totals = marts.add_totals(
            totals.drop("revision"),
            marts.compute_yearly_totals(new_changes, weight="sign"),
        )
        lake.write(
            PANEL_TOTALS,
            updated_totals.withColumn("revision", lit(get_latest_revision(lake))),
        )
        _write_means(lake, _MEASURES_BY_MART)
