"""Jobs that run the pipeline from files to marts. Each layer reads the stored tables of the previous layer."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from ladderlake.operators.conform import conform, require_columns
from ladderlake.operators.deliveries import (
    inspect_files,
    raw_columns,
    raw_rows,
    get_rejected_files,
)
from ladderlake.operators.panel import build_panel
from ladderlake.plans.gold.jobs import MARTS, rebuild_marts
from ladderlake.plans.silver.jobs import store_panel
from ladderlake.plans.tables import (
    FACTOR_AVERAGES,
    PANEL,
    RANKINGS,
    RAW,
    REFUSED_FILES,
    SCORE_AVERAGES,
    TOP_TEN,
)
from ladderlake.runtime import create_small_df, staged
from ladderlake.schema import SOURCE_COLUMNS, YEARS, get_file_name
from ladderlake.sources.csv_folder import read_yearly_csv
from ladderlake.sources.lakehouse import Lakehouse, Table

log = logging.getLogger(__name__)

BRONZE_TABLES = (REFUSED_FILES, *RAW.values())
ALL_TABLES = (*BRONZE_TABLES, PANEL, *MARTS)


def load_bronze(
    lake: Lakehouse,
    tables: Sequence[Table] = BRONZE_TABLES,
    run_marker: str | None = None,
) -> list[int]:
    """Overwrite the given bronze tables from the landing folder, and return the loaded years that have accepted files.

    A table's schema is known only after all headers are read, so lines are staged by year to avoid opening each
    file twice. A year with no accepted files gets an empty table with its source columns.
    """
    years = [year for year in YEARS if RAW[year] in tables]
    landed_files = lake.landing.read(
        None if REFUSED_FILES in tables else [get_file_name(year) for year in years]
    )
    with staged(
        lake.spark, inspect_files(landed_files).drop("header"), partition_by=["year"]
    ) as files:
        columns_by_year = raw_columns(files)
        dfs_by_table = {REFUSED_FILES: get_rejected_files(files)}
        for year in years:
            column_names = columns_by_year.get(
                year, list(SOURCE_COLUMNS[year].values())
            )
            dfs_by_table[RAW[year]] = raw_rows(
                files.filter(f"year = {year}"), column_names
            )
        lake.write_all({table: dfs_by_table[table] for table in tables}, run_marker)
    return [year for year in years if year in columns_by_year]


def _load_silver(
    lake: Lakehouse, aliases: DataFrame, run_marker: str | None = None
) -> None:
    store_panel(
        lake,
        build_panel(
            conform({year: lake.read(table) for year, table in RAW.items()}), aliases
        ),
        run_marker,
    )


def _build_run_markers(
    lake: Lakehouse, aliases: DataFrame, run_id: str
) -> tuple[str, str]:
    """Return the run markers for bronze and downstream tables. Each combines the run ID with an input fingerprint."""
    digest_subquery = aliases.selectExpr(
        "bit_xor(xxhash64(alias_name, canonical_name))"
    ).scalar()
    n_files, alias_digest = (
        lake.landing.manifest().agg(count("*")).select("*", digest_subquery).first()
    )
    return (
        f"{run_id} on {n_files} files",
        f"{run_id} on {n_files} files and aliases {alias_digest}",
    )


def run_medallion(
    lake: Lakehouse,
    deliveries: DataFrame,
    aliases: DataFrame,
    run_id: str | None = None,
    stop_after: Table | None = None,
) -> list[Table]:
    """Set up the layers, land new deliveries and rebuild all tables. Return the tables written.

    To resume a failed or stopped run, pass the same `run_id`. Completed tables are skipped unless new files have
    landed or the aliases they depend on have changed. `stop_after` ends the run after the given table in
    `ALL_TABLES`.
    """
    lake.set_up()
    lake.landing.land_new(deliveries)
    bronze_marker, downstream_marker = (
        (None, None) if run_id is None else _build_run_markers(lake, aliases, run_id)
    )
    targets = (
        ALL_TABLES[: ALL_TABLES.index(stop_after) + 1] if stop_after else ALL_TABLES
    )
    markers = {
        table: bronze_marker if table in BRONZE_TABLES else downstream_marker
        for table in targets
    }
    pending = [
        table
        for table, marker in markers.items()
        if marker is None or lake.written_by(table) != marker
    ]
    log.info("The run has %d of %d tables to write", len(pending), len(ALL_TABLES))
    if pending_bronze := [table for table in BRONZE_TABLES if table in pending]:
        load_bronze(lake, pending_bronze, bronze_marker)
    if PANEL in pending:
        _load_silver(lake, aliases, downstream_marker)
    rebuild_marts(lake, [mart for mart in MARTS if mart in pending], downstream_marker)
    return pending


def run_from_raw_tables(
    lake: Lakehouse, raw_tables: Mapping[int, DataFrame], aliases: DataFrame
) -> None:
    """Rebuild all layers from one raw table per year. Nothing is written if any table is missing a source column."""
    for year in YEARS:
        require_columns(raw_tables[year], year)
    lake.set_up()
    lake.write_all({RAW[year]: raw_tables[year] for year in YEARS})
    _load_silver(lake, aliases)
    rebuild_marts(lake)


def run_from_csv_folder(
    lake: Lakehouse,
    folder: str,
    aliases: DataFrame,
    infer_types: bool = True,
    multi_line: bool = False,
) -> None:
    """Rebuild all layers from a plain folder with one CSV file per year. See `read_csv` for the read options."""
    run_from_raw_tables(
        lake,
        read_yearly_csv(lake.spark, folder, YEARS, infer_types, multi_line),
        aliases,
    )


def union_marts(lake: Lakehouse) -> DataFrame:
    """Union the four stored marts, tagging each row with its source `mart` and filling missing columns with nulls."""
    combined = create_small_df(lake.spark, [], "mart string, year int")
    for table in (TOP_TEN, RANKINGS, SCORE_AVERAGES, FACTOR_AVERAGES):
        mart_df = lake.read(table).withColumn(
            "mart", lit(f"{table.layer}_{table.name}")
        )
        combined = combined.unionByName(mart_df, allowMissingColumns=True)
    return combined


def summarize_layers(lake: Lakehouse) -> DataFrame:
    """Return the row counts of the stored layers and the means from the stored marts for each year."""
    bronze = conform({year: lake.read(table) for year, table in RAW.items()})
    dfs_by_counter = {
        "bronze_rows": bronze,
        "silver_rows": lake.read(PANEL),
        "top_ten_rows": lake.read(TOP_TEN),
        "ranking_rows": lake.read(RANKINGS),
    }
    tagged_rows = create_small_df(
        lake.spark, [(year, None) for year in YEARS], "year int, counter string"
    )
    for counter, df in dfs_by_counter.items():
        tagged_rows = tagged_rows.unionByName(
            df.selectExpr("year", f"'{counter}' AS counter")
        )
    counts = tagged_rows.groupBy("year").agg(
        *(expr(f"count_if(counter = '{name}') AS {name}") for name in dfs_by_counter)
    )
    return counts.join(lake.read(SCORE_AVERAGES), "year", "left").join(
        lake.read(FACTOR_AVERAGES), "year", "left"
    )
