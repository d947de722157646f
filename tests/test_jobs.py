"""Tests for lakehouse batch jobs: idempotent reruns, resumed runs and out-of-order corrections."""

import pytest

from ladderlake.operators import marts
from ladderlake.operators.conform import MissingColumnError
from ladderlake.plans import tables
from ladderlake.plans.corrections.jobs import (
    merge_and_refresh,
    merge_deliveries,
    restate_year,
)
from ladderlake.plans.gold.jobs import YEARLY_MARTS, rebuild_marts
from ladderlake.plans.medallion.jobs import (
    ALL_TABLES,
    BRONZE_TABLES,
    summarize_layers,
    run_from_csv_folder,
    run_medallion,
)
from ladderlake.plans.silver.jobs import store_panel, read_current_panel
from ladderlake.schema import RANK, SCORE, YEARS, get_file_name
from ladderlake.sources.lakehouse import Lakehouse
from tests.support import (
    make_aliases_df,
    assert_marts_match_panel,
    day,
    make_deliveries_df,
    make_delivery,
    make_panel_df,
    collect_sorted,
    list_parquet_files,
)

FILES = [
    make_delivery(1, 2015, 0, "A,1,7", "Old B,2,6", "B,12,5"),
    make_delivery(2, 2019, 0, "A,11,5,0.5", "C,N/A,4"),
    (3, "notes.txt", day(0), "Not a report"),
]
LAYER_COUNTS = [
    (2015, 3, 2, 2, 2),
    *((year, 0, 0, 0, 0) for year in YEARS[1:-1]),
    (2019, 2, 1, 0, 1),
]
PANEL = [(2015, "A", 1, 7.0, 1.5), (2015, "B", 2, 6.0, 0.5), (2016, "A", 1, 7.0)]


def get_layer_counts(lake) -> list[tuple]:
    return [row[:5] for row in collect_sorted(summarize_layers(lake))]


def run(lake, files=FILES, **options) -> list:
    return run_medallion(
        lake,
        make_deliveries_df(lake.spark, *files),
        make_aliases_df(lake.spark, {"Old B": "B"}),
        **options,
    )


def test_rerun_overwrites_all_tables_without_adding_rows(spark, lake):
    run(lake)
    files_before = list_parquet_files(lake.root) - list_parquet_files(
        lake.landing.folder.uri
    )
    assert run(lake) == list(ALL_TABLES)
    assert files_before.isdisjoint(list_parquet_files(lake.root))
    assert get_layer_counts(lake) == LAYER_COUNTS
    assert collect_sorted(lake.read(tables.REFUSED_FILES), "file_id", "status") == [
        (3, "ignored")
    ]
    assert all(
        spark.catalog.getTable(lake.full_name(table)).description == table.comment
        for table in ALL_TABLES
    )


def test_run_resumes_after_last_completed_table(lake):
    stop_points = [tables.REFUSED_FILES, tables.RAW[2017], tables.PANEL, None]
    written_tables = [
        table
        for stop_point in stop_points
        for table in run(lake, run_id="nightly", stop_after=stop_point)
    ]
    assert written_tables == list(ALL_TABLES)
    assert get_layer_counts(lake) == LAYER_COUNTS


def test_resumed_run_restarts_when_new_files_have_landed(lake):
    run(lake, FILES[1:], run_id="nightly", stop_after=tables.RAW[2016])
    assert run(lake, run_id="nightly") == list(ALL_TABLES)
    assert get_layer_counts(lake) == LAYER_COUNTS


def test_resumed_run_applies_changed_aliases_without_rewriting_bronze(spark, lake):
    run(lake, run_id="nightly", stop_after=tables.PANEL)
    written_tables = run_medallion(
        lake,
        make_deliveries_df(spark, *FILES),
        make_aliases_df(spark, {"Old B": "New B"}),
        "nightly",
    )
    assert written_tables == list(ALL_TABLES[len(BRONZE_TABLES) :])
    assert collect_sorted(lake.read(tables.TOP_TEN), "country") == [("A",), ("New B",)]


def test_csv_load_validates_input_before_writing_typed_bronze_tables(
    spark, lake, tmp_path
):
    for year in YEARS[:-1]:
        (tmp_path / get_file_name(year)).write_text(
            make_delivery(0, year, 0, "007,3,5.5,N/A,3000000000")[3]
        )
    with pytest.raises(FileNotFoundError, match="lacks 2019.csv"):
        run_from_csv_folder(lake, str(tmp_path), make_aliases_df(spark))
    (tmp_path / "2019.csv").write_text("Score\n1")
    with pytest.raises(
        MissingColumnError, match="raw_2019 lacks the source column country_or_region"
    ):
        run_from_csv_folder(lake, str(tmp_path), make_aliases_df(spark))
    assert not list_parquet_files(lake.root)
    (tmp_path / "2019.csv").write_text(make_delivery(0, 2019, 0)[3])
    run_from_csv_folder(lake, str(tmp_path), make_aliases_df(spark))
    dtypes = [dtype for _, dtype in lake.read(tables.RAW[2015]).dtypes]
    assert dtypes[:5] == ["string", "int", "double", "string", "bigint"]
    assert collect_sorted(lake.read(tables.RANKINGS)) == [
        ("007", year, 3, 5.5) for year in YEARS[:-1]
    ]


@pytest.mark.parametrize("batches", [[[0], [1, 2], [0]], [[2], [1], [0]]])
def test_merge_upserts_full_row_from_latest_file_regardless_of_order(
    spark, lake, batches
):
    files = [
        make_delivery(9, 2015, 1, "A,3,6.5,2", "New,4,5"),
        make_delivery(5, 2015, 2, "A,8,4,3"),
        make_delivery(6, 2015, 2, "A,30,3", "A,40,9", "B,0,9"),
    ]
    store_panel(lake, make_panel_df(spark, PANEL))
    for batch in batches:
        merge_deliveries(
            lake,
            make_deliveries_df(spark, *(files[index] for index in batch)),
            make_aliases_df(spark),
        )
    assert collect_sorted(
        lake.read(tables.PANEL), "year", "country", RANK, "gdp_per_capita", "file_id"
    ) == [
        (2015, "A", 30, None, 6),
        (2015, "B", 2, 0.5, None),
        (2015, "New", 4, None, 9),
        (2016, "A", 1, None, None),
    ]


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, lake):
    store_panel(lake, make_panel_df(spark, PANEL))
    rebuild_marts(lake)
    files = make_deliveries_df(
        spark,
        make_delivery(1, 2015, 0, "A,1,7,1.5", "B,2,3", "C,3,2"),
        make_delivery(2, 2017, 0, "A,1,4"),
    )
    columns = (
        "year",
        "n_inserted",
        "n_updated",
        "n_countries",
        "avg_score_before",
        f"avg_{SCORE}",
    )
    first_run, second_run = (
        collect_sorted(merge_and_refresh(lake, files, make_aliases_df(spark)), *columns)
        for _ in range(2)
    )
    assert first_run == [
        (2015, 1, 1, 3, 6.5, 4.0),
        (2016, 0, 0, 1, 7.0, 7.0),
        (2017, 1, 0, 1, None, 4.0),
    ]
    assert second_run == [
        (year, 0, 0, n_countries, mean, mean)
        for year, _, _, n_countries, _, mean in first_run
    ]
    assert collect_sorted(lake.read(tables.FACTOR_AVERAGES)) == collect_sorted(
        marts.factor_averages(read_current_panel(lake))
    )


def test_refresh_retry_recovers_from_failed_mart_overwrite(spark, lake, monkeypatch):
    def failing_means_from_totals(parts, measures):
        return means_from_totals(parts, measures).filter(
            "assert_true(year < 0, 'lost') IS NULL"
        )

    store_panel(lake, make_panel_df(spark, PANEL))
    rebuild_marts(lake, YEARLY_MARTS)
    files = make_deliveries_df(spark, make_delivery(1, 2015, 0, "B,2,3"))
    means_from_totals = marts.means_from_totals
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(marts, "means_from_totals", failing_means_from_totals)
        merge_and_refresh(lake, files, make_aliases_df(spark))
    merge_and_refresh(lake, files, make_aliases_df(spark))
    assert collect_sorted(lake.read(tables.SCORE_AVERAGES)) == [
        (2015, 5.0),
        (2016, 7.0),
    ]


@pytest.mark.parametrize("last_step", ["append", "merge", "apply"])
def test_merge_retry_recovers_from_failure_after_any_step(
    spark, lake, monkeypatch, last_step
):
    def run_step_then_fail(*args, **kwargs):
        original_step(*args, **kwargs)
        raise OSError("lost")

    store_panel(lake, make_panel_df(spark, PANEL))
    rebuild_marts(lake)
    files = make_deliveries_df(
        spark, make_delivery(1, 2015, 0, "B,20,3", "C,2,5,1e306")
    )
    original_step = getattr(Lakehouse, last_step)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Lakehouse, last_step, run_step_then_fail)
        merge_deliveries(lake, files, make_aliases_df(spark))
    merge_deliveries(lake, files, make_aliases_df(spark))
    assert collect_sorted(lake.read(tables.SCORE_AVERAGES)) == [
        (2015, 5.0),
        (2016, 7.0),
    ]
    assert_marts_match_panel(lake)
    files_before = list_parquet_files(lake.root)
    merge_deliveries(lake, files, make_aliases_df(spark))
    assert list_parquet_files(lake.root) == files_before


def test_restate_year_replaces_year_with_delivered_rows(spark, lake):
    store_panel(lake, make_panel_df(spark, PANEL))
    files = make_deliveries_df(
        spark, make_delivery(1, 2015, 0, "C,5,5"), make_delivery(2, 2016, 0, "D,5,5")
    )
    restate_year(lake, 2015, files, make_aliases_df(spark))
    assert collect_sorted(read_current_panel(lake), "year", "country") == [
        (2015, "C"),
        (2016, "A"),
    ]
    with pytest.raises(ValueError, match="1999"):
        restate_year(lake, 1999, files, make_aliases_df(spark))
