"""Tests for merge scan and shuffle counts, and for the correctness of the optimized merge plans."""

import pytest
from pyspark.sql import DataFrame

from ladderlake.operators.corrections import with_null_arrival
from ladderlake.operators.merging import is_bulk, net_changes
from ladderlake.plans import tables
from ladderlake.plans.corrections.jobs import apply_pending_changes
from ladderlake.plans.gold.jobs import rebuild_marts, refresh_small_marts
from ladderlake.plans.silver.jobs import (
    get_latest_revision,
    record_changes,
    store_panel,
    read_current_panel,
)
from ladderlake.runtime import estimate_size_bytes, materialize, create_small_df, staged
from ladderlake.schema import PANEL_KEY, RANK
from ladderlake.sources.lakehouse import _PartitionLayout
from tests.support import (
    LARGE_TABLE_CONF,
    make_panel_df,
    collect_sorted,
    session_settings,
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def record_panel_changes(lake, *rows) -> None:
    record_changes(
        lake, materialize(with_null_arrival(make_panel_df(lake.spark, rows)))
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the last DataFrame written to each table."""
    plans = {}
    original_writer = _PartitionLayout.writer

    def spy_writer(layout, df):
        plans[layout.table] = get_executed_plan(df)
        return original_writer(layout, df)

    monkeypatch.setattr(_PartitionLayout, "writer", spy_writer)
    return plans


def test_large_batch_is_scanned_once_and_pending_changes_are_deduplicated_once(
    lake, large_table_plans, written_plans
):
    store_panel(
        lake, make_panel_df(lake.spark, [(2015, "A", 5, 5.0), (2015, "B", 5, 5.0)])
    )
    record_panel_changes(
        lake, (2015, "A", 4, 5.0), (2015, "B", 6, 5.0), (2016, "C", 9, 5.0)
    )
    assert written_plans[tables.PANEL_CHANGES].count("FileScan") == 2
    record_panel_changes(lake, (2015, "A", 3, 5.0))
    apply_pending_changes(lake)
    assert written_plans[tables.PANEL].count("- Window [") == 1
    assert collect_sorted(lake.read(tables.PANEL), "country", RANK) == [
        ("A", 3),
        ("B", 5),
        ("C", 9),
    ]


def test_small_change_set_does_not_use_bulk_merge(spark):
    changes_df = make_panel_df(spark, [(2015, "A", 1, 5.0)])
    size_bytes = estimate_size_bytes(changes_df)
    assert not is_bulk(changes_df, PANEL_KEY, 2 * size_bytes)
    with session_settings(spark, LARGE_TABLE_CONF):
        assert is_bulk(changes_df, PANEL_KEY, 2 * size_bytes)
        assert not is_bulk(changes_df, PANEL_KEY, 100 * size_bytes)


@pytest.mark.parametrize("bulk", [False, True])
def test_null_keys_never_match_and_all_rows_of_duplicate_key_are_replaced(spark, bulk):
    schema = "name string, score int"
    target_df = create_small_df(
        spark,
        [(None, 1), ("alike", None), ("absent", 1), ("twice", 1), ("twice", 1)],
        schema,
    )
    changes_df = create_small_df(
        spark,
        [(None, 1), ("alike", None), ("new", 2), ("new", 2), ("twice", 1)],
        schema,
    )
    expected = [
        *[("new", 2, 1)] * 2,
        *[("twice", 1, -1)] * 2,
        ("twice", 1, 1),
        (None, 1, 1),
    ]
    assert (
        collect_sorted(net_changes(target_df, changes_df, ["name"], bulk=bulk))
        == expected
    )
    assert (
        collect_sorted(net_changes(target_df, changes_df.limit(0), ["name"], bulk=bulk))
        == []
    )


def test_pending_changes_are_deduplicated_once_per_read_and_revision_lookup_needs_no_scan(
    spark, lake, monkeypatch
):
    def spy_staged(session, df):
        merge_plans.append(get_executed_plan(df))
        return staged(session, df)

    store_panel(
        lake,
        make_panel_df(
            spark,
            [(2015, "Out", 1, 7.0), (2015, "Back", 2, 6.0), (2015, "Stays", 3, 5.0)],
        ),
    )
    rebuild_marts(lake, [tables.TOP_TEN])
    record_panel_changes(lake, (2015, "In", 9, 5.0), (2015, "Low", 30, 1.0))
    for file_id, rank in enumerate([20, 4]):
        corrections_df = make_panel_df(
            spark, [(2015, "Out", 11, 7.0), (2015, "Back", rank, None)]
        )
        record_changes(
            lake,
            materialize(with_null_arrival(corrections_df).fillna(file_id, ["file_id"])),
        )

    merge_plans = []
    monkeypatch.setattr("ladderlake.sources.lakehouse.staged", spy_staged)
    refresh_small_marts(lake)
    assert [plan.count("FileScan") for plan in merge_plans] == [2]
    assert collect_sorted(lake.read(tables.TOP_TEN), "country", RANK) == [
        ("Back", 4),
        ("In", 9),
        ("Stays", 3),
    ]
    assert get_executed_plan(read_current_panel(lake)).count("- Window [") == 1

    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    job_count_before = get_job_count()
    assert get_latest_revision(lake) == 3
    assert get_job_count() == job_count_before
