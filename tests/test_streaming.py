"""Tests for streaming jobs across restarts, failed micro-batches and late-arriving data."""

import os
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from ladderlake.plans import tables
from ladderlake.plans.corrections.jobs import apply_pending_changes
from ladderlake.plans.gold.jobs import YEARLY_MARTS, rebuild_marts
from ladderlake.plans.silver.jobs import store_panel, read_current_panel
from ladderlake.runtime import create_small_df
from ladderlake.schema import DELIVERY_SCHEMA, RANK, RESPONSE_SCHEMA, get_raw_schema
from ladderlake.sources.lakehouse import Lakehouse
from ladderlake.streaming import jobs
from ladderlake.streaming.replay import read_parquet_stream, await_queries
from tests.support import (
    make_aliases_df,
    assert_marts_match_panel,
    day,
    make_deliveries_df,
    make_delivery,
    pad_row,
    make_panel_df,
    make_response,
    collect_sorted,
    list_parquet_files,
)


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for functions that append rows to a job's source directory and run it from its checkpoint."""

    def make_feed(schema, start_job):
        def feed(*rows):
            if rows:
                create_small_df(spark, rows, schema).write.parquet(
                    str(tmp_path / "inbox"), mode="append"
                )
            await_queries(
                start_job(read_parquet_stream(spark, str(tmp_path / "inbox"), schema))
            )

        return feed

    return make_feed


@pytest.fixture
def crash_after_merge(monkeypatch):
    """Return a function that injects a failure after the next merge is written but before its micro-batch commits."""

    def inject_failure():
        original_apply = Lakehouse.apply
        call_counter = count()

        def merge_then_fail(*args, **kwargs):
            affected_partitions = original_apply(*args, **kwargs)
            if next(call_counter) == 0:
                raise OSError("lost")
            return affected_partitions

        monkeypatch.setattr(Lakehouse, "apply", merge_then_fail)
        return pytest.raises(StreamingQueryException, match="lost")

    return inject_failure


def test_files_are_ingested_exactly_once_across_restarts(lake, feeder):
    feed = feeder(DELIVERY_SCHEMA, lambda files_df: jobs.ingest_files(lake, files_df))
    feed(
        make_delivery(1, 2015, 5, " A,x", " A,x"),
        (2, "notes.txt", day(5), "Not a report"),
    )
    assert lake.read(tables.RAW_REPORTS).count() == 2
    feed()
    lake.spark.sql(f"DROP TABLE {lake.full_name(tables.RAW_REPORTS)}")
    assert (
        lake.read(tables.RAW_REPORTS).count() == 2
    ), "a catalog that forgot the table finds it again"
    feed(make_delivery(3, 2019, 0, "Late"))
    assert collect_sorted(lake.read(tables.RAW_REPORTS), "file_id", "country") == [
        (1, " A"),
        (1, " A"),
        (3, "Late"),
    ]
    assert collect_sorted(
        lake.read(tables.REFUSED_STREAMED_FILES), "file_id", "status"
    ) == [(2, "ignored")]


def test_file_with_old_modification_time_is_ingested(spark, lake, feeder, tmp_path):
    feed = feeder(DELIVERY_SCHEMA, lambda files_df: jobs.ingest_files(lake, files_df))
    feed(make_delivery(1, 2015, 5, "Recent"))
    make_deliveries_df(spark, make_delivery(2, 2015, 0, "Old")).write.parquet(
        str(tmp_path / "inbox"), mode="append"
    )
    for file in list_parquet_files(str(tmp_path / "inbox")):
        os.utime(file, (day(0).timestamp(),) * 2)
    feed()
    assert collect_sorted(lake.read(tables.RAW_REPORTS), "country") == [
        ("Old",),
        ("Recent",),
    ]


def test_upsert_replaces_rows_only_with_better_ranked_rows(
    spark, lake, feeder, crash_after_merge
):
    aliases_df = make_aliases_df(spark, {"Old A": "A"})
    feed = feeder(
        get_raw_schema(2015),
        lambda raw_df: jobs.upsert_panel_stream(lake, {2015: raw_df}, aliases_df),
    )
    feed(pad_row(("A", "5", "5"), 9), pad_row(("B", "5", "5"), 9))
    with crash_after_merge():
        feed(pad_row(("Old A", "4", "1"), 9), pad_row(("B", "6", "9"), 9))
    feed()
    assert collect_sorted(lake.read(tables.PANEL), "country", RANK) == [
        ("A", 4),
        ("B", 5),
    ]


def test_initial_panel_batch_is_not_staged(spark, lake, feeder, monkeypatch):
    monkeypatch.delattr(jobs, "staged")
    feed = feeder(
        get_raw_schema(2015),
        lambda raw_df: jobs.upsert_panel_stream(
            lake, {2015: raw_df}, make_aliases_df(spark)
        ),
    )
    feed(
        *(
            pad_row(row, 9)
            for row in [
                ("A", "5", "5"),
                ("A", "5", "5"),
                (None, "1", "5"),
                ("", "2", "5"),
                ("B",),
            ]
        )
    )
    assert collect_sorted(read_current_panel(lake), "country", RANK) == [
        ("", 2),
        ("A", 5),
    ]


def test_streaming_upsert_updates_yearly_means(spark, lake, feeder, crash_after_merge):
    store_panel(
        lake,
        make_panel_df(
            spark, [(2015, "A", 5, 5.0), (2015, "B", 5, 3.0), (2016, "A", 5, 5.0)]
        ),
    )
    rebuild_marts(lake, YEARLY_MARTS)
    feed = feeder(
        get_raw_schema(2015),
        lambda raw_df: jobs.upsert_panel_stream(
            lake, {2015: raw_df}, make_aliases_df(spark)
        ),
    )
    with crash_after_merge():
        feed(pad_row(("A", "1", "9"), 9))
    feed()
    assert collect_sorted(lake.read(tables.SCORE_AVERAGES)) == [
        (2015, 6.0),
        (2016, 5.0),
    ]


def test_top_ten_reflects_latest_file_after_failed_batch(
    spark, lake, feeder, crash_after_merge
):
    store_panel(
        lake, make_panel_df(spark, [(2015, "Out", 1, 7.0), (2016, "Stays", 1, 7.0)])
    )
    rebuild_marts(lake, [tables.TOP_TEN])
    feed = feeder(
        DELIVERY_SCHEMA,
        lambda files_df: jobs.upsert_top_ten_stream(
            lake, files_df, make_aliases_df(spark)
        ),
    )
    with crash_after_merge():
        feed(
            make_delivery(1, 2015, 5, "Out,11,5"), make_delivery(2, 2016, 5, "In,10,5")
        )
    feed(make_delivery(3, 2015, 0, "Out,1,9"))
    assert collect_sorted(lake.read(tables.TOP_TEN), "year", "country") == [
        (2016, "In"),
        (2016, "Stays"),
    ]


def test_small_batches_do_not_rewrite_panel_until_pending_changes_are_applied(
    spark, lake, feeder, capsys
):
    store_panel(lake, make_panel_df(spark, [(2015, "A", 1, 7.0), (2015, "B", 20, 3.0)]))
    rebuild_marts(lake)
    files_before = list_parquet_files(lake.location(tables.PANEL).uri)
    aliases_df = make_aliases_df(spark)
    feed = feeder(
        DELIVERY_SCHEMA,
        lambda files_df: jobs.upsert_top_ten_stream(
            lake, files_df, aliases_df, fold_above=99
        ),
    )
    feed(make_delivery(1, 2015, 1, "A,30,1", "B,2,6"))
    feed(
        make_delivery(2, 2015, 2, "A,3,4", "C,40,2"), make_delivery(3, 2015, 0, "B,9,9")
    )
    assert list_parquet_files(lake.location(tables.PANEL).uri) == files_before
    read_current_panel(lake).explain()
    assert (
        "BroadcastHashJoin" in capsys.readouterr().out
    ), "the panel is not shuffled for a few changes"
    assert collect_sorted(read_current_panel(lake), "country", RANK) == [
        ("A", 3),
        ("B", 2),
        ("C", 40),
    ]
    assert collect_sorted(lake.read(tables.TOP_TEN), "country", RANK) == [
        ("A", 3),
        ("B", 2),
    ]
    assert collect_sorted(lake.read(tables.SCORE_AVERAGES)) == [(2015, 4.0)]
    apply_pending_changes(lake)
    assert collect_sorted(lake.read(tables.PANEL), "country", RANK) == [
        ("A", 3),
        ("B", 2),
        ("C", 40),
    ]
    assert_marts_match_panel(lake)


def test_running_stream_accepts_picks_for_countries_added_after_start(
    spark, lake, tmp_path
):
    # The model responses are synthetic test data.
    source_dir = str(tmp_path / "inbox")
    store_panel(lake, make_panel_df(spark, [(2015, "A", 1, 7.0)]))
    create_small_df(
        spark, [make_response(1, "m", 0, ["A", "B"])], RESPONSE_SCHEMA
    ).write.parquet(source_dir)
    (query,) = jobs.upsert_selections_stream(
        lake, read_parquet_stream(spark, source_dir, RESPONSE_SCHEMA), every="1 second"
    )
    try:
        query.processAllAvailable()
        store_panel(
            lake,
            make_panel_df(
                spark, [(2015, "A", 1, 7.0), (2015, "B", 2, 6.0), (2016, "B", 2, 6.0)]
            ),
        )
        create_small_df(
            spark, [make_response(2, "m", 1, ["B"])], RESPONSE_SCHEMA
        ).write.parquet(source_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(lake.read(tables.SELECTIONS), "country") == [("B",)]


def test_only_newer_usable_response_replaces_selection(
    spark, lake, feeder, crash_after_merge
):
    # The model responses are synthetic test data.
    countries_df = create_small_df(spark, [("A",), ("B",)], "country string")
    feed = feeder(
        RESPONSE_SCHEMA,
        lambda responses_df: jobs.upsert_selections_stream(
            lake, responses_df, countries_df
        ),
    )
    feed(
        make_response(1, "kept", 5, ["A", "A"]),
        make_response(2, "emptied", 5, ["A", "B"]),
    )
    with crash_after_merge():
        feed(
            make_response(3, "kept", 0, ["B"]),
            (4, "kept", day(9), "{cut"),
            make_response(5, "emptied", 6, ["Nowhere"]),
        )
    feed(make_response(2, "emptied", 5, ["A", "B"]))
    assert collect_sorted(
        lake.read(tables.SELECTIONS), "llm_model", "country", "response_id"
    ) == [("kept", "A", 1)]


def test_responses_are_counted_once_by_event_date_even_when_late(
    lake, feeder, crash_after_merge
):
    feed = feeder(
        RESPONSE_SCHEMA,
        lambda responses_df: jobs.count_daily_responses(lake, responses_df),
    )
    feed(make_response(1, "m", 100), make_response(1, "m", 100))
    with crash_after_merge():
        feed(
            make_response(1, "m", 100),
            (2, "m", day(100.9), "{,}"),
            (3, "m", day(0), None),
        )
    feed()
    counts = collect_sorted(lake.read(tables.DAILY_RESPONSES))
    assert counts == [
        (day(0).date(), "m", 1, 0, 0, 1),
        (day(100).date(), "m", 2, 1, 1, 0),
    ]
