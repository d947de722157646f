"""End-to-end CLI tests, from arguments to stored tables. Model responses are synthetic."""

import pytest
from ladderlake.cli import main
from ladderlake.operators import marts
from ladderlake.plans import tables
from ladderlake.plans.silver.jobs import read_current_panel
from ladderlake.runtime import create_small_df
from ladderlake.schema import RANK, SCORE, YEARS, get_file_name, get_raw_schema
from tests.support import (
    assert_marts_match_panel,
    make_deliveries_df,
    make_delivery,
    pad_row,
    make_response,
    make_responses_df,
    collect_sorted,
    write_inputs,
)


def lake_cli_args(lake) -> list[str]:
    return [
        "--root",
        lake.root,
        "--bronze",
        lake.bronze,
        "--silver",
        lake.silver,
        "--gold",
        lake.gold,
    ]


@pytest.mark.parametrize("typing", [[], ["--infer-types"]])
def test_cli_loads_yearly_csv_files(lake, tmp_path, typing):
    for year in YEARS:
        (tmp_path / get_file_name(year)).write_text(
            make_delivery(0, year, 0, "Macedonia,3,5.0005,1,1,1,1,1,N/A")[3]
        )
    main(["load-csv", str(tmp_path), *typing, *lake_cli_args(lake)])
    top_ten = collect_sorted(lake.read(tables.TOP_TEN), "year", "country", SCORE)
    assert top_ten == [(year, "North Macedonia", 5.001) for year in YEARS]


def test_cli_keeps_marts_in_sync_with_panel(lake, awkward_dir):
    for command in (["load-tables"], ["correct"], ["curate"]):
        main([*command, "--data", awkward_dir, *lake_cli_args(lake)])
    panel = read_current_panel(lake)
    assert collect_sorted(
        lake.read(tables.TOP_TEN), "year", "country", RANK, SCORE
    ) == collect_sorted(marts.top_ranked(panel))
    assert collect_sorted(lake.read(tables.SCORE_AVERAGES)) == collect_sorted(
        marts.score_averages(panel)
    )
    assert not lake.read(tables.DASHBOARD["top_countries"]).isEmpty()


def test_cli_writes_query_result(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "year_summary",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result")), "year") == [
        (year,) for year in YEARS
    ]


def test_cli_streams_deliveries(spark, lake, tmp_path):
    input_dir = str(tmp_path / "inbox")
    make_deliveries_df(
        spark, make_delivery(1, 2015, 0, "Macedonia,3,5", "B,11,4")
    ).write.parquet(input_dir)
    for command in ("watch-files", "watch-top-ten"):
        main([command, input_dir, *lake_cli_args(lake)])
    assert collect_sorted(lake.read(tables.RAW_REPORTS), "country") == [
        ("B",),
        ("Macedonia",),
    ]
    assert collect_sorted(lake.read(tables.TOP_TEN), "country") == [
        ("North Macedonia",)
    ]


def test_cli_streams_raw_rows_and_responses(spark, lake, tmp_path):
    for year in YEARS:
        raw_df = create_small_df(
            spark, [pad_row(("A", "1", "5"), 9)], get_raw_schema(year)
        )
        raw_df.write.parquet(str(tmp_path / "rows" / f"raw_{year}"))
    make_responses_df(spark, make_response(1, "m", 0, ["A", "Nowhere"])).write.parquet(
        str(tmp_path / "answers")
    )
    main(["watch-panel", str(tmp_path / "rows"), *lake_cli_args(lake)])
    main(["watch-answers", str(tmp_path / "answers"), *lake_cli_args(lake)])
    assert collect_sorted(read_current_panel(lake), "year", "country") == [
        (year, "A") for year in YEARS
    ]
    assert collect_sorted(lake.read(tables.SELECTIONS), "llm_model", "country") == [
        ("m", "A")
    ]
    assert collect_sorted(lake.read(tables.DAILY_RESPONSES), "llm_model", "n_ok") == [
        ("m", 1)
    ]


def test_batch_and_streaming_updates_stay_consistent(spark, lake, tmp_path):
    reports = [(2015, "A", "1", "7"), (2015, "B", "20", "3")]
    input_dir = write_inputs(
        tmp_path, reports, deliveries=[make_delivery(1, 2015, 5, "A,50,2")]
    )
    make_deliveries_df(
        spark, make_delivery(2, 2015, 1, "A,3,6", "Streamed,4,5")
    ).write.parquet(str(tmp_path / "late"))
    for year in YEARS:
        rows = (
            [pad_row(("A", "1", "9"), 9), pad_row(("B", "2", "8"), 9)]
            if year == 2015
            else []
        )
        create_small_df(spark, rows, get_raw_schema(year)).write.parquet(
            str(tmp_path / "rows" / f"raw_{year}")
        )
    stream_commands = [
        ["watch-top-ten", str(tmp_path / "late")],
        ["watch-panel", str(tmp_path / "rows")],
    ]
    for command in (["load-tables"], ["correct"], *stream_commands):
        main([*command, "--data", input_dir, *lake_cli_args(lake)])
    assert_marts_match_panel(lake)
    main(["correct", "--data", input_dir, *lake_cli_args(lake)])
    assert collect_sorted(lake.read(tables.TOP_TEN), "country", RANK) == [
        ("B", 2),
        ("Streamed", 4),
    ]
