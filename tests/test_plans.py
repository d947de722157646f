"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from ladderlake.catalog import QUERIES
from ladderlake.operators.corrections import latest_corrections
from ladderlake.operators.deliveries import delivered_reports
from ladderlake.plans.loading import load_files, load_panel, load_parsed, load_reports
from ladderlake.sources.inputs import read_aliases
from tests.support import session_settings

JIT_METHOD_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple") -> str:
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with session_settings(spark, settings):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_queries_without_factors_prune_raw_scans_to_three_columns(
    spark, data_dir, plan_of
):
    read_schemas = re.findall(
        r"raw_\d+\.parquet.*ReadSchema: struct<(.*)>",
        plan_of(QUERIES["year_summary"](spark, data_dir)),
    )
    assert [len(schema.split(",")) for schema in read_schemas] == [3] * 5


def test_year_filter_prunes_other_raw_tables(spark, data_dir, plan_of):
    assert re.findall(
        r"raw_\d+", plan_of(load_reports(spark, data_dir).filter("year = 2017"))
    ) == ["raw_2017"]


@pytest.mark.parametrize(
    "name",
    ["year_over_year_change", "country_trends", "panel_gap_fill", "top_ten_turnover"],
)
def test_per_country_queries_reuse_panel_shuffle(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert count_shuffles(plan) == 1
    assert plan.index("- Exchange ") < plan.rindex(
        "partial_max"
    ), "rows are reduced before the shuffle"


def test_files_and_responses_are_parsed_without_shuffles_or_python_udfs(
    spark, awkward_dir, plan_of
):
    for df in (
        delivered_reports(load_files(spark, awkward_dir)),
        load_parsed(spark, awkward_dir),
    ):
        assert not re.search("Exchange|Python|Arrow", plan_of(df))


@pytest.mark.parametrize(
    "name",
    [
        *[
            "silver_candidates",
            "silver_duplicate_keys",
            "pick_validation",
            "pick_consensus",
            "model_scorecard",
        ],
        *[
            "dashboard_top_countries",
            "dashboard_factors",
            "region_leaders",
            "region_sample",
            "name_typo_pairs",
        ],
    ],
)
def test_large_tables_avoid_broadcast_and_cartesian_joins(
    spark, awkward_dir, plan_of, large_table_plans, name
):
    assert not re.search(
        "Broadcast|Cartesian", plan_of(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        *[
            "rank_pivot",
            "curation_prompt",
            "factor_leaders",
            "curated_bias",
            "pick_validation",
            "pick_consensus",
        ],
        *[
            "pick_rule_agreement",
            "model_scorecard",
            "dashboard_factors",
            "dashboard_country_count",
        ],
    ],
)
def test_reused_inputs_are_scanned_once(
    spark, awkward_dir, plan_of, either_plans, name
):
    scanned_tables = re.findall(
        r"FileScan.*/(raw_\d+|model_responses)\.parquet",
        plan_of(QUERIES[name](spark, awkward_dir)),
    )
    assert len(scanned_tables) == len(set(scanned_tables)) >= 5


def test_cleaning_codegen_stays_below_jit_method_limit(spark, data_dir, plan_of):
    corrections_df = latest_corrections(
        delivered_reports(load_files(spark, data_dir)), read_aliases(spark, data_dir)
    )
    silver_dfs = [
        QUERIES[name](spark, data_dir)
        for name in ("silver_candidates", "silver_duplicate_keys")
    ]
    for df in (load_panel(spark, data_dir), corrections_df, *silver_dfs):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT_BYTES
