"""Tests for the fact check's shuffle volume under large-table plans. All insights are synthetic."""

import pytest
from pyspark.sql import DataFrame

from ladderlake import runtime
from ladderlake.operators.claims import check_insights
from tests.support import make_panel_df, collect_sorted, session_settings


def shuffled_rows(step: DataFrame) -> int:
    def count_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    step.collect()
    return count_shuffle_records(step._jdf.queryExecution().executedPlan())


@pytest.fixture
def stored_steps(spark, monkeypatch, large_table_plans):
    """Capture the intermediate DataFrames materialized during the test."""
    materialized_dfs = []
    original_write = runtime._write_and_reopen

    def capture_and_write(df, *args):
        materialized_dfs.append(df)
        return original_write(df, *args)

    monkeypatch.setattr(runtime, "_write_and_reopen", capture_and_write)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield materialized_dfs


@pytest.mark.parametrize(
    ("n_words", "n_years"),
    [(200, 1), (1, 200)],
    ids=["common words", "unnamed countries"],
)
def test_fact_check_does_not_shuffle_irrelevant_rows(
    spark, stored_steps, n_words, n_years
):
    unreferenced_rows = [
        (2019 - offset, f"Land{index}", 20 + index, 5.0)
        for index in range(100)
        for offset in range(n_years)
    ]
    panel = (
        make_panel_df(spark, [(2019, "Rock", 1, 7.0), *unreferenced_rows])
        .selectExpr("*", "'North' AS region")
        .coalesce(1)
    )
    insights = [
        (response_id, 1, f"Rock ranked first in 2019{' again' * n_words}.")
        for response_id in range(100)
    ]
    verdicts_df = check_insights(
        runtime.create_small_df(
            spark, insights, "response_id long, rank long, insight string"
        ),
        panel,
    )
    assert (
        collect_sorted(verdicts_df, "country", "verdict")
        == [("Rock", "supported")] * 100
    )
    assert (
        sum(map(shuffled_rows, [*stored_steps, verdicts_df]))
        < 100 * n_words * n_years / 4
    )
