"""Tests for the results of queries that can be expressed in DuckDB SQL."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from ladderlake.catalog import QUERIES
from tests.support import LARGE_TABLE_CONF, session_settings

UNROUNDED_QUERIES = {"factor_correlations", "panel_gap_fill"}
# Query name -> (sort columns, optional grouping column within which the sort order applies).
SORT_ORDERS = {
    "gold_top_ten_per_year": (["year", "happiness_rank"], None),
    "gold_rankings_over_time": (["country", "year"], None),
    "gold_avg_score_per_year": (["year"], None),
    "gold_factor_averages": (["year"], None),
    "gold_ai_insights": (["rank"], "response_id"),
    "dashboard_trends": (["year", "country"], "response_id"),
    "dashboard_factors": (["year"], "response_id"),
    "dashboard_insights": (["rank"], "llm_model"),
}
SETTINGS_BY_DATASET = {"data_dir": {}, "awkward_dir": LARGE_TABLE_CONF, "empty_dir": {}}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def run(request, spark):
    """Return the dataset directory and a future for each selected query.

    Queries run concurrently because a single small query leaves most cores idle.
    """
    dataset_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = dict.fromkeys(
        params["name"] for params in selected_params if params["run"] == request.param
    )
    with session_settings(
        spark, SETTINGS_BY_DATASET[request.param]
    ), ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, dataset_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
    return dataset_dir, futures


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_query_results_are_sorted(run, name):
    _, futures = run
    sort_columns, group_column = SORT_ORDERS[name]
    groups = defaultdict(list)
    for row in futures[name].result().to_pylist():
        groups[row.get(group_column)].append([row[column] for column in sort_columns])
    assert all(rows == sorted(rows) for rows in groups.values())
