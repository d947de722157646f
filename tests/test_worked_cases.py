"""Tests for queries on small inputs with hand-computed expected results. The model responses are synthetic."""

import pytest

from ladderlake.catalog import QUERIES
from tests.support import (
    day,
    make_delivery,
    pad_row,
    make_response,
    collect_sorted,
    write_inputs,
)

COUNTRIES = [f"C{index}" for index in range(21)]
REPORTS = [(2015, name, "1", "5") for name in COUNTRIES] + [
    (2015, "Unranked", "0", "5")
]


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **tables: collect_sorted(
        QUERIES[query_name](spark, write_inputs(tmp_path, **tables))
    )


def test_pick_stability_breaks_ties_by_id_skips_unusable_responses_and_allows_empty_selections(
    answer,
):
    responses = [
        make_response(5, "m", 0, ["C0", "C1", "C1", None]),
        *[make_response(3, "m", 1, ["C1", "C2", "C3"])] * 2,
        (9, "m", day(0.5), "No."),
        make_response(4, "m", 1, ["Unranked"]),
        make_response(1, "m", 2),
        make_response(2, "M", 3, ["C0"]),
    ]
    assert answer("pick_stability", reports=REPORTS, responses=responses) == [
        (1, "m", 4, 0, 0, 0, None),
        (3, "m", 5, 1, 2, 1, 0.25),
        (4, "m", 3, 0, 0, 3, 0.0),
    ]


def test_scorecard_counts_duplicate_picks_in_total_but_not_in_range_check(answer):
    responses = [
        *[make_response(1, "m", 0, COUNTRIES[:15], ["a", None, "a", "b", "c"])] * 2,
        make_response(2, "m", 0, [*COUNTRIES[:14], "C0", None, "Unranked"], ["a"] * 6),
        make_response(3, "m", 0, COUNTRIES),
        (4, "m", day(0), "{cut"),
        (5, "mute", day(0), None),
    ]
    scorecard = answer("model_scorecard", reports=REPORTS, responses=responses)
    assert scorecard == [("m", 4, 3, 53, 51, 1, 1), ("mute", 1, 0, 0, 0, 0, 0)]


def test_tied_scores_share_decile_and_missing_countries_get_decile_zero(answer):
    scores_by_year = {
        2015: {"A": "9", "B": "5", "C": "5", "D": "1"},
        2019: {"D": "8", "E": "2"},
        2017: {"F": "3"},
    }
    reports = [
        (year, name, "1", score)
        for year, scores in scores_by_year.items()
        for name, score in scores.items()
    ]
    assert answer("score_decile_moves", reports=reports) == [
        (0, 6, 1),
        (1, 0, 1),
        (3, 0, 2),
        (8, 1, 1),
    ]


def test_version_history_ignores_factors_and_allows_reverts_and_zero_duration_versions(
    answer,
):
    deliveries = [
        make_delivery(1, 2015, 1, "A,1,5,0.9"),
        make_delivery(3, 2015, 2, "A,1,5"),
        make_delivery(2, 2015, 2, "A,2,5", "B,3,4"),
    ]
    assert answer(
        "silver_version_history", reports=[(2015, "A", "1", "5")], deliveries=deliveries
    ) == [
        (2015, "A", 1, 1, 5.0, None, None, day(2)),
        (2015, "A", 2, 2, 5.0, 2, day(2), day(2)),
        (2015, "A", 3, 1, 5.0, 3, day(2), None),
        (2015, "B", 1, 3, 4.0, 2, day(2), None),
    ]


def test_rank_uncertainty_uses_inclusive_bounds_and_treats_null_error_as_zero(answer):
    estimates = {
        "A": ("7", "0.5"),
        "B": ("5", "0.5"),
        "C": ("4.5", None),
        "D": ("1", "0.1"),
    }
    reports = [
        (*pad_row((2015, name, "1", score), 12), std_error)
        for name, (score, std_error) in estimates.items()
    ]
    assert answer("rank_uncertainty", reports=reports) == [
        (2015, "A", 6.0, 8.0, 1, 2),
        (2015, "B", 4.0, 6.0, 1, 3),
        (2015, "C", 4.5, 4.5, 2, 3),
        (2015, "D", 0.8, 1.2, 4, 4),
    ]


def test_outlier_detection_excludes_values_on_iqr_fence_and_ignores_nulls(answer):
    # The eight numeric values have Q1 = 1 and Q3 = 2, so the IQR fences are -2 and 5.
    gdp_values = ["-2.001", "1", "1", "1.5", "2", "2", "5", "5.001", None, "N/A"]
    reports = [
        (2015, f"C{index}", "1", "5", gdp) for index, gdp in enumerate(gdp_values)
    ]
    assert answer("panel_outliers", reports=reports) == [
        (2015, "C0", "gdp_per_capita", -2.001, -2.0, 5.0),
        (2015, "C7", "gdp_per_capita", 5.001, -2.0, 5.0),
    ]
