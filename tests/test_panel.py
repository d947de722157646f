"""Tests for building the panel from raw tables and deriving the top ten and rank movers."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladderlake.operators import marts, movers
from ladderlake.operators.conform import MissingColumnError, conform
from ladderlake.operators.panel import build_panel
from ladderlake.runtime import create_small_df
from ladderlake.schema import RANK, SCORE, YEARS, get_raw_schema
from ladderlake.sources.inputs import get_published_aliases
from tests.support import (
    make_aliases_df,
    make_panel_df,
    make_reports_df,
    collect_sorted,
)


def test_missing_column_error_names_table_and_column(spark):
    raw_df = create_small_df(spark, [], get_raw_schema(2017)).drop("family")
    with pytest.raises(MissingColumnError, match="raw_2017.*family"):
        conform({2017: raw_df})


def test_invalid_rows_are_dropped_before_deduplication(spark):
    rows = [
        (2015, "A", "0", "9"),
        (2015, "A", "1", "N/A"),
        (2015, "A", "7.9", "0.5005", "N/A"),
        (2015, None, "1", "9"),
    ]
    panel_df = build_panel(make_reports_df(spark, rows), make_aliases_df(spark))
    assert collect_sorted(panel_df, "country", RANK, SCORE, "gdp_per_capita") == [
        ("A", 7, 0.501, None)
    ]


def test_name_normalization_trims_only_spaces_and_applies_aliases_once(
    spark, either_plans
):
    rows = [
        (2015, name, rank, "5")
        for name, rank in [
            (" A ", "1"),
            ("B", "2"),
            ("C", "3"),
            ("\tA", "4"),
            ("", "5"),
        ]
    ]
    panel_df = build_panel(
        make_reports_df(spark, rows), make_aliases_df(spark, {"A": "B", "B": "C"})
    )
    assert collect_sorted(panel_df, "country", RANK) == [
        ("", 5),
        ("\tA", 4),
        ("B", 1),
        ("C", 2),
    ]


def test_built_in_aliases_standardize_published_spellings(spark):
    reports_df = make_reports_df(
        spark, [(2015, "Macedonia", "93", "5"), (2019, "North Macedonia", "84", "5.3")]
    )
    assert (
        collect_sorted(build_panel(reports_df, get_published_aliases(spark)), "country")
        == [("North Macedonia",)] * 2
    )


_VALUES = st.sampled_from([None, -1.5, 0.0, 2.25])
_ROWS = st.tuples(
    st.sampled_from(YEARS[:2]),
    st.sampled_from("AB"),
    st.integers(0, 2),
    _VALUES,
    _VALUES,
    _VALUES,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(_ROWS, min_size=15, max_size=40), partitions=st.integers(1, 5))
def test_deduplication_keeps_best_row_intact_regardless_of_order_and_partitioning(
    spark, rows, partitions
):
    def get_priority(row):
        return -row[2], *((value is not None, value) for value in row[3:])

    valid_rows = sorted(
        (row for row in rows if row[2] >= 1 and row[3] is not None), key=get_priority
    )
    best_by_key = {row[:2]: row for row in valid_rows}
    raw_rows = [
        (year, name, *(None if value is None else str(value) for value in values))
        for year, name, *values in rows
    ]
    panel_df = build_panel(
        make_reports_df(spark, raw_rows).repartition(partitions), make_aliases_df(spark)
    )
    assert [row[:6] for row in collect_sorted(panel_df)] == sorted(best_by_key.values())


def test_top_ten_uses_rank_threshold_not_row_limit(spark):
    panel_df = make_panel_df(
        spark,
        [(2015, f"C{index}", 10, 5.0) for index in range(12)]
        + [(2015, "Out", 11, 9.0)],
    )
    assert marts.top_ranked(panel_df).count() == 12


def test_rank_movers_requires_all_panel_years_and_does_not_filter_by_sign(spark):
    ranks = {"B": (9, 5, 4), "A": (8, 5, 3), "C": (1, 1, 1), "Gap": (99, None, 1)}
    rows = [
        (year, name, rank, 5.0)
        for name in ranks
        for year, rank in zip((2015, 2017, 2019), ranks[name])
        if rank
    ]
    assert collect_sorted(movers.rank_movers(make_panel_df(spark, rows), count=2)) == [
        ("decliner", 1, "C", 0),
        ("decliner", 2, "A", 5),
        ("improver", 1, "A", 5),
        ("improver", 2, "B", 5),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [(2015, "A", 5, 5.0), (2018, "A", 1, 5.0)],
        [(2015, "A", 5, 5.0), (2019, "A", 1, 5.0), (2017, "B", 1, 5.0)],
    ],
    ids=["no last year", "no complete country"],
)
def test_rank_movers_is_empty_when_no_country_qualifies(spark, rows):
    assert movers.rank_movers(make_panel_df(spark, rows)).isEmpty()
