from collections import Counter

import pytest
from pyspark.errors import PySparkException

from ladderlake.llm.mixing import compute_document_sizes, plan_mix
from ladderlake.llm.queries import standard_mix
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, session_settings

SCHEMA = "doc_id long, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def make_corpus(n_documents: dict[str | None, int]) -> list[tuple]:
    sources = [source for source, count in n_documents.items() for _ in range(count)]
    return [(n, random_text(n, 10), source) for n, source in enumerate(sources)]


def test_caps_targets_and_redistributes_excess(spark):
    # "B" is capped at 200 of the 3,000 words. Redistribution pushes "c" over its cap too, leaving 1,900 for the rest.
    usage = (
        standard_mix(
            make_documents_df(
                spark, make_corpus({"B": 10, "a": 60, "c": 45, None: 85}), SCHEMA
            )
        )
        .usage()
        .collect()
    )
    assert {row.source: row.target for row in usage} == pytest.approx(
        {"B": 200, "a": 475, "c": 900, None: 1425}
    )
    for source in ("B", "a", "c", None):
        source_rows = [row for row in usage if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 5
        assert (
            max(row.taken for row in source_rows)
            - min(row.taken for row in source_rows)
            <= 10
        )


def test_assigns_weights_round_robin_and_redistributes_excess_across_partitions(
    spark, large_table_plans
):
    sizes = {**{f"host{n:03}": 1 + n * n % 97 for n in range(300)}, "é": 40, None: 7}
    weights = {source: [3, 1, 2][i % 3] for i, source in enumerate(sizes)}
    targets = {}
    remaining_budget = 1.5 * sum(sizes.values())
    remaining_weight = sum(weights.values())
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            remaining_budget * weights[source] / remaining_weight, 2 * sizes[source]
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    rows = [
        (n, random_text(n, size), source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    usage = standard_mix(make_documents_df(spark, rows, SCHEMA)).usage().collect()
    assert {row.source: row.target for row in usage} == pytest.approx(targets)


def test_positions_follow_schedule_integral(spark):
    rows = make_corpus(
        {"flat": 400, "rising": 400, "late": 400, "off": 5, "unlisted": 5}
    )
    sizes_df = compute_document_sizes(make_documents_df(spark, rows, SCHEMA))
    schedules = [
        ("flat", [1.0]),
        ("rising", [0.0, 2.0]),
        ("late", [0.0, 0.0, 4.0]),
        ("off", [0.0]),
        ("absent", [9.0]),
    ]
    usage = (
        plan_mix(sizes_df, make_documents_df(spark, schedules, SCHEDULE_SCHEMA))
        .usage()
        .collect()
    )
    for progress, late_fraction in [(0.25, 0), (0.5, 0), (0.75, 0.25), (1, 1)]:
        source_counts = Counter(
            row.source
            for row in usage
            for position in row.positions
            if 0 <= position <= progress
        )
        assert source_counts == Counter(
            flat=400 * progress, rising=400 * progress**2, late=400 * late_fraction
        )


def test_plan_is_independent_of_row_order_and_partitioning_with_skewed_source(spark):
    rows = [
        (n, random_text(n, 1 + n % 40), "hot" if n % 2 else f"s{n % 9}")
        for n in range(600)
    ]
    baseline = sorted(
        standard_mix(make_documents_df(spark, rows, SCHEMA)).usage().collect()
    )
    with session_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "17"}
    ):
        assert (
            sorted(
                standard_mix(make_documents_df(spark, rows[::-1], SCHEMA))
                .usage()
                .collect()
            )
            == baseline
        )


def test_emits_edge_case_rows_in_training_order_once_per_position(spark):
    rows = [
        (*row, None if row[0] in (9004, None) else "odd")
        for row in make_edge_case_rows()
    ] + make_corpus({"": 30})
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows, SCHEMA), "queue", "copy"
    )
    mix = standard_mix(docs_df)
    usage = mix.usage().collect()
    ordered = mix.in_training_order(docs_df, position="moment").collect()
    assert len(usage) == len(set(rows))
    assert all(
        row.taken in (0, row.size, 2 * row.size) and (row.size or not row.positions)
        for row in usage
    )
    assert [row.moment for row in ordered] == sorted(
        position for row in usage for position in row.positions
    )
    assert to_multiset(ordered, "doc_id") == Counter(
        (row.doc_id,) for row in usage for _ in row.positions
    )
    assert preserves_conflicting_columns(ordered)


@pytest.mark.parametrize(
    "schedules", [[("a", [1.0, -1.0])], [("a", [1.0]), ("a", [2.0])], [("a", None)]]
)
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(PySparkException, match="one schedule"):
        plan_mix(
            compute_document_sizes(
                make_documents_df(spark, make_corpus({"a": 1}), SCHEMA)
            ),
            make_documents_df(spark, schedules, SCHEDULE_SCHEMA),
        )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    assert standard_mix(make_documents_df(spark, rows, SCHEMA)).usage().collect() == [
        (1, 0, 0, 0, 0, "a", [])
    ] * len(rows)
