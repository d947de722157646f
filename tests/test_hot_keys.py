"""Tests that operators for large and skewed groups return correct results and distribute hot keys across tasks."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id
from ladderlake.operators.joins import (
    find_hot_keys,
    lookup_join,
    bloom_prefilter,
    skew_join,
)
from ladderlake.operators.sequences import (
    top_n,
    with_range_blocks,
    with_neighbours,
    with_running_total,
)
from ladderlake.plans.loading import load_files
from ladderlake.runtime import create_small_df
from tests.support import collect_sorted

_RANDOM = random.Random(3)
ROWS = sorted(
    (_RANDOM.choice(["hot"] * 9 + list("abxyz")), step, _RANDOM.randint(1, 9))
    for step in range(600)
)
GROUPS = [list(rows) for _, rows in groupby(ROWS, lambda row: row[0])]


@pytest.fixture
def skewed(spark) -> DataFrame:
    return create_small_df(spark, ROWS, "key string, step int, weight int").repartition(
        3
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, skewed, either_plans, how):
    lookup_df = create_small_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)],
        "key string, found int",
    )
    df = skewed.replace("z", None)
    assert collect_sorted(
        lookup_join(df, lookup_df, ["key"], ["step"], how)
    ) == collect_sorted(df.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, skewed, large_table_plans
):
    lookup_df = create_small_df(spark, [("hot", 1)], "key string, found int")
    assert largest_task_share(skewed.join(lookup_df, "key")) == 1
    assert largest_task_share(lookup_join(skewed, lookup_df, ["key"], ["step"])) < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join_and_keeps_hot_keys_distributed(
    spark, skewed, large_table_plans, how
):
    lookup_rows = [("hot", 1), ("hot", 2), ("7", 3), ("7", 4), ("unused", 5), (None, 6)]
    lookup_df = create_small_df(spark, lookup_rows, "key string, found int")
    df = skewed.withColumn(
        "key",
        expr("CASE WHEN step < 20 THEN STRING(step) WHEN step < 400 THEN key END"),
    )
    joined_df = skew_join(df, lookup_df, "key", find_hot_keys(df, "key"), how)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.45


def test_skew_join_includes_duplicate_keys_outside_hot_key_set(
    spark, large_table_plans
):
    df = spark.range(12_000).selectExpr("id DIV 2 AS key")
    lookup_df = spark.range(6_000).toDF("key")
    hot_keys_df = find_hot_keys(df, "key")
    assert hot_keys_df.count() < 6_000
    assert collect_sorted(
        skew_join(df, lookup_df, "key", hot_keys_df)
    ) == collect_sorted(df)


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    filtered_df = bloom_prefilter(df, df.filter("id % 4 = 0"), "id")
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id % 4 = 0)", "count_if(id % 4 != 0)"
    ).first()
    assert n_true_positives == 50_000 and n_false_positives < 1_000


def test_running_totals_match_python_reference(skewed, either_plans):
    expected = []
    for group in GROUPS:
        totals = list(accumulate((weight for *_, weight in group), initial=0))
        expected += [
            (key, step, prefix_sum, totals[-1])
            for (key, step, _), prefix_sum in zip(group, totals)
        ]
    totals_df = with_running_total(
        skewed, ["key"], ["step"], block="step DIV 16", weight="weight"
    )
    assert collect_sorted(totals_df, "key", "step", "before", "total") == expected


def test_neighbours_span_block_boundaries_and_empty_blocks(skewed, large_table_plans):
    expected = []
    for group in GROUPS:
        steps = [None, *(step for _, step, _ in group if not 150 < step < 450), None]
        expected += [
            (group[0][0], steps[i], i, steps[i - 1], steps[i + 1])
            for i in range(1, len(steps) - 1)
        ]
    blocks_df = with_range_blocks(skewed, ["key"], ["step"]).filter(
        "NOT (150 < step AND step < 450)"
    )
    neighbours_df = with_neighbours(blocks_df, ["key"], ["step"])
    assert (
        collect_sorted(
            neighbours_df, "key", "step", "position", "previous.step", "following.step"
        )
        == expected
    )


def test_range_blocks_split_hot_key_across_partitions(skewed, large_table_plans):
    neighbours_df = with_neighbours(
        with_range_blocks(skewed, ["key"], ["step"]), ["key"], ["step"]
    )
    assert largest_task_share(neighbours_df.filter("key = 'hot'")) < 0.7


def test_top_n_numbers_rows_in_sort_order(skewed):
    top_rows = sorted(ROWS, key=lambda row: (-row[2], row[1]))[:4]
    assert collect_sorted(top_n(skewed, ["-weight", "step"], 4)) == [
        (rank, *row) for rank, row in enumerate(top_rows, start=1)
    ]
