"""Tests for lakehouse table overwrites, merges, failure recovery and staging directories."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from ladderlake.operators.merging import net_changes, apply_net_changes
from ladderlake.runtime import materialize, create_small_df, staged
from ladderlake.sources.lakehouse import ForeignTableError, Table
from tests.support import collect_sorted, list_parquet_files

SCORES = Table(
    "silver", "scores", "The team's \\ scores", ("year",), shard_by="country"
)
KEY = ["year", "country"]
ROWS = [(f"C{index}", 1.0, year) for index in range(10) for year in (2015, 2016)]


def make_scores_df(spark, rows):
    return create_small_df(spark, rows, "country string, score double, year int")


def test_set_up_is_idempotent_and_missing_resources_are_reported(lake):
    lake.set_up()
    assert lake.missing() == []
    other_lake = replace(lake, gold="absent_gold", landing_dir=f"{lake.root}/absent")
    assert other_lake.missing() == ["absent_gold", other_lake.landing.folder.uri]


def test_write_overwrites_rows_and_schema_and_sets_comment(spark, lake):
    lake.write(SCORES, make_scores_df(spark, ROWS))
    stored_df = lake.write(
        SCORES, make_scores_df(spark, ROWS[:1]).withColumnRenamed("score", "points")
    )
    assert (stored_df.columns, collect_sorted(stored_df)) == (
        ["country", "points", "year"],
        ROWS[:1],
    )
    assert spark.catalog.getTable(lake.full_name(SCORES)).description == SCORES.comment


def test_partially_written_table_is_not_readable(spark, lake):
    failing_df = (
        make_scores_df(spark, ROWS)
        .repartition(4)
        .filter("assert_true(country != 'C3', 'lost') IS NULL")
    )
    with pytest.raises(Exception, match="lost"):
        lake.write(SCORES, failing_df)
    with pytest.raises(LookupError):
        lake.read(SCORES)


def test_failed_rebuild_preserves_rows_and_leaves_no_orphan_files(spark, lake):
    lake.write(SCORES, make_scores_df(spark, ROWS))
    files_before = list_parquet_files(lake.root)
    with pytest.raises(Exception, match="lost"):
        lake.write(
            SCORES,
            make_scores_df(spark, ROWS)
            .repartition(4)
            .filter("assert_true(country != 'C3', 'lost') IS NULL"),
        )
    assert collect_sorted(lake.read(SCORES)) == ROWS
    assert list_parquet_files(lake.root) == files_before


def test_failed_overwrite_keeps_staged_rows_and_reports_their_path(
    spark, lake, monkeypatch
):
    def raise_storage_error(*args, **kwargs):
        raise OSError("lost")

    lake.write(SCORES, make_scores_df(spark, ROWS[:1]))
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", raise_storage_error)
    with pytest.raises(OSError, match="lost") as exc_info:
        lake.write(SCORES, make_scores_df(spark, ROWS))
    assert (
        collect_sorted(
            spark.read.parquet(exc_info.value.__notes__[0].partition("kept in ")[2])
        )
        == ROWS
    )


def test_write_can_overwrite_its_source_table(spark, lake):
    lake.write(SCORES, make_scores_df(spark, ROWS))
    assert (
        collect_sorted(lake.write(SCORES, lake.read(SCORES).filter("year = 2015")))
        == ROWS[::2]
    )


def test_read_and_write_reject_tables_from_another_root(spark, lake, tmp_path):
    lake.write(SCORES, make_scores_df(spark, ROWS))
    other_lake = replace(lake, root=str(tmp_path / "other"))
    with pytest.raises(ForeignTableError, match="own namespaces"):
        other_lake.read(SCORES)
    with pytest.raises(ForeignTableError, match="own namespaces"):
        other_lake.write(SCORES, make_scores_df(spark, ROWS[:1]))
    assert collect_sorted(lake.read(SCORES)) == ROWS


def test_supports_catalog_qualified_table_names(spark, lake):
    qualified_lake = replace(lake, catalog="spark_catalog")
    qualified_lake.set_up()
    qualified_lake.write(SCORES, make_scores_df(spark, ROWS[:1]))
    replace(lake, silver=f"spark_catalog.{lake.silver}").merge(
        SCORES, make_scores_df(spark, ROWS), KEY
    )
    assert qualified_lake.full_name(SCORES) == f"spark_catalog.{lake.silver}.scores"
    assert (
        collect_sorted(
            spark.table(qualified_lake.full_name(SCORES)), "country", "score", "year"
        )
        == ROWS
    )


def test_table_dropped_from_catalog_is_recovered_with_original_shard_count(spark, lake):
    lake.write(SCORES, make_scores_df(spark, ROWS))
    spark.sql(f"DROP TABLE {lake.full_name(SCORES)}")
    reopened_lake = replace(lake, shards=7)
    reopened_lake.merge(SCORES, make_scores_df(spark, [("C0", 2.0, 2015)]), KEY)
    assert collect_sorted(reopened_lake.read(SCORES)) == sorted(
        [("C0", 2.0, 2015), *ROWS[1:]]
    )


def test_merge_rewrites_only_affected_partitions(spark, lake):
    lake.write(SCORES, make_scores_df(spark, ROWS))
    files_before = list_parquet_files(lake.location(SCORES).uri)
    (affected_partition,) = lake.merge(
        SCORES, make_scores_df(spark, [("C0", None, 2015), *ROWS[1:]]), KEY
    )
    rewritten_files = files_before ^ list_parquet_files(lake.location(SCORES).uri)
    assert {", ".join(path.parts[-3:-1]) for path in rewritten_files} == {
        affected_partition
    }
    assert collect_sorted(lake.read(SCORES)) == [ROWS[1], ("C0", None, 2015), *ROWS[2:]]


@pytest.mark.parametrize("order", [[], ["score DESC"]])
def test_repeated_merge_rewrites_no_files(spark, lake, either_plans, order):
    lake.write(SCORES, make_scores_df(spark, ROWS))
    changes_df = make_scores_df(spark, [("C0", 2.0, 2015), ("New", None, 2016)])
    assert lake.merge(SCORES, changes_df, KEY, order)
    files_before = list_parquet_files(lake.root)
    assert lake.merge(SCORES, changes_df, KEY, order) == set()
    assert list_parquet_files(lake.root) == files_before


def test_merge_shuffles_only_target_rows_with_matching_keys(spark, lake, capsys):
    target_df = lake.write(SCORES, make_scores_df(spark, ROWS))
    changes_df = materialize(make_scores_df(spark, [("C0", 2.0, 2015)]))
    net_changes_df = net_changes(target_df, changes_df, KEY)
    net_changes_df.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("- Exchange ") < plan.index("LeftSemi")
    assert collect_sorted(net_changes_df) == [
        ("C0", 1.0, 2015, -1),
        ("C0", 2.0, 2015, 1),
    ]
    apply_net_changes(target_df, materialize(net_changes_df), KEY).explain()
    assert "- Exchange " not in capsys.readouterr().out


def test_merge_can_delete_last_row_in_partition(spark, lake):
    lake.write(SCORES, make_scores_df(spark, ROWS[:2]))
    lake.merge(
        SCORES,
        make_scores_df(spark, [("C0", -1.0, 2015), ("New", 3.0, 2017)]),
        KEY,
        keep="score > 0",
    )
    assert collect_sorted(lake.read(SCORES)) == [ROWS[1], ("New", 3.0, 2017)]


def test_ordered_merge_keeps_target_rows_that_sort_first(spark, lake):
    lake.write(SCORES, make_scores_df(spark, ROWS[:2]))
    lake.merge(
        SCORES,
        make_scores_df(spark, [("C0", 0.5, 2015), ("C0", 2.0, 2016)]),
        KEY,
        order=["score DESC"],
    )
    assert collect_sorted(lake.read(SCORES)) == [ROWS[0], ("C0", 2.0, 2016)]


def test_delete_only_merge_preserves_other_rows_in_partition(spark, lake):
    lake.write(SCORES, make_scores_df(spark, ROWS))
    lake.merge(
        SCORES, make_scores_df(spark, [("C0", None, 2015)]), KEY, keep="score > 0"
    )
    assert collect_sorted(lake.read(SCORES)) == ROWS[1:]


def test_failed_merge_leaves_table_unchanged(spark, lake):
    lake.write(SCORES, make_scores_df(spark, ROWS))
    with pytest.raises(Exception, match="lost"):
        lake.merge(
            SCORES,
            make_scores_df(spark, [("C0", 2.0, 2015)]),
            KEY,
            keep="assert_true(score > 1, 'lost') IS NULL",
        )
    assert collect_sorted(lake.read(SCORES)) == ROWS


def test_task_retries_do_not_lose_or_duplicate_rows(spark, lake):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = make_scores_df(spark, ROWS).repartition(2)
    assert (
        collect_sorted(
            lake.write(SCORES, df.mapInArrow(fail_on_first_attempt, df.schema))
        )
        == ROWS
    )


@pytest.mark.parametrize("replacement", [[("Only", 5.0, 2016)], []])
def test_replace_where_leaves_other_partitions_untouched(spark, lake, replacement):
    lake.write(SCORES, make_scores_df(spark, ROWS))
    other_partition_uri = (lake.location(SCORES) / "year=2015").uri
    files_before = list_parquet_files(other_partition_uri)
    lake.replace_where(
        SCORES,
        make_scores_df(spark, [*replacement, ("Out of scope", 5.0, 2015)]),
        col("year") == 2016,
    )
    assert collect_sorted(lake.read(SCORES)) == ROWS[::2] + replacement
    assert list_parquet_files(other_partition_uri) == files_before


def test_intermediate_results_use_session_checkpoint_dir(spark):
    materialize(spark.range(1))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with staged(spark, spark.range(5)) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 5 and all(
            file.is_relative_to(checkpoint_dir) and file.exists() for file in files
        )
    assert not any(file.exists() for file in files)
    assert list_parquet_files(checkpoint_dir)
