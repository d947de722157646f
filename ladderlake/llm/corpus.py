"""Helpers to read documents, split them into words, and join per-document results back to the input rows."""

import os
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from ladderlake.functions.columns import evaluate_once
from ladderlake.runtime import (
    MAX_BYTES_PER_TASK,
    estimate_size_bytes,
    compute_parse_task_count,
)

WORD = r"[^\x20\x09-\x0D]+"
KEY = ("id", "digest")
KEY_SCHEMA = "id long, digest int"
NULL_ID_SENTINEL = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small table that has too few files to use all cores. Large tables are returned unchanged."""
    n_bytes = estimate_size_bytes(docs)
    if n_bytes > MAX_BYTES_PER_TASK:
        return docs
    n_tasks = compute_parse_task_count(docs.sparkSession, n_bytes)
    return (
        docs.repartition(n_tasks)
        if 2 * max(len(docs.inputFiles()), 1) <= n_tasks
        else docs
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), lambda x: body(x))[0]


def key_columns() -> list[Column]:
    """Return a document's join and sort key: its id (nulls last) and a hash to distinguish texts that share an id."""
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
        F.hash(text_or_empty()),
    ]


def select_keyed_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only the `KEY` columns, `text` and any `extra_cols`."""
    key_cols = [column.alias(name) for name, column in zip(KEY, key_columns())]
    return docs.select(*key_cols, text_or_empty().alias("text"), *extra_cols)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same name."""
    tmp_col = unused_column_name(df)
    struct_df = df.select("*", evaluate_once(struct_col).alias(tmp_col))
    return struct_df.withColumns(
        {
            field: col(tmp_col)[field]
            for field in struct_df.schema[tmp_col].dataType.names
        }
    ).drop(tmp_col)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so sample runs use the same plan as the full job."""
    return df.hint("merge")


def join_document_results(
    docs: DataFrame, results_df: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left-join `results_df`, unique on `KEY`, and add the fields of `build_struct(row)`; `row` is null if unmatched."""
    tmp_col = unused_column_name(docs)
    join_condition = [
        column == col(tmp_col)[key_name] for key_name, column in zip(KEY, key_columns())
    ]
    joined_df = docs.join(
        hint_shuffle_join(results_df.select(struct("*").alias(tmp_col))),
        join_condition,
        "left",
    )
    return with_struct_fields(joined_df, build_struct(col(tmp_col))).drop(tmp_col)
