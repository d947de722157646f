"""Validate and parse delivered CSV files, each using its own header.

Inspection and parsing are narrow transformations on a table with one file per row, so they need no shuffle and also
work on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    lower,
    nullif,
    sha2,
    transform,
)

from ladderlake.functions.columns import evaluate_once
from ladderlake.functions.csv import csv_fields, csv_lines, field_at
from ladderlake.functions.numbers import VALUE_TYPES, narrowest_type
from ladderlake.functions.text import sanitize_header
from ladderlake.operators.joins import lookup_join
from ladderlake.runtime import materialize, create_small_df
from ladderlake.schema import REPORT_COLUMNS, SOURCE_COLUMNS, YEARS, get_file_name

_FILE_COLUMNS = ("file_id", "file_name", "arrived_at", "year")


def _year_of_file() -> Column:
    when_clauses = " ".join(
        f"WHEN '{get_file_name(year)}' THEN {year}" for year in YEARS
    )
    return expr(f"CASE file_name {when_clauses} END")


def _source_columns() -> Column:
    """Return the source column names for the row's year, in `REPORT_COLUMNS` order."""
    by_year = {
        year: ", ".join(f"'{SOURCE_COLUMNS[year][name]}'" for name in REPORT_COLUMNS)
        for year in YEARS
    }
    return expr(
        f"CASE year {' '.join(f'WHEN {year} THEN array({names})' for year, names in by_year.items())} END"
    )


def inspect_files(deliveries: DataFrame) -> DataFrame:
    """Split each file into `header` and data `lines`, and check whether it can be loaded.

    `columns` holds the sanitized, lowercase header names, with null for an empty field. `status` is the first match
    among `ignored` (file name matches no known year), `empty` (no header), `collision` (duplicate sanitized name),
    `missing` (a source column is absent) and `accepted`. `problem_columns` lists the duplicate or missing columns.
    """
    columns = transform(
        "header", lambda field: lower(sanitize_header(nullif(field, lit(""))))
    )
    duplicate_cols = expr(
        "array_distinct(filter(columns, (name, index) -> array_position(columns, name) <= index))"
    )
    missing_cols = array_except(_source_columns(), "columns")
    status_expr = """
        CASE WHEN year IS NULL THEN 'ignored'
             WHEN columns IS NULL THEN 'empty'
             WHEN size(repeated) > 0 THEN 'collision'
             WHEN size(absent) > 0 THEN 'missing'
             ELSE 'accepted'
        END"""
    problem_cols_expr = "CASE WHEN size(repeated) > 0 THEN repeated WHEN size(absent) > 0 THEN absent END"
    return (
        deliveries.withColumn("year", _year_of_file())
        .withColumn("text", evaluate_once(csv_lines("IF(year IS NULL, NULL, content)")))
        .withColumn("header", csv_fields("get(text, 0)"))
        .withColumn("columns", evaluate_once(columns))
        .select(
            "*", evaluate_once(duplicate_cols, missing_cols).alias("repeated", "absent")
        )
        .selectExpr(
            *_FILE_COLUMNS,
            f"{status_expr} AS status",
            f"array_join(sort_array({problem_cols_expr}), ',') AS problem_columns",
            "BIGINT(greatest(array_size(text) - 1, 0)) AS n_rows",
            "header",
            "columns",
            "slice(text, 2, array_size(text)) AS lines",
        )
    )


def _filter_accepted(files: DataFrame) -> DataFrame:
    return files.filter("status = 'accepted'")


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the inspected files that were not accepted, with the reason for each."""
    return files.filter("status != 'accepted'").selectExpr(
        *_FILE_COLUMNS, "status", "problem_columns", "n_rows"
    )


def find_duplicate_files(deliveries: DataFrame) -> DataFrame:
    """Find files with the same name and content as an earlier one, and add the original's ID and arrival time.

    Only digests of the contents are shuffled. A file may have been redelivered any number of times.
    """
    digests = materialize(
        deliveries.withColumn("digest", sha2("content", 256)).drop("content")
    )
    originals = (
        digests.groupBy("file_name", "digest")
        .agg(
            expr("min(struct(arrived_at, file_id)) AS original"),
            expr("count(*) AS n_files"),
        )
        .filter("n_files > 1")
    )
    original_exprs = (
        "original.file_id AS original_id",
        "original.arrived_at AS first_arrived_at",
    )
    dupes = lookup_join(
        digests, originals, ["file_name", "digest"], ["file_id"]
    ).filter("file_id != original.file_id")
    return dupes.selectExpr("file_id", "file_name", "arrived_at", *original_exprs)


def _data_rows(
    files: DataFrame,
    file_cols: Sequence[str],
    sources: Column,
    output_cols: Sequence[str],
) -> DataFrame:
    """Parse each accepted data line into a row with `file_cols` and the `sources` fields renamed to `output_cols`."""
    indices_expr = (
        "transform(sources, source -> INT(array_position(columns, source)) - 1)"
    )
    return (
        _filter_accepted(files)
        .withColumn("sources", sources)
        .selectExpr(*file_cols, f"{indices_expr} AS places", "lines")
        # With a plain explode, Spark would infer a non-empty filter and split the content into lines twice.
        .selectExpr(*file_cols, "places", "explode_outer(lines) AS line")
        .filter("line IS NOT NULL")
        .withColumn("fields", csv_fields("line"))
        .select(
            *file_cols,
            *(
                field_at("fields", f"places[{index}]")
                for index in range(len(output_cols))
            ),
        )
        .toDF(*file_cols, *output_cols)
    )


def delivered_reports(files: DataFrame) -> DataFrame:
    """Parse the accepted files into conformed reports, each with its file ID and arrival time."""
    return _data_rows(
        files, ("file_id", "arrived_at", "year"), _source_columns(), REPORT_COLUMNS
    )


def raw_rows(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read `columns` from the accepted files as raw strings, with null where a file lacks a column."""
    return _data_rows(files, (), lit(list(columns)), columns)


def raw_columns(files: DataFrame) -> dict[int, list[str]]:
    """Map each year with accepted files to the union of their columns, ordered by average header position."""
    column_positions = (
        _filter_accepted(files)
        .selectExpr("year", "posexplode(columns) AS (place, name)")
        .filter("name IS NOT NULL")
        .groupBy("year", "name")
        .agg(avg("place").alias("place"))
        .orderBy("year", "place", "name")
        .collect()
    )
    columns_by_year: dict[int, list[str]] = {}
    for year, name, _ in column_positions:
        columns_by_year.setdefault(year, []).append(name)
    return columns_by_year


def column_profile(raw_tables: Mapping[int, DataFrame]) -> DataFrame:
    """Profile one or more raw tables by year and column: `n_rows`, non-null `n_values`, `n_distinct` and `n_chars`."""

    def unpivot_table(year: int) -> DataFrame:
        return raw_tables[year].selectExpr(
            f"{year} AS year", "posexplode(array(*)) AS (place, value)"
        )

    spark = next(iter(raw_tables.values())).sparkSession
    column_positions = [
        (year, *column)
        for year, table in raw_tables.items()
        for column in enumerate(table.columns)
    ]
    counts = (
        reduce(DataFrame.unionByName, map(unpivot_table, raw_tables))
        .groupBy("year", "place", "value")
        .count()
        .groupBy("year", "place")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(count) FILTER (WHERE value IS NOT NULL) AS n_values"),
            expr("count(value) AS n_distinct"),
            expr("sum(count * length(value)) AS n_chars"),
        )
    )
    columns_df = create_small_df(
        spark, column_positions, "year int, place int, column_name string"
    )
    return (
        columns_df.join(broadcast(counts), ["year", "place"], "left")
        .drop("place")
        .fillna(0)
    )


def header_drift(files: DataFrame) -> DataFrame:
    """List each year's raw header names with their sanitized name, standard column and first and last arrival."""
    source_index = array_position(_source_columns(), lower("safe_name")).cast("int") - 1
    return (
        files.selectExpr(
            "year", "arrived_at", "explode(array_distinct(header)) AS header_name"
        )
        .filter("header_name != ''")
        .groupBy("year", "header_name")
        .agg(
            count("*").alias("n_files"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("safe_name", sanitize_header(col("header_name")))
        .withColumn("standard_name", get(lit(list(REPORT_COLUMNS)), source_index))
        .select(
            "year",
            "header_name",
            "safe_name",
            "standard_name",
            "n_files",
            "first_seen",
            "last_seen",
        )
    )


def inferred_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column, both per accepted file and across the year's accepted files."""

    def get_type_name(index_col: str) -> Column:
        return coalesce(get(lit(list(VALUE_TYPES)), index_col), lit("string"))

    file_types = materialize(
        _filter_accepted(files)
        .selectExpr("file_id", "year", "columns", "explode_outer(lines) AS line")
        .withColumn("fields", csv_fields("line"))
        .selectExpr(
            "file_id", "year", "fields", "posexplode(columns) AS (place, column_name)"
        )
        .filter("column_name IS NOT NULL")
        .withColumn("value", field_at("fields", "place"))
        .groupBy("file_id", "year", "column_name")
        .agg(F.max(narrowest_type("value")).alias("in_file"))
    )
    year_types = file_types.groupBy("year", "column_name").agg(
        F.max("in_file").alias("in_year")
    )
    return (
        lookup_join(file_types, year_types, ["year", "column_name"], ["file_id"])
        .withColumns(
            {
                "file_type": get_type_name("in_file"),
                "year_type": get_type_name("in_year"),
            }
        )
        .select("file_id", "column_name", "year", "file_type", "year_type")
    )
