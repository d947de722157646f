"""Helpers for building test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ladderlake.expected import expected_sql
from ladderlake.operators import marts
from ladderlake.plans import tables
from ladderlake.plans.silver.jobs import read_current_panel
from ladderlake.runtime import create_small_df
from ladderlake.schema import (
    ALIAS_SCHEMA,
    DELIVERY_SCHEMA,
    EXTRA_COLUMNS,
    FACTORS,
    MEASURES,
    RANK,
    REPORT_COLUMNS,
    RESPONSE_SCHEMA,
    SOURCE_COLUMNS,
    YEARS,
)
from ladderlake.sources.lakehouse import Lakehouse

PANEL_SCHEMA = ", ".join(
    [
        "year int",
        "country string",
        f"{RANK} int",
        *(f"{name} double" for name in MEASURES),
    ]
)
REPORT_SCHEMA = ", ".join(["year int", *(f"{name} string" for name in REPORT_COLUMNS)])
EXTRAS = ("region", "residual", "score_error", "score_low", "score_high")
# Disable automatic broadcast joins and partition coalescing to get the query plans used for large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(offset: float) -> datetime:
    return datetime(2020, 1, 1) + timedelta(days=offset)


def pad_row(row: Sequence, width: int) -> tuple:
    return (*row, *[None] * (width - len(row)))


def make_panel_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a panel DataFrame from (year, country, rank, score, factors...) rows. Omitted factors are null."""
    return create_small_df(
        spark, [pad_row(row, 4 + len(FACTORS)) for row in rows], PANEL_SCHEMA
    )


def make_reports_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a reports DataFrame like `make_panel_df`, with every column except year typed as string."""
    return create_small_df(
        spark, [pad_row(row, 4 + len(FACTORS)) for row in rows], REPORT_SCHEMA
    )


def make_aliases_df(
    spark: SparkSession, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    return create_small_df(spark, (aliases or {}).items(), ALIAS_SCHEMA)


def make_deliveries_df(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return create_small_df(spark, rows, DELIVERY_SCHEMA)


def make_responses_df(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return create_small_df(spark, rows, RESPONSE_SCHEMA)


def make_delivery(file_id: int, year: int, arrival_day: float, *lines: str) -> tuple:
    """Build a valid CSV delivery record. Each line lists country, rank, score and factors in the standard order."""
    return (
        file_id,
        f"{year}.csv",
        day(arrival_day),
        "\n".join([",".join(SOURCE_COLUMNS[year].values()), *lines]),
    )


def make_response(
    response_id: int,
    model: str,
    response_day: float,
    countries: Sequence = (),
    insights: Sequence = (),
) -> tuple:
    """Build a valid synthetic model response record."""
    return (
        response_id,
        model,
        day(response_day),
        json.dumps({"important_countries": countries, "key_insights": insights}),
    )


def write_inputs(
    folder: Path,
    reports: Iterable[Sequence] = (),
    aliases: Mapping[str, str] | None = None,
    deliveries: Iterable[Sequence] = (),
    responses: Iterable[Sequence] = (),
    requests: Iterable[Sequence] = (),
    recordings: Iterable[Sequence] = (),
) -> str:
    """Write the input tables to `folder` as Parquet and return its path.

    Report rows are (year, country, rank, score, six factors, `EXTRAS`), with every value except year as a string.
    """

    def write_table(
        table_name: str, rows: Iterable[Sequence], **column_types: pa.DataType
    ) -> None:
        records = [dict(zip(column_types, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            folder / f"{table_name}.parquet",
        )

    string = pa.string()
    int64 = pa.int64()
    timestamp = pa.timestamp("us")
    reports = list(reports)
    for year in YEARS:
        source_columns = list(SOURCE_COLUMNS[year].values())
        year_records = [
            dict(zip([*source_columns, *EXTRAS], row[1:]))
            for row in reports
            if row[0] == year
        ]
        columns = [*source_columns, *EXTRA_COLUMNS.get(year, ())]
        write_table(
            f"raw_{year}",
            [list(map(row.get, columns)) for row in year_records],
            **dict.fromkeys(columns, string),
        )
    write_table(
        "country_aliases",
        (aliases or {}).items(),
        alias_name=string,
        canonical_name=string,
    )
    write_table(
        "landing_files",
        deliveries,
        file_id=int64,
        file_name=string,
        arrived_at=timestamp,
        content=string,
    )
    write_table(
        "model_responses",
        responses,
        response_id=int64,
        llm_model=string,
        answered_at=timestamp,
        raw=string,
    )
    write_table(
        "curation_requests",
        requests,
        request_id=int64,
        llm_model=string,
        requested_at=timestamp,
        prompt=string,
    )
    request_fields = {
        "reply_id": int64,
        "llm_model": string,
        "prompt": string,
        "max_tokens": pa.int32(),
    }
    response_fields = {
        "recorded_at": timestamp,
        "elapsed_ms": int64,
        "http_status": pa.int32(),
        "body": string,
    }
    write_table("endpoint_replies", recordings, **request_fields, **response_fields)
    return str(folder)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named DuckDB reference query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(expected_sql(name)).to_arrow_table()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, repr(value) if isinstance(value, list) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, selecting only `columns` if given."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def list_parquet_files(uri: str) -> set[Path]:
    """Recursively list the Parquet files in a local directory. Spark never reuses a file name."""
    return set(Path(uri.removeprefix("file:")).rglob("*.parquet"))


def _is_close(actual, expected) -> bool:
    both_floats = isinstance(actual, float) and isinstance(expected, float)
    return (
        math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else actual == expected
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, check_exact: bool = True
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    If `check_exact` is false, doubles are compared with a small tolerance.
    """

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
            for f in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    actual_rows, expected_rows = (
        _sort_rows(row.values() for row in table.to_pylist())
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or (
            not check_exact and all(map(_is_close, actual_row, expected_row))
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def assert_marts_match_panel(lake: Lakehouse) -> None:
    """Assert that all four stored marts match a full rebuild from the current panel."""
    mart_builders = {
        tables.TOP_TEN: marts.top_ranked,
        tables.RANKINGS: marts.rank_history,
        tables.SCORE_AVERAGES: marts.score_averages,
        tables.FACTOR_AVERAGES: marts.factor_averages,
    }
    for mart, build_mart in mart_builders.items():
        expected_df = build_mart(read_current_panel(lake))
        assert collect_sorted(lake.read(mart), *expected_df.columns) == collect_sorted(
            expected_df
        ), mart.name
