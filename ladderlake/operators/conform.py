"""Conform yearly raw tables with different source schemas to reports with standard columns and types."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from ladderlake.functions.columns import evaluate_once
from ladderlake.functions.numbers import parse_measure, parse_rank
from ladderlake.schema import EXTRA_COLUMNS, FACTORS, RANK, SCORE, SOURCE_COLUMNS


class MissingColumnError(ValueError):
    """Raised when a raw table is missing a column required by its year's source schema."""


def require_columns(
    raw_df: DataFrame, year: int, extra_cols: Sequence[str] = ()
) -> None:
    """Raise `MissingColumnError` if the year's raw table lacks a required column, ignoring the case of its headers."""
    present = {name.lower() for name in raw_df.columns}
    missing = [
        name
        for name in (*SOURCE_COLUMNS[year].values(), *extra_cols)
        if name not in present
    ]
    if missing:
        raise MissingColumnError(
            f"The table raw_{year} lacks the source column {', '.join(missing)}"
        )


def source_columns(raw_df: DataFrame, year: int) -> DataFrame:
    """Select only the raw columns that map to a standard column."""
    require_columns(raw_df, year)
    return raw_df.selectExpr(*SOURCE_COLUMNS[year].values())


def conform(
    raw_tables: Mapping[int, DataFrame], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Union the raw tables into reports with `year` followed by the standard columns as unparsed strings.

    `extra_cols` selects which `EXTRA_COLUMNS` to include. They are null for years that do not have them.
    """

    def standardize(year: int) -> DataFrame:
        available = [name for name in extra_cols if name in EXTRA_COLUMNS.get(year, ())]
        require_columns(raw_tables[year], year, available)
        column_mapping = SOURCE_COLUMNS[year] | {
            name: name if name in available else "NULL" for name in extra_cols
        }
        select_exprs = [
            f"STRING({source}) AS {standard}"
            for standard, source in column_mapping.items()
        ]
        return raw_tables[year].selectExpr(f"{year} AS year", *select_exprs)

    return reduce(DataFrame.unionByName, map(standardize, raw_tables))


def clean_reports(reports: DataFrame) -> DataFrame:
    """Trim the country name and parse the rank, the score and any factor columns in `reports`."""
    cleaned_cols = {
        "country": expr("trim(country)"),
        RANK: expr("_rank"),
        SCORE: expr("_score"),
    }
    factor_cols = {
        name: parse_measure(name) for name in FACTORS if name in reports.columns
    }
    rank_and_score = evaluate_once(parse_rank(RANK), parse_measure(SCORE)).alias(
        "_rank", "_score"
    )
    return (
        reports.select("*", rank_and_score)
        .withColumns(cleaned_cols | factor_cols)
        .drop("_rank", "_score")
    )


def reject_reason() -> Column:
    """Return the rejection reason for a cleaned report, or null if it is valid. Factors are not validated."""
    return expr(f"""
        CASE WHEN country IS NULL THEN 'no_country'
             WHEN {SCORE} IS NULL THEN 'no_score'
             WHEN {RANK} IS NULL THEN 'no_rank'
             WHEN {RANK} < 1 THEN 'rank_below_1'
        END""")


def valid_reports(reports: DataFrame) -> DataFrame:
    """Return the cleaned reports that pass validation, without resolving country aliases."""
    non_null_reports = reports.filter(
        f"country IS NOT NULL AND {RANK} IS NOT NULL AND {SCORE} IS NOT NULL"
    )
    return clean_reports(non_null_reports).filter(isnull(reject_reason()))
