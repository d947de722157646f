"""Build the panel by deterministically deduplicating valid reports to one row per country and year."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from ladderlake.functions.columns import year_bitmask, bitmask_to_years
from ladderlake.operators.aliases import aggregate_by_country
from ladderlake.operators.conform import valid_reports
from ladderlake.schema import MEASURES, RANK, YEARS

# Sort expressions that match the row priority used by `deduplicate_reports`.
DEDUP_ORDER = (RANK, *(f"{name} DESC" for name in MEASURES))


def deduplicate_reports(
    valid_df: DataFrame,
    aliases: DataFrame,
    per: Sequence[str] = (),
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate valid reports to one row per canonical country, year and combination of the `per` columns.

    Rows are prioritized by the highest values in the `prefer` columns, then the lowest rank, the highest score and
    the highest factors in their standard order. Nulls sort last.

    Year is left out of the grouping key in favour of one aggregate column per year. Partial aggregation then emits
    one row per country from each task, even for hot keys, and the result is partitioned by country, so downstream
    joins, windows and aggregations by country need no further shuffle.
    """

    def aggregate_yearly_max(df: DataFrame, expr_template: str) -> DataFrame:
        max_exprs = [
            expr(f"max({expr_template.format(year=year)}) AS best_{year}")
            for year in YEARS
        ]
        return df.groupBy("country", *per).agg(*max_exprs)

    measures = [name for name in MEASURES if name in valid_df.columns]
    priority_fields = ", ".join([*prefer, f"-{RANK} AS standing", *measures])
    best_by_country = aggregate_by_country(
        valid_df.selectExpr(
            "country", *per, "year", f"struct({priority_fields}) AS merit"
        ),
        aliases,
        condense=partial(
            aggregate_yearly_max, expr_template="IF(year = {year}, merit, NULL)"
        ),
        combine=partial(aggregate_yearly_max, expr_template="best_{year}"),
        spread_by=per,
    )
    unpivot_expr = f"stack({len(YEARS)}, {', '.join(f'{year}, best_{year}' for year in YEARS)}) AS (year, best)"
    return (
        best_by_country.selectExpr("country", *per, unpivot_expr)
        .filter("best IS NOT NULL")
        .selectExpr("year", "country", *per, "best.*")
        .selectExpr("year", "country", f"-standing AS {RANK}", *measures, *per, *prefer)
    )


def build_panel(
    reports: DataFrame, aliases: DataFrame, max_rank: int | None = None
) -> DataFrame:
    """Clean and validate conformed reports, resolve country aliases and deduplicate.

    Factors only break ties in rank and score, so callers that do not need them can drop them from `reports` to avoid
    scanning them. Deduplication keeps the lowest rank, so the `max_rank` filter can be applied before the shuffle.
    """
    valid_df = valid_reports(reports)
    return deduplicate_reports(
        valid_df if max_rank is None else valid_df.filter(f"{RANK} <= {max_rank}"),
        aliases,
    )


def get_panel_countries(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the panel's distinct countries without building the full panel."""
    return aggregate_by_country(
        valid_reports(reports).select("country"), aliases, lambda df: df.distinct()
    )


def profile_panel(panel: DataFrame) -> DataFrame:
    """Return a single row with the panel's `n_rows`, `n_countries` and `years` in ascending order."""
    years_by_country = panel.groupBy("country").agg(year_bitmask().alias("years"))
    return years_by_country.agg(
        expr("coalesce(sum(bit_count(years)), 0) AS n_rows"),
        count("*").alias("n_countries"),
        bitmask_to_years("bit_or(years)").alias("years"),
    )
