"""Data quality checks for rejected rows, duplicates and unparsable values in the raw reports that feed the panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nvl, xxhash64

from ladderlake.functions.columns import evaluate_once
from ladderlake.functions.numbers import (
    exact_difference,
    parse_measure,
    parse_number,
    thousandths,
)
from ladderlake.operators.aliases import apply_aliases, aggregate_by_country
from ladderlake.operators.conform import clean_reports, reject_reason, valid_reports
from ladderlake.operators.joins import fill_missing_keys
from ladderlake.runtime import can_broadcast, materialize
from ladderlake.schema import (
    FACTORS,
    MEASURES,
    PANEL_COLUMNS,
    PANEL_KEY,
    RANK,
    SCORE,
    YEARS,
)


def get_rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that fail validation, with their raw values and the rejection `reason`."""
    with_raw_values = reports.selectExpr(
        "*", "country AS raw_country", f"{RANK} AS raw_rank", f"{SCORE} AS raw_score"
    )
    with_reason = clean_reports(with_raw_values).select(
        "year", "raw_country", "raw_rank", "raw_score", reject_reason().alias("reason")
    )
    return with_reason.filter(col("reason").isNotNull())


def get_dedup_candidates(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the distinct valid rows with canonical country names, each with its number of source reports."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*PANEL_COLUMNS).agg(F.sum("n_reports").alias("n_reports"))

    valid = valid_reports(reports).withColumn("n_reports", lit(1))
    return aggregate_by_country(valid, aliases, sum_counts, spread_by=[RANK, *MEASURES])


def reconcile_row_counts(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Break down each year's raw report count into incomplete, invalid-rank, duplicate and retained rows."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("country", "year", "reason").agg(F.sum("n").alias("n"))

    # Rejected reports are only counted, so they are grouped under one placeholder country.
    with_reason = (
        clean_reports(reports)
        .withColumn("reason", reject_reason())
        .selectExpr(
            "year", "reason", "IF(reason IS NULL, country, '') AS country", "1 AS n"
        )
    )
    yearly_counts = (
        aggregate_by_country(with_reason, aliases, sum_counts)
        .groupBy("year")
        .agg(
            expr("sum(n) AS n_raw"),
            expr("sum(n) FILTER (WHERE reason != 'rank_below_1') AS n_incomplete"),
            expr("sum(n) FILTER (WHERE reason = 'rank_below_1') AS n_bad_rank"),
            expr("sum(n - 1) FILTER (WHERE reason IS NULL) AS n_duplicate"),
            expr("count_if(reason IS NULL) AS n_kept"),
        )
    )
    return fill_missing_keys(yearly_counts, year=YEARS).fillna(0)


def find_duplicate_keys(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find country-year keys with multiple valid reports and summarize how their values and spellings differ.

    Each report is stacked into one row for its values and one for its spelling, so a single aggregation deduplicates
    both. Factors are only compared for equality, so they are shuffled as one 64-bit hash.
    """
    value_columns = (RANK, SCORE, "factors")

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*PANEL_KEY, "spelling", *value_columns).agg(
            F.sum("n").alias("n")
        )

    valid = valid_reports(reports.selectExpr("*", "country AS spelling", "1 AS n"))
    valid = valid.withColumn(
        "factors", xxhash64(*(nvl(name, lit(float("nan"))) for name in FACTORS))
    )
    if not can_broadcast(aliases):
        # Salting by value cannot distribute exact duplicates, so pre-aggregate them.
        valid = materialize(sum_counts(valid))
    stack_expr = f"stack(2, NULL, struct({', '.join(value_columns)}, n), spelling, NULL) AS (spelling, version)"
    stacked = (
        apply_aliases(valid, aliases, spread_by=["spelling", *value_columns])
        .selectExpr(*PANEL_KEY, stack_expr)
        .select(*PANEL_KEY, "spelling", "version.*")
    )
    return (
        sum_counts(stacked)
        .groupBy(*PANEL_KEY)
        .agg(
            F.sum("n").alias("n_rows"),
            count(RANK).alias("n_versions"),
            count("spelling").alias("n_spellings"),
            F.min(RANK).alias("min_rank"),
            F.max(RANK).alias("max_rank"),
            F.min(SCORE).alias("min_score"),
            F.max(SCORE).alias("max_score"),
        )
        .filter("n_rows > 1")
    )


def profile_numeric_columns(reports: DataFrame) -> DataFrame:
    """Profile each numeric column by year: counts of null, unparsable and parsed values, plus the min and max."""
    numeric_columns = (RANK, *MEASURES)
    profile = (
        reports.selectExpr(
            "year", f"posexplode(array({', '.join(numeric_columns)})) AS (index, text)"
        )
        .withColumn("number", parse_number("text"))
        .groupBy("year", "index")
        .agg(
            (count("*") - count("text")).alias("n_null"),
            (count("text") - count("number")).alias("n_unparsable"),
            count("number").alias("n_numbers"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
        .withColumn("column_name", lit(list(numeric_columns))[col("index")])
        .drop("index")
    )
    return fill_missing_keys(profile, year=YEARS, column_name=numeric_columns).fillna(
        0, ["n_null", "n_unparsable", "n_numbers"]
    )


def find_score_sum_mismatches(reports: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find valid reports whose factors and `residual` do not sum to their score, which indicates an incorrect value.

    Reports missing any of these values are skipped. Country names stay as reported so rows can be traced to the source.
    """
    return (
        valid_reports(reports)
        .withColumn("residual", parse_measure("residual"))
        .withColumn(
            "sum_of_parts",
            evaluate_once(sum(map(thousandths, (*FACTORS, "residual"))) / 1000),
        )
        .select(
            *PANEL_KEY,
            SCORE,
            "sum_of_parts",
            exact_difference(SCORE, "sum_of_parts").alias("gap"),
        )
        .filter(F.abs("gap") > tolerance)
    )
