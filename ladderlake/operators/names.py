"""Alias table maintenance: report alias usage and find country names in the panel that likely need an alias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    expr,
    trim,
    when,
    xxhash64,
)

from ladderlake.functions.columns import year_bitmask
from ladderlake.functions.text import normalize_name
from ladderlake.operators.joins import lookup_join
from ladderlake.runtime import materialize
from ladderlake.schema import YEARS

_SEGMENT_LENGTH = 64


def summarize_alias_usage(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each alias's report count, first and last year, and number of years shared with its canonical name."""
    usage = (
        reports.select("year", trim("country").alias("name"))
        .filter(col("name").isNotNull())
        .groupBy("name")
        .agg(
            count("*").alias("n_rows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            year_bitmask().alias("years"),
        )
    )
    known_names = aliases.select(
        explode(array("alias_name", "canonical_name")).alias("name")
    ).distinct()
    usage = materialize(usage.join(known_names, "name", "left_semi"))
    alias_usage = aliases.join(
        usage.withColumnRenamed("name", "alias_name"), "alias_name", "left"
    )
    canonical_usage = usage.select(
        col("name").alias("canonical_name"), col("years").alias("canonical_years")
    )
    n_shared_years = bit_count(col("years").bitwiseAND(col("canonical_years"))).cast(
        "bigint"
    )
    return (
        lookup_join(
            alias_usage, canonical_usage, ["canonical_name"], ["alias_name"], "left"
        )
        .withColumn(
            "n_shared_years",
            when(col("alias_name") != col("canonical_name"), n_shared_years),
        )
        .select(
            "alias_name",
            "canonical_name",
            "n_rows",
            "first_year",
            "last_year",
            "n_shared_years",
        )
        .fillna(0, ["n_rows", "n_shared_years"])
    )


def find_name_variants(panel: DataFrame) -> DataFrame:
    """Suggest the most frequent spelling for names that differ only in case, spacing, Unicode form or an ampersand."""
    name_counts = panel.groupBy("country").agg(count("*").alias("n_years"))
    normalized = materialize(
        name_counts.withColumn("fold", normalize_name(col("country")))
    )
    suggestions = (
        normalized.groupBy("fold")
        .agg(
            expr("min(struct(-n_years, country)).country AS suggested_name"),
            expr("count(*) AS n_names"),
        )
        .filter("n_names > 1")
    )
    return (
        lookup_join(normalized, suggestions, ["fold"], ["country"])
        .filter(col("country") != col("suggested_name"))
        .select("country", "suggested_name", "n_years")
    )


def _with_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Generate one hashed `pattern` row for each way to substitute or insert a single wildcard into a name.

    Two distinct names have edit distance 1 if and only if they share a pattern: `Cha_d` matches Chad, Chand and Chard.
    The hash combines the short segment around the wildcard with a hash of its prefix and suffix. Names are also
    carried as hashes, to avoid copying a long name once per character.
    """
    width = f"{_SEGMENT_LENGTH - 1} + covered"
    return (
        names.selectExpr("*", "explode(array(0, 1)) AS covered")
        .filter("length(country) >= covered")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(country) - covered, {_SEGMENT_LENGTH})) AS start",
        )
        .selectExpr(
            "name_id",
            "years",
            "covered",
            f"xxhash64(left(country, start), start, substr(country, start + {width} + 1)) AS outside",
            f"substr(country, start + 1, {width}) AS segment",
        )
        .selectExpr("*", "explode(sequence(0, length(segment) - covered)) AS gap")
        .withColumn(
            "pattern",
            expr(
                "xxhash64(outside, left(segment, gap), gap, substr(segment, gap + covered + 1))"
            ),
        )
        .select("name_id", "years", "pattern")
    )


def find_typo_pairs(panel: DataFrame) -> DataFrame:
    """Find name pairs with edit distance 1 and no year in common, which suggests a typo split one country's history.

    Names are joined on a shared pattern and disjoint year sets, so every match is a result: similar names from the
    same year generate no candidate pairs. A pattern matches at most one name per wildcard value.
    """
    incomplete = (
        panel.groupBy("country")
        .agg(year_bitmask().alias("years"))
        .filter(f"bit_count(years) < {len(YEARS)}")
    )
    names = materialize(incomplete.withColumn("name_id", xxhash64("country")))
    candidates = materialize(
        _with_wildcard_patterns(names)
        .selectExpr("*", "collect_set(years) OVER (PARTITION BY pattern) AS year_sets")
        .selectExpr(
            "* EXCEPT (year_sets)",
            "explode(filter(year_sets, others -> (years & others) = 0)) AS wanted",
        )
    )
    left_df = candidates.selectExpr(
        "pattern", "years AS years_a", "wanted AS years_b", "name_id AS id_a"
    )
    right_df = candidates.selectExpr(
        "pattern", "wanted AS years_a", "years AS years_b", "name_id AS id_b"
    )
    pairs = (
        left_df.join(right_df, ["pattern", "years_a", "years_b"])
        .drop("pattern")
        .distinct()
    )
    for side in "ab":
        name_lookup = names.selectExpr(
            f"name_id AS id_{side}",
            f"years AS years_{side}",
            f"country AS country_{side}",
        )
        pairs = pairs.join(name_lookup, [f"id_{side}", f"years_{side}"])
    # Verify the edit distance on the actual names to guard against hash collisions.
    return pairs.filter(
        "country_a < country_b AND levenshtein(country_a, country_b, 1) = 1"
    ).selectExpr(
        "country_a",
        "country_b",
        *(f"BIGINT(bit_count(years_{side})) AS n_years_{side}" for side in "ab"),
    )
