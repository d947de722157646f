"""Validate and analyze the countries picked by models. A pick is valid only if it exactly matches a panel country.

`parsed` is the output of `parse_responses`, and `countries` has one row per panel country. A few countries appear in
most answers, which skews the join key, so picks are either aggregated before joining the panel or salted by response.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    posexplode,
    posexplode_outer,
    size,
    trim,
    when,
)

from ladderlake.functions.numbers import exact_mean
from ladderlake.operators.aliases import apply_aliases
from ladderlake.operators.answers import deduplicate_responses, valid_answers
from ladderlake.operators.joins import lookup_join
from ladderlake.operators.prompts import MIN_PICKS, MAX_PICKS, N_INSIGHTS
from ladderlake.operators.sequences import with_range_blocks, with_neighbours
from ladderlake.schema import SCORE

_PICKS_COLUMN = "important_countries"


def explode_distinct_picks(answers: DataFrame) -> DataFrame:
    """Return one row per answer and distinct pick, as `country`. An answer without picks yields one row with null."""
    return answers.withColumn(
        "country", explode_outer(array_distinct(_PICKS_COLUMN))
    ).drop(_PICKS_COLUMN)


def with_validity(picks: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `is_valid`: whether the picked `country` is in the panel."""
    country_lookup = countries.select("country", lit(True).alias("is_valid"))
    return lookup_join(
        picks, country_lookup, ["country"], ["response_id"], "left"
    ).fillna(False, ["is_valid"])


def build_curated_panels(parsed: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the panel rows for each usable answer's valid picks, with the model name in `selected_by`."""
    picks = explode_distinct_picks(valid_answers(parsed, "llm_model", _PICKS_COLUMN))
    return lookup_join(picks, panel, ["country"], ["response_id"]).select(
        "response_id", *panel.columns, col("llm_model").alias("selected_by")
    )


def build_rule_curated_panel(panel: DataFrame, notable: DataFrame) -> DataFrame:
    """Return the panel rows for the few countries from `select_notable_countries`, with `selected_by` set to `rules`."""
    # Spark would push a semi join down into the panel's plan, preventing shuffle reuse with `notable`.
    selected_rows = panel.join(
        broadcast(notable.select("country").distinct()), "country"
    )
    return selected_rows.select(*panel.columns, lit("rules").alias("selected_by"))


def validate_picks(parsed: DataFrame, countries: DataFrame) -> DataFrame:
    """Return every pick of every usable answer, with its list `position` and an `is_valid` flag."""
    picks = valid_answers(parsed, _PICKS_COLUMN).select(
        "response_id", posexplode(_PICKS_COLUMN).alias("index", "country")
    )
    return with_validity(picks, countries).select(
        "response_id",
        (col("index") + 1).alias("position"),
        col("country").alias("pick"),
        "is_valid",
    )


def count_valid_picks(parsed: DataFrame, countries: DataFrame) -> DataFrame:
    """Count the distinct valid picks of each usable answer as `n_countries`."""
    picks = with_validity(
        explode_distinct_picks(valid_answers(parsed, _PICKS_COLUMN)), countries
    )
    return picks.groupBy("response_id").agg(count_if("is_valid").alias("n_countries"))


def repair_picks(
    parsed: DataFrame, countries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each invalid pick, its answer count, and the panel country it matches after trimming and alias lookup."""
    invalid_picks = (
        explode_distinct_picks(valid_answers(parsed, _PICKS_COLUMN))
        .filter(col("country").isNotNull())
        .groupBy("country")
        .agg(count("*").alias("n_responses"))
        .join(countries, "country", "left_anti")
        .select(
            col("country").alias("pick"),
            "n_responses",
            trim("country").alias("country"),
        )
    )
    country_lookup = countries.select(
        "country", col("country").alias("repaired_country")
    )
    repaired = lookup_join(
        apply_aliases(invalid_picks, aliases),
        country_lookup,
        ["country"],
        ["pick"],
        "left",
    )
    return repaired.select("pick", "n_responses", "repaired_country")


def compute_consensus(parsed: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute answer and model counts, share of usable answers, and latest pick time per picked panel country."""
    answers = valid_answers(parsed, "llm_model", "answered_at", _PICKS_COLUMN)
    share = col("n_responses") / answers.agg(count("*")).scalar()
    return (
        explode_distinct_picks(answers)
        .groupBy("country")
        .agg(
            count("*").alias("n_responses"),
            count_distinct("llm_model").alias("n_models"),
            F.max("answered_at").alias("last_picked_at"),
        )
        .join(countries, "country")
        .select(
            "country", "n_responses", "n_models", share.alias("share"), "last_picked_at"
        )
    )


def build_scorecard(parsed: DataFrame, countries: DataFrame) -> DataFrame:
    """Count each model's usable responses, valid picks, and responses with the list sizes the prompt requires."""
    with_insight_counts = parsed.withColumn("n_insights", array_size("key_insights"))
    responses = deduplicate_responses(
        with_insight_counts, "llm_model", "status", "n_insights", _PICKS_COLUMN
    )
    picks = responses.select(
        "*", posexplode_outer(_PICKS_COLUMN).alias("index", "country")
    ).drop(_PICKS_COLUMN)
    is_valid = col("is_valid")
    per_response = (
        with_validity(picks, countries)
        .groupBy("response_id", "llm_model", "status", "n_insights")
        .agg(
            count("index").alias("n_picks"),
            count_if(is_valid).alias("n_valid_picks"),
            size(collect_set(when(is_valid, col("country")))).alias("n_countries"),
        )
    )
    return per_response.groupBy("llm_model").agg(
        count("*").alias("n_responses"),
        count_if(col("status") == "ok").alias("n_usable"),
        F.sum("n_picks").alias("n_picks"),
        F.sum("n_valid_picks").alias("n_valid_picks"),
        count_if(col("n_countries").between(MIN_PICKS, MAX_PICKS)).alias("n_in_range"),
        count_if(col("n_insights") == N_INSIGHTS).alias("n_five_insights"),
    )


def compute_rule_agreement(
    parsed: DataFrame, countries: DataFrame, notable: DataFrame
) -> DataFrame:
    """Count each usable answer's valid picks by their role in `select_notable_countries`, and those with no role."""
    picks = with_validity(
        explode_distinct_picks(valid_answers(parsed, "llm_model", _PICKS_COLUMN)),
        countries,
    )
    role_counts = [
        count_if(col("role") == role).alias(f"n_{role}s")
        for role in ("leader", "improver", "decliner")
    ]
    return (
        picks.join(broadcast(notable), "country", "left")
        .groupBy("response_id", "llm_model")
        .agg(
            *role_counts,
            count_if(col("is_valid") & col("role").isNull()).alias("n_others"),
        )
    )


def compute_stability(parsed: DataFrame, countries: DataFrame) -> DataFrame:
    """Compare each usable answer's valid picks with those of the same model's previous answer."""
    picks = with_validity(
        explode_distinct_picks(
            valid_answers(parsed, "llm_model", "answered_at", _PICKS_COLUMN)
        ),
        countries,
    )
    selection = collect_list(when(col("is_valid"), col("country")))
    selections = picks.groupBy("response_id", "llm_model", "answered_at").agg(
        selection.alias("selection")
    )
    # One model may account for most answers, so range-partition them into blocks to avoid a skewed window.
    window_args = (["llm_model"], ["answered_at", "response_id"])
    with_previous = with_neighbours(
        with_range_blocks(selections, *window_args), *window_args, carried=["selection"]
    )
    return with_previous.filter("previous IS NOT NULL").selectExpr(
        "response_id",
        "llm_model",
        "previous.response_id AS previous_id",
        "BIGINT(size(array_intersect(selection, previous.selection))) AS n_kept",
        "size(selection) - n_kept AS n_added",
        "size(previous.selection) - n_kept AS n_dropped",
        "try_divide(n_kept, n_kept + n_added + n_dropped) AS overlap",
    )


def compute_selection_bias(parsed: DataFrame, panel: DataFrame) -> DataFrame:
    """Compare the mean score of each model's curated rows with the mean score of the full panel, by year."""
    pick_counts = (
        explode_distinct_picks(valid_answers(parsed, "llm_model", _PICKS_COLUMN))
        .groupBy("country", "llm_model")
        .count()
    )
    panel_means = panel.groupBy("year").agg(exact_mean(SCORE).alias("panel_avg_score"))
    return (
        pick_counts.join(panel, "country")
        .groupBy("llm_model", "year")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_countries"),
            exact_mean(SCORE, weight="count").alias("curated_avg_score"),
        )
        .join(broadcast(panel_means), "year")
        .select(
            "llm_model",
            "year",
            "n_rows",
            "n_countries",
            "curated_avg_score",
            "panel_avg_score",
        )
    )
