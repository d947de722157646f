"""Validate the claims in model insights against the panel.

`mentions` matches countries by name, and `wording` extracts each of the other claim components. The components
present in a sentence determine its claim type. Sentences that match no rule are marked `not_checked`.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, when

from ladderlake.functions.columns import evaluate_once
from ladderlake.functions.numbers import exact_mean
from ladderlake.operators.joins import (
    find_hot_keys,
    lookup_join,
    bloom_prefilter,
    skew_join,
)
from ladderlake.operators.marts import TOP_RANK
from ladderlake.operators.mentions import with_mentions
from ladderlake.operators.regions import UNKNOWN_REGION
from ladderlake.operators.wording import parse_claims
from ladderlake.runtime import run_in_parallel, materialize
from ladderlake.schema import FACTORS, LAST_YEAR, MEASURES, RANK, SCORE

# Numeric thresholds for the qualitative terms in a claim.
FLAT_TOLERANCE = 0.25
MAJORITY_THRESHOLD = 0.7
CORRELATION_THRESHOLD = 0.3
FULLY_EXPLAINED_THRESHOLD = 0.9

_KEY = ("response_id", "rank")
_WITHIN_TOLERANCE = "abs(measured - claimed) <= tolerance"
_MATCHES_DIRECTION = f"IF(claimed IS NULL, measured > 0, {_WITHIN_TOLERANCE})"
# A claim's `subject` is the factor it mentions, otherwise the score or the rank. A bare integer is treated as a rank.
_SUBJECT = """
    CASE WHEN factor IS NOT NULL THEN 'factor'
         WHEN <score> AND NOT (<rank> AND claimed <=> rint(claimed)) OR claimed != rint(claimed) THEN 'score'
         ELSE 'rank'
    END"""


@dataclass(frozen=True)
class ClaimRule:
    """A claim type's match condition (`makes`), observed value (`measured`) and validation predicate (`holds`).

    All are SQL expressions over the columns of `parse_claims`, where `<name>` tests for that cue. The last two may
    also reference columns from `_EVIDENCE` and `_panel_statistics`.
    """

    makes: str
    measured: str
    holds: str = _WITHIN_TOLERANCE


def _build_metric_rules(subject: str) -> dict[str, ClaimRule]:
    """Build the rules for claims that one country's rank, score or factor rose, fell or has a given value."""
    base_match = f"n_named = 1 AND subject = '{subject}' AND NOT <mean> AND NOT <region> AND NOT <leaders>"

    def build_change_rule(direction: str, sign: str, extremum_fn: str) -> ClaimRule:
        matches_cause = (
            f"cause IS NULL OR factor_changes[cause] = {extremum_fn}(factor_changes)"
        )
        return ClaimRule(
            f"{base_match} AND {direction}",
            f"{sign}change",
            f"{_MATCHES_DIRECTION} AND ({matches_cause})",
        )

    return {
        f"{subject}_rise": build_change_rule("<up> AND NOT <down>", "+", "array_max"),
        f"{subject}_fall": build_change_rule("<down> AND NOT <up>", "-", "array_min"),
        f"{subject}_level": ClaimRule(
            f"{base_match} AND claimed IS NOT NULL AND NOT <up> AND (subject != 'rank' OR <rank>)",
            "IF(subject = 'rank', -1, 1) * own[coalesce(year, array_max(map_keys(own)))]",
        ),
    }


# Rules are evaluated in order and the first match applies. Only the first rule accepts negated sentences.
CLAIMS = {
    "factor_not_enough": ClaimRule(
        "n_named = 0 AND subject = 'factor' AND <explain> AND <negation>",
        measured="pow(links[factor], 2)",
        holds=f"measured < {FULLY_EXPLAINED_THRESHOLD}",
    ),
    "factor_link": ClaimRule(
        "n_named = 0 AND subject = 'factor' AND <link> AND NOT <down>",
        "links[factor]",
        f"measured >= {CORRELATION_THRESHOLD}",
    ),
    "flat_average": ClaimRule(
        "n_named = 0 AND <mean> AND <steady> AND factor IS NULL",
        "range_of_means",
        f"measured <= {FLAT_TOLERANCE}",
    ),
    "stable_leaders": ClaimRule(
        "n_named = 0 AND <leaders> AND <steady>",
        "staying[since]",
        f"measured >= {MAJORITY_THRESHOLD}",
    ),
    "mean_level": ClaimRule(
        "n_named = 0 AND <mean> AND subject != 'rank' AND claimed IS NOT NULL AND NOT <up> AND NOT <down>",
        measured=f"means[coalesce(year, {LAST_YEAR})][coalesce(factor + 1, 0)]",
    ),
    "steady_score": ClaimRule(
        "n_named = 1 AND <steady> AND factor IS NULL AND NOT <rank>",
        measured="IF(size(scores_since) > 1, array_max(scores_since) - array_min(scores_since), NULL)",
        holds=f"measured <= {FLAT_TOLERANCE}",
    ),
    "regional_lead": ClaimRule(
        "n_named = 1 AND subject = 'factor' AND <lead> AND <region>",
        measured="history[year].regional_best[factor] - history[year].factors[factor]",
        holds="measured = 0",
    ),
    "alike_scores": ClaimRule(
        "n_named = 2 AND <alike> AND <score>",
        measured="IF(factor IS NULL, try_element_at(score_gaps, -1), abs(advantage))",
        holds=f"(claimed IS NULL OR {_WITHIN_TOLERANCE}) AND try_element_at(score_gaps, -1) <= {FLAT_TOLERANCE}",
    ),
    "narrower_gap": ClaimRule(
        "n_named = 2 AND <narrowing> AND factor IS NULL AND NOT <rank>",
        measured="try_element_at(score_gaps, -1)",
        holds=f"(claimed IS NULL OR {_WITHIN_TOLERANCE}) AND IF(size(score_gaps) > 1, measured < score_gaps[0], NULL)",
    ),
    "joint_movement": ClaimRule(
        "n_named = 2 AND <together>",
        measured="try_divide(array_size(array_remove(same_moves, false)), array_size(same_moves))",
        holds=f"measured >= {MAJORITY_THRESHOLD}",
    ),
    "ahead": ClaimRule(
        "n_named = 2 AND <contrast> AND <up> AND NOT <down>",
        "advantage",
        _MATCHES_DIRECTION,
    ),
    "behind": ClaimRule(
        "n_named = 2 AND <contrast> AND <down> AND NOT <up>",
        "-advantage",
        _MATCHES_DIRECTION,
    ),
    **_build_metric_rules("rank"),
    **_build_metric_rules("score"),
    **_build_metric_rules("factor"),
}


def _values_by_year_sql(value_sql: str) -> str:
    """Build SQL that evaluates `value_sql` for each `row` of the country's history in year order, dropping nulls."""
    return f"array_compact(transform(map_values(history), row -> {value_sql}))"


def _subject_by_year(history_col: str) -> str:
    """Build SQL for a map from year to the claim subject's non-null value. Ranks are negated so higher is better."""
    value_sql = "CASE subject WHEN 'rank' THEN -row.rank WHEN 'score' THEN row.score ELSE row.factors[factor] END"
    return f"map_filter(transform_values({history_col}, (y, row) -> {value_sql}), (y, value) -> value IS NOT NULL)"


# Columns derived from the histories of the one or two countries mentioned. Each may reference earlier entries.
_EVIDENCE = {
    "own": _subject_by_year("history"),
    "other": _subject_by_year("other_history"),
    "first_year": "coalesce(since, array_min(map_keys(own)))",
    "last_year": "coalesce(until, array_max(filter(map_keys(own), y -> y > first_year)))",
    "change": "own[last_year] - own[first_year]",
    "factor_changes": "zip_with(history[last_year].factors, history[first_year].factors, (b, a) -> round(b - a, 3))",
    "shared_year": "coalesce(year, array_max(array_intersect(map_keys(own), map_keys(other))))",
    "advantage": "own[shared_year] - other[shared_year]",
    "scores_since": _values_by_year_sql("IF(row.year >= first_year, row.score, NULL)"),
    "score_gaps": _values_by_year_sql(
        "round(abs(row.score - other_history[row.year].score), 3)"
    ),
    "same_moves": _values_by_year_sql(
        "sign(row.score - history[row.year - 1].score)"
        " = sign(other_history[row.year].score - other_history[row.year - 1].score)"
    ),
}


def _expand_cue_placeholders(sql: str) -> Column:
    return expr(re.sub(r"<([a-z]+)>", r"array_contains(cues, '\1')", sql))


def _case_by_claim(get_sql: Callable[[ClaimRule], str]) -> str:
    return f"CASE claim {' '.join(f'WHEN {name!r} THEN {get_sql(rule)}' for name, rule in CLAIMS.items())} END"


def _parse_insights(insights: DataFrame, panel: DataFrame) -> DataFrame:
    """Add each insight's claim components, its `claim` type, and its countries if all of them are known."""
    negatable_case, *other_cases = (
        f"WHEN {rule.makes} THEN '{name}'" for name, rule in CLAIMS.items()
    )
    claim_type_sql = f"CASE {negatable_case} WHEN <negation> OR <bound> THEN NULL {' '.join(other_cases)} END"
    known_countries = when(
        col("claim").isNotNull() & (col("n_unknown") == 0), col("names")
    )
    return (
        materialize(
            parse_claims(with_mentions(insights, _KEY, "insight", panel)).drop("masked")
        )
        .withColumn("subject", _expand_cue_placeholders(_SUBJECT))
        .withColumn("claim", evaluate_once(_expand_cue_placeholders(claim_type_sql)))
        .withColumns(
            {
                "country": get(known_countries, 0),
                "other_country": get(known_countries, 1),
            }
        )
    )


def _regional_best_factors(panel: DataFrame) -> DataFrame:
    """Return the maximum of each factor per known region and year."""
    regions = panel.filter(col("region") != UNKNOWN_REGION).groupBy("region", "year")
    return regions.agg(array(*map(F.max, FACTORS)).alias("regional_best"))


def _with_histories(claims: DataFrame, panel: DataFrame) -> DataFrame:
    """Add a map from year to panel row for each country in a claim, including the regional maximum of each factor."""
    regional_best = materialize(_regional_best_factors(panel))
    row_sql = f"struct(year, {RANK} AS rank, {SCORE} AS score, array({', '.join(FACTORS)}) AS factors, regional_best)"

    def build_lookup(key: str) -> tuple[DataFrame, DataFrame]:
        prefiltered = bloom_prefilter(
            panel.withColumnRenamed("country", key), claims, key
        )
        countries = lookup_join(
            prefiltered, regional_best, ["region", "year"], [key], "left"
        ).groupBy(key)
        return countries.agg(
            expr(f"sort_array(collect_list({row_sql})) AS {key}_rows")
        ), find_hot_keys(claims, key)

    # Fewer claims have a second country, so joining it first carries fewer histories through the next join.
    history_cols = {"other_country": "other_history", "country": "history"}
    joined = claims
    for key, (lookup, hot_keys) in zip(
        history_cols, run_in_parallel(panel.sparkSession, build_lookup, history_cols)
    ):
        joined = skew_join(joined, lookup, key, hot_keys, "left")
    map_exprs = (
        f"map_from_arrays({key}_rows.year, {key}_rows) AS {column}"
        for key, column in history_cols.items()
    )
    return joined.selectExpr(*claims.columns, *map_exprs)


def _panel_statistics(panel: DataFrame) -> dict[str, Column]:
    """Return the panel-wide statistics used by claims that mention no country, as scalar subqueries."""
    # Pearson correlation of the score with each factor. `corr` would fail on a constant column.
    correlations = [
        f"sign(covar_pop({SCORE}, {name})) * sqrt(regr_r2({SCORE}, {name}))"
        for name in FACTORS
    ]
    means = materialize(
        panel.groupBy("year").agg(array(*map(exact_mean, MEASURES)).alias("means"))
    )
    top_rank_retention = (
        panel.filter(f"{RANK} <= {TOP_RANK}")
        .selectExpr(
            "year", f"max(year) OVER (PARTITION BY country) = {LAST_YEAR} AS stays"
        )
        .groupBy("year")
        .agg(expr("avg(INT(stays)) AS share"))
    )
    return {
        "links": panel.selectExpr(f"array({', '.join(correlations)})").scalar(),
        "means": means.selectExpr(
            "map_from_entries(collect_list(struct(year, means)))"
        ).scalar(),
        "range_of_means": means.selectExpr("max(means[0]) - min(means[0])").scalar(),
        "staying": top_rank_retention.selectExpr(
            "map_from_entries(collect_list(struct(year, share)))"
        ).scalar(),
    }


def check_insights(insights: DataFrame, regional_panel: DataFrame) -> DataFrame:
    """Add the `claim` type, countries, `claimed` and `measured` values, and a `verdict` to each insight.

    The verdict is `supported`, `contradicted`, `unknown_country`, `no_data` (the panel lacks the years or values)
    or `not_checked`. A claimed value must match to its last digit, or within a tenth if hedged (e.g. "about").
    Insights are keyed by `response_id` and `rank`.
    """
    panel = materialize(regional_panel)
    evidence = _with_histories(_parse_insights(insights, panel), panel)
    verdict = """
        CASE WHEN claim IS NULL THEN 'not_checked'
             WHEN n_unknown > 0 THEN 'unknown_country'
             WHEN holds THEN 'supported'
             WHEN NOT holds THEN 'contradicted'
             ELSE 'no_data'
        END AS verdict"""
    return (
        evidence.withColumns(_panel_statistics(panel))
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in _EVIDENCE.items()))
        .withColumn(
            "measured",
            evaluate_once(
                expr(f"round(DOUBLE({_case_by_claim(lambda rule: rule.measured)}), 3)")
            ),
        )
        .selectExpr("*", f"{_case_by_claim(lambda rule: rule.holds)} AS holds")
        .selectExpr(
            *insights.columns,
            "claim",
            "country",
            "other_country",
            "claimed",
            "measured",
            verdict,
        )
    )
