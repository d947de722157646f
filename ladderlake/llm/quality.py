"""Rule-based quality filtering: text metrics are computed once, and each failed rule sets one bit in a bitmask.

Policies and ablations are evaluated on the bitmask. If the metrics are persisted, applying a new policy or measuring a
rule's impact needs no second scan of the texts. Most thresholds follow Rae et al., 2021, relaxed for short and
non-English text.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_count,
    btrim,
    col,
    concat_ws,
    expr,
    flatten,
    inline,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ladderlake.functions.columns import evaluate_once
from ladderlake.llm.corpus import (
    WORD,
    let,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
    words,
)

# Maps each rule to its failure condition. A rule's position determines its bit, so only append new rules.
RULES = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 25 * m.n_words,
    "shouting": lambda m: 100 * m.n_capitals > 60 * m.n_letters,
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    "few_letters": lambda m: 100 * m.n_letters < 50 * m.word_chars,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "bullet_lines": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "cut_off_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    bits = {name: 1 << index for index, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Reject a document that fails any `fatal` rule, or more than `tolerated` of the `minor` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        n_minor_failures = bit_count(
            failed_bits.bitwiseAND(rules_to_bitmask(self.minor))
        )
        return (failed_bits.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            n_minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "shouting",
        "odd_word_length",
        "few_letters",
    ),
    minor=("repeated_lines", "bullet_lines", "cut_off_lines"),
    tolerated=1,
)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes equal trigrams adjacent."""
    n_trigrams = size(tokens) - 2
    shifted = [
        F.slice(tokens, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    trigrams = arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("at"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            return reduce(
                lambda x, y: x & y,
                (
                    sorted_trigrams[i][name] == sorted_trigrams[i - 1][name]
                    for name in "cba"
                ),
            )

        duplicate_indices = F.filter(sequence(lit(1), n_trigrams - 1), equals_previous)
        positions = transform(
            duplicate_indices,
            lambda i: array(
                *(sorted_trigrams[j]["at"] + k for j in (i - 1, i) for k in range(3))
            ),
        )
        return size(array_distinct(flatten(positions)))

    return when(
        n_trigrams >= 2, let(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _text_metrics(text: Column, tokens: Column, lines: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def count_lines(predicate) -> Column:
        return size(F.filter(lines, lambda line: predicate(btrim(line, lit(" \t\r")))))

    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": size(lines),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_bullet_lines": count_lines(
            lambda line: left(line, lit(1)).isin("-", "*", "•")
        ),
        "n_ellipsis_lines": count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _quality_record(text: Column) -> Column:
    def with_failed_bits(metrics: Column) -> Column:
        failed_bits = sum(
            when(fails(metrics), rules_to_bitmask([name])).otherwise(0)
            for name, fails in RULES.items()
        )
        return metrics.withField("failed_bits", failed_bits.cast("long"))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        let(
            words(text),
            lambda tokens: let(
                lines,
                lambda nonblank_lines: _text_metrics(text, tokens, nonblank_lines),
            ),
        ),
        with_failed_bits,
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the text metrics and the `failed_bits` bitmask of `RULES` for each input row.

    Rows are evaluated independently, so null ids and duplicate rows get no special handling. Other columns are
    ignored. A null or empty text has 0 for every metric and fails only `too_short`. A value exactly at a threshold
    passes. Only lines that contain a word are counted.
    """
    return with_struct_fields(
        docs.select("doc_id", "text"), _quality_record(text_or_empty())
    ).drop("text")


def apply_policy(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that produced it."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(col("failed_bits")),
            "policy_version": lit(policy.version),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Return the rows that pass `policy`, unmodified. Duplicate rows get the same result. Requires no shuffle."""
    metrics_col = unused_column_name(docs)
    with_metrics = docs.select(
        "*", evaluate_once(_quality_record(text_or_empty())).alias(metrics_col)
    )
    return with_metrics.filter(policy.keeps(col(metrics_col)["failed_bits"])).drop(
        metrics_col
    )


def rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = (BASE_POLICY, PROSE_POLICY)
) -> DataFrame:
    """Measure the impact of each rule under each policy. Returns no rows if `metrics` is empty.

    `n_failed` documents fail the rule; `n_regained` of them, totalling `words_regained` words, would pass without it.
    `implied_bits` marks the rules that every failing document fails: any other bit set makes this rule redundant.
    """
    bitmask_counts = metrics.groupBy("failed_bits").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("n_words")
    )
    failed_bits = col("failed_bits")
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (failed_bits.bitwiseAND(rules_to_bitmask([rule])) != 0).alias("fails"),
            (
                policy.keeps(failed_bits.bitwiseAND(~rules_to_bitmask([rule])))
                & ~policy.keeps(failed_bits)
            ).alias("regained"),
        )
        for policy in policies
        for rule in RULES
    ]
    return (
        bitmask_counts.select("*", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(IF(fails, n, 0)) AS n_failed"),
            expr("sum(IF(regained, n, 0)) AS n_regained"),
            expr("sum(IF(regained, n_words, 0)) AS words_regained"),
            expr("bit_and(IF(fails, failed_bits, NULL)) AS implied_bits"),
        )
    )
