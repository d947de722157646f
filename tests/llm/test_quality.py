from collections import Counter

from ladderlake.llm.quality import (
    BASE_POLICY,
    RULES,
    apply_policy,
    filter_by_policy,
    rules_to_bitmask,
    compute_quality_metrics,
    rule_ablations,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    preserves_conflicting_columns,
    make_overlapping_documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

# Synthetic texts, keyed by the quality rules they are designed to fail.
TEXTS_BY_FAILED_RULES = {
    (): random_text(1, 50),
    ("too_short",): random_text(2, 49),
    (
        "repeated_phrases",
    ): f"{random_text(3, 26)} {random_text(4, 48)} {random_text(3, 26)}",
    ("many_symbols",): random_text(5, 60).replace(" ", "# "),
    ("shouting",): random_text(6, 60).upper(),
    ("odd_word_length",): random_text(7, 60).replace("w", "w" * 20),
    ("few_letters",): random_text(8, 60).replace("w", "1234567"),
    ("repeated_lines",): "\n".join(
        f"{random_text(n, 20)}\nsame" for n in range(10, 16)
    ),
    ("bullet_lines", "cut_off_lines"): "\n".join(
        f" • {random_text(n, 20)}… " for n in range(20, 24)
    ),
}


def measured(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = [tuple(words[pos : pos + 3]) for pos in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        *make_overlapping_documents(1, 80, ["a", "b#", "é<>", "\n", "\n"], " "),
        *enumerate(["a", "a a a", "a a a a"]),
    ]
    metrics_df = compute_quality_metrics(
        with_conflicting_columns(make_documents_df(spark, rows), "n_words")
    )
    actual = to_multiset(
        metrics_df.collect(),
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == Counter((doc_id, *measured(text)) for doc_id, text in rows)
    assert not uses_python_udf(metrics_df)


def test_each_rule_sets_its_bit_and_policies_use_only_the_bitmask(spark):
    metrics_df = (
        compute_quality_metrics(
            make_documents_df(spark, enumerate(TEXTS_BY_FAILED_RULES.values()))
        )
        .orderBy("doc_id")
        .select("failed_bits")
    )
    assert [row.failed_bits for row in metrics_df.collect()] == [
        rules_to_bitmask(rules) for rules in TEXTS_BY_FAILED_RULES
    ]
    assert {rule for rules in TEXTS_BY_FAILED_RULES for rule in rules} == set(RULES)
    assert [
        n for n, row in enumerate(apply_policy(metrics_df).collect()) if row.kept
    ] == [0, 7]
    assert [
        n
        for n, row in enumerate(apply_policy(metrics_df, BASE_POLICY).collect())
        if not row.kept
    ] == [1, 2]


def test_text_at_threshold_passes_and_empty_text_fails_only_too_short(spark):
    rows = [
        (1, f"{random_text(3, 25)} {random_text(4, 50)} {random_text(3, 25)}"),
        (2, None),
        (3, ""),
    ]
    assert [
        row.failed_bits
        for row in compute_quality_metrics(make_documents_df(spark, rows)).collect()
    ] == [0, 1, 1]


def test_ablations_count_documents_and_words_recovered_per_rule(spark):
    texts = [*TEXTS_BY_FAILED_RULES.values(), random_text(30, 10).upper()]
    rows = rule_ablations(
        compute_quality_metrics(make_documents_df(spark, enumerate(texts)))
    ).collect()
    ablations = {(row.policy_version, row.rule): row[2:] for row in rows}
    assert ablations[1, "too_short"] == (2, 2, 59, rules_to_bitmask(["too_short"]))
    assert ablations[2, "too_short"] == (2, 1, 49, rules_to_bitmask(["too_short"]))
    assert ablations[2, "repeated_lines"][:2] == (1, 0)
    assert ablations[2, "bullet_lines"] == (
        1,
        1,
        84,
        rules_to_bitmask(["bullet_lines", "cut_off_lines"]),
    )


def test_filter_by_policy_returns_passing_rows_unchanged(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "failed_bits"
    )
    filtered_df = filter_by_policy(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [9004, 9004, 9005, 9005, None, 9006]
    )
    assert preserves_conflicting_columns(filtered_df.collect())


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        filter_by_policy(docs_df).collect()
        == rule_ablations(compute_quality_metrics(docs_df)).collect()
        == []
    )
