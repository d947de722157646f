import random
from collections import Counter
from os.path import commonprefix

import pytest

from ladderlake.llm.lines import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpora import (
    Rows,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    nulls_last_key,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "kept_text", "n_lines", "n_removed", "n_near")


def is_one_edit_apart(first: str, second: str) -> bool:
    if abs(len(first) - len(second)) > 1:
        return False
    prefix_len = len(commonprefix([first, second]))
    first = first[prefix_len:]
    second = second[prefix_len:]
    return first[1:] in (second, second[1:]) or first == second[1:]


def brute_force_dedup(rows: Rows, max_edits: int) -> Counter:
    seen_lines, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last_key(row[0])):
        lines, kept_lines, n_near = (text or "").split("\n"), [], 0
        for line in lines:
            if not split_words(line):
                kept_lines.append(line)
            elif line not in seen_lines:
                is_near_duplicate = max_edits and any(
                    is_one_edit_apart(line, seen_line) for seen_line in seen_lines
                )
                kept_lines = kept_lines + [line] * (not is_near_duplicate)
                n_near = n_near + is_near_duplicate
                seen_lines.add(line)
        n_lines = sum(bool(split_words(line)) for line in lines)
        results[doc_id, text] = (
            doc_id,
            "\n".join(kept_lines),
            n_lines,
            len(lines) - len(kept_lines),
            n_near,
        )
    return Counter(results[row] for row in rows)


def make_edited_lines(seed: int, n_lines: int) -> list[str]:
    """Generate lines of varying length, mostly copies of earlier lines with up to two edits."""
    rng, lines = random.Random(seed), []
    for _ in range(n_lines):
        random_line = "".join(
            rng.choices("ab é😀", k=rng.choice([1, 2, 3, 5, 8, 31, 64, 300]))
        )
        line = rng.choice(lines) if lines and rng.random() < 0.7 else random_line
        for _ in range(rng.randrange(3)):
            pos = rng.choice(
                [0, len(line) // 2, len(line), rng.randrange(len(line) + 1)]
            )
            line = (
                line[:pos]
                + rng.choice(["", "a", "é", "x"])
                + line[pos + rng.randrange(2) :]
            )
        lines.append(line)
    return rng.sample(lines, len(lines))


@pytest.mark.parametrize("max_edits", [0, 1])
def test_line_dedup_matches_brute_force(spark, large_table_plans, max_edits):
    lines = make_edited_lines(7, 1200)
    rows = [
        (n, "\n".join([*lines[n::150], "a line that every document has"]))
        for n in range(150)
    ]
    result = remove_repeated_lines(make_documents_df(spark, rows), max_edits).collect()
    assert to_multiset(result, *RESULT_COLUMNS) == brute_force_dedup(rows, max_edits)


def test_handles_edge_cases_and_edits_in_very_long_lines(spark):
    long_line = random_text(905, 60_000)
    edited_lines = [
        long_line[:200_000] + long_line[200_001:],
        f"!{long_line}!",
        "z" * 20_001,
    ]
    rows = [*make_edge_case_rows(), *enumerate(edited_lines, 9100)]
    result = remove_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, rows), "n_lines", "line")
    ).collect()
    assert to_multiset(result, *RESULT_COLUMNS) == brute_force_dedup(rows, 1)
    assert preserves_conflicting_columns(result)


def test_drop_repeated_lines_rewrites_text_and_removes_emptied_documents(spark):
    rows = [
        (1, "alpha\nbeta"),
        (2, "alphas\n\ngamma\nalphass"),
        (3, "beta\n \nbet"),
        (4, None),
    ]
    result = drop_repeated_lines(make_documents_df(spark, rows))
    assert sorted(result.collect()) == [(1, "alpha\nbeta"), (2, "\ngamma"), (4, "")]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_rejects_max_edits_above_one(spark):
    with pytest.raises(ValueError, match="max_edits"):
        remove_repeated_lines(make_documents_df(spark, []), max_edits=2)
