from collections import Counter

import pytest

from ladderlake.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    Rows,
    make_documents_df,
    make_edge_case_rows,
    nulls_last_key,
    preserves_conflicting_columns,
    make_overlapping_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)


def by_brute_force(rows: Rows, window: int) -> Counter:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]

    first_seen, result = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: nulls_last_key(row[0])):
        for ngram in get_ngrams(split_words(text)):
            first_seen.setdefault(ngram, nulls_last_key(doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(words))
            if first_seen[ngram] < nulls_last_key(doc_id)
        ]
        removed_positions = {pos + offset for pos in starts for offset in range(window)}
        result[
            doc_id,
            len(words),
            len(removed_positions),
            " ".join(
                word for pos, word in enumerate(words) if pos not in removed_positions
            ),
        ] += 1
    return result


def summarize_result(result) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.kept_text)))
        for row in result
    )


@pytest.mark.parametrize(("window", "anchor"), [(8, 2), (3, 3)])
def test_overlapping_duplicates_match_brute_force(spark, window, anchor):
    rows = make_overlapping_documents(window, 300, "abcdefgh"[: 11 - window], " ")
    result = remove_repeated_passages(
        make_documents_df(spark, rows), window, anchor
    ).collect()
    assert summarize_result(result) == by_brute_force(rows, window)


def test_handles_edge_cases_and_conflicting_columns(spark):
    result = remove_repeated_passages(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows()), "n_words"
        )
    ).collect()
    assert summarize_result(result) == by_brute_force(make_edge_case_rows(), 50)
    assert preserves_conflicting_columns(result)


def test_handles_passage_frequency_above_task_row_limit(spark, large_table_plans):
    rows = [
        (
            n,
            f"{random_text(n, 6, 4)} {random_text(0, 9 + n % 2)} {random_text(-n, 6, 4)}",
        )
        for n in range(1, 300)
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, rows), min_words=12, task_rows=100
    ).collect()
    assert summarize_result(result) == by_brute_force(rows, 12)


def test_finds_maximal_repeats_beyond_first_document_containing_anchor(spark):
    rows = [(1, "a b c x"), (2, "a b c d e"), (3, "q\n\nr a b c d\te\nz"), (4, "a b c")]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(
            make_documents_df(spark, rows), min_words=4
        ).collect()
    }
    assert [result[n].n_removed for n in (1, 2, 3, 4)] == [0, 0, 5, 0]
    assert (result[3].kept_text, result[3].repeats) == ("q\n\nr z", [(2, 7)])


def test_handles_empty_input(spark):
    result = remove_repeated_passages(make_documents_df(spark, []))
    assert result.columns == [
        "doc_id",
        "text",
        "kept_text",
        "repeats",
        "n_words",
        "n_removed",
    ]
    assert result.collect() == []
