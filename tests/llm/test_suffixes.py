from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladderlake.llm.kernels.hashing import ngram_hashes, winnow
from ladderlake.llm.kernels.radix import find_tied_suffixes
from ladderlake.llm.suffixes import remove_repeated_bytes
from tests.llm.corpora import (
    Rows,
    make_documents_df,
    make_edge_case_rows,
    preserves_conflicting_columns,
    make_overlapping_documents,
    random_text,
    with_conflicting_columns,
)


def by_brute_force(rows: Rows, depth: int) -> Counter:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ngram_counts = Counter(
        data[pos : pos + depth]
        for _, data in encoded_docs
        for pos in range(len(data) - depth + 1)
    )
    result = Counter()
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - depth + 1):
            if ngram_counts[data[pos : pos + depth]] > 1:
                duplicate_mask[pos : pos + depth] = True
        n_spans = np.count_nonzero(np.diff(duplicate_mask.astype(int), prepend=0) == 1)
        result[
            doc_id,
            len(data),
            duplicate_mask.sum(),
            n_spans,
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        ] += 1
    return result


def summarize_result(result) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.repeats),
            bytes(row.kept_bytes),
        )
        for row in result
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=120),
    st.integers(1, 20),
)
def test_radix_sort_returns_tied_suffixes_in_order(values, depth):
    starts = np.arange(len(values) - depth + 1)
    windows = [values[pos : pos + depth] for pos in starts]
    expected = sorted(
        (pos for pos in starts if windows.count(windows[pos]) > 1),
        key=windows.__getitem__,
    )
    assert (
        find_tied_suffixes(
            np.array(values, np.uint8), starts, np.zeros(len(starts)), depth
        ).tolist()
        == expected
    )


def test_winnowing_selects_leftmost_minimum_hash_per_window():
    lengths = np.array([0, 5, 40_000, 11, 12, 0, 30_000])
    tokens = np.random.default_rng(1).integers(0, 3, lengths.sum())
    runs = zip(*winnow(tokens, lengths, 12, 4))
    hashes_by_doc = [
        ngram_hashes(doc_tokens, 4)
        for doc_tokens in np.split(tokens, np.cumsum(lengths)[:-1])
    ]
    expected = [
        (doc_index, pos, pos + hashes[pos : pos + 9].argmin())
        for doc_index, hashes in enumerate(hashes_by_doc)
        for pos in range(len(hashes) - 8)
    ]
    assert [
        (doc_index, pos, anchor)
        for doc_index, start, stop, anchor, _ in runs
        for pos in range(start, stop)
    ] == expected


@pytest.mark.parametrize("depth", [1, 17])
def test_overlapping_duplicates_match_brute_force(spark, depth):
    rows = [*make_overlapping_documents(depth, 300, "abé", ""), (1, "x")]
    assert summarize_result(
        remove_repeated_bytes(make_documents_df(spark, rows), depth).collect()
    ) == by_brute_force(rows, depth)


def test_handles_edge_cases_and_conflicting_columns(spark):
    result = remove_repeated_bytes(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows()), "repeats", "unique"
        )
    ).collect()
    assert summarize_result(result) == by_brute_force(make_edge_case_rows(), 200)
    assert preserves_conflicting_columns(result)


def test_splits_skewed_buckets_without_losing_matches(spark, large_table_plans):
    rows = [
        (
            n,
            f"{random_text(n, 8, 9)} {random_text(0, 6 + n % 3)} {random_text(-n, 8, 9)}",
        )
        for n in range(1, 300)
    ]
    result = remove_repeated_bytes(
        make_documents_df(spark, rows), min_bytes=45, task_rows=3
    ).collect()
    assert summarize_result(result) == by_brute_force(rows, 45)


def test_matches_can_overlap_but_never_cross_document_boundaries(spark):
    rows = [(1, "xaaaaay"), (2, "pq"), (3, "rs"), (4, "pqrs")]
    result = remove_repeated_bytes(
        make_documents_df(spark, rows), min_bytes=4
    ).collect()
    assert sorted((row.doc_id, row.repeats) for row in result) == [
        (1, [(1, 6)]),
        (2, []),
        (3, []),
        (4, []),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []
