import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from ladderlake.llm.components import LINK_SCHEMA, connected_components
from ladderlake.llm.kernels.minhash import shingle_sets, signatures
from ladderlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from ladderlake.llm.steps import workspace
from tests.llm.corpora import (
    Rows,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    split_words,
)

FIGURES = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text: str | None, width: int) -> set:
    words = split_words((text or "").encode().lower().decode())
    return (
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def by_brute_force(rows: Rows, width: int) -> Counter:
    doc_shingles = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in doc_shingles}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        [row for row in doc_shingles if row[0] is not None and row[1]], 2
    ):
        intersection_size = len(left_shingles & right_shingles)
        if 100 * intersection_size >= 80 * (
            len(left_shingles) + len(right_shingles) - intersection_size
        ):
            merged_group = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged_group, merged_group)
    return Counter(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in doc_shingles
    )


def make_near_duplicates(seed: int, n_documents: int) -> list[tuple[int, str]]:
    """Generate clusters by replacing words in earlier texts, so many pairs are close to the similarity threshold."""
    rng = random.Random(seed)
    texts = [random_text(cluster_id, 80).split() for cluster_id in range(3)]
    while len(texts) < n_documents:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        texts.append(words)
    return list(zip(rng.sample(range(-99, 999), n_documents), map(" ".join, texts)))


@pytest.mark.parametrize(
    "block_bytes",
    [2**21, 2**12],
    ids=["whole stars", "stars in few and in many blocks"],
)
def test_clusters_near_threshold_match_brute_force(spark, block_bytes):
    rows = make_near_duplicates(1, 250)
    result = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(2, block_bytes=block_bytes)
    ).collect()
    assert to_multiset(result, *FIGURES) == by_brute_force(rows, 2)


def test_finds_pairs_among_dissimilar_documents_with_shared_passage(spark):
    rows = [
        (n, f"{random_text(0, 80)} {random_text(n % 150 + 1, 25)} {n}")
        for n in range(200)
    ]
    config = SimilarityConfig(2, n_bands=4, band_rows=1, block_bytes=2**13)
    result = near_duplicate_groups(make_documents_df(spark, rows), config).collect()
    assert to_multiset(result, "doc_id", "component_id") == Counter(
        (n, n % 150) for n in range(200)
    )


def test_handles_edge_cases_short_texts_and_exact_threshold(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                "a b c d e",
                "A B C D E f",
                "Word",
                " word ",
                "É",
                "é",
                "p q r s",
                "p q r s t",
            ]
        ),
    ]
    result = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows)), SimilarityConfig(2)
    ).collect()
    assert to_multiset(result, *FIGURES) == by_brute_force(rows, 2)
    assert sorted(row.doc_id for row in result if not row.kept) == [1, 3]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, f"{random_text(1, 100)} {n % 7}") for n in range(300)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result = drop_near_duplicates(docs_df)
    assert result.columns == docs_df.columns
    assert to_multiset(result.collect(), "doc_id", "text") == Counter(
        {*make_edge_case_rows(), rows[-300]}
    )
    assert preserves_conflicting_columns(result.collect())


@pytest.mark.parametrize("n_words", [6, 600])
def test_minhash_signatures_estimate_jaccard_similarity(n_words):
    offsets = (0, n_words // 3)
    texts = [
        " ".join(f"{pair}_{offset + n}" for n in range(n_words))
        for pair in range(50)
        for offset in offsets
    ]
    minhashes = signatures(shingle_sets(pa.array(texts), 1), 240)
    assert minhashes.all()
    assert np.mean(minhashes[::2] == minhashes[1::2]) == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize("task_links", [100, 10_000])
def test_connected_components_on_long_path_and_large_star_graphs(
    spark, large_table_plans, task_links
):
    path = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [
        (5000, leaf) for leaf in range(1000, 3000)
    ]
    with workspace(spark) as store:
        component_ids = dict(
            connected_components(
                store, make_documents_df(spark, edges, LINK_SCHEMA), task_links
            ).collect()
        )
    assert component_ids == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
