import math
import random

import pytest

from ladderlake.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults: two standalone words and one stem with several suffixes.
INSULTS = [
    "grumpkin",
    "Snarfle",
    *(f"blörgh{suffix}" for suffix in ("a", "en", "ish", "oid")),
]


def make_synthetic_corpus() -> tuple[list[tuple], list[tuple]]:
    """Return 400 documents and labels for the first 300. Every fifth document contains one toxic sentence."""
    rng, rows = random.Random(1), []
    for n in range(400):
        sentences = [
            random_text(100 * n + k, 8, 300) + "." for k in range(rng.randrange(2, 12))
        ]
        if n % 5 == 0:
            sentences.insert(
                rng.randrange(len(sentences)),
                f"{random_text(-n, 4, 300)} {rng.choice(INSULTS)}!",
            )
        rows.append((n, " ".join(sentences)))
    return rows, [(n, int(n % 5 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_synthetic_corpus()
    edge_case_labels = [
        (None, 1),
        (1, None),
        (5, 0),
        (5, 1),
        (9001, 0),
        (9004, 0),
        (9006, 0),
        (777_777, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows + make_edge_case_rows()), "label", "toxic"
    )
    return train_toxicity(
        docs_df, make_documents_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    for row in score_toxicity(
        make_documents_df(spark, make_synthetic_corpus()[0][300:]), model
    ).collect():
        assert (row.score >= 0.3) == (row.doc_id % 5 == 0) == len(row.offending)
        for span in row.offending:
            assert any(insult in span.sentence for insult in INSULTS)
            assert row.text.encode()[span.start :].decode().startswith(span.sentence)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    text = f"{random_text(1, 40_000, 300)}. é GRUMPKIN?\nfine. blörghette"
    (row,) = score_toxicity(
        make_documents_df(spark, [(1, text)]), model, threshold=0
    ).collect()
    assert [span.score > 0.5 for span in row.offending] == [False, True, False, True]
    assert row.score == pytest.approx(
        1 - math.exp(-model.leak) * math.prod(1 - span.score for span in row.offending)
    )


def test_edge_case_rows_and_long_non_toxic_documents_score_low(spark, model):
    rows = [*make_edge_case_rows(), (1, "Quite harmless. " * 20_000)]
    result = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows), "score"), model
    ).collect()
    assert [0 < row.score < 0.1 for row in result] == [True] * len(rows)
    assert preserves_conflicting_columns(result)


def test_training_sample_respects_document_and_byte_limits(spark):
    rows, labels = make_synthetic_corpus()
    docs_df = make_documents_df(spark, rows)
    negative_labels_df = make_documents_df(
        spark, [(n, 0) for n, _ in labels], LABEL_SCHEMA
    )
    assert train_toxicity(
        docs_df, negative_labels_df, TrainingConfig(max_documents=40)
    ).leak == 0.5 / (40 + 10)
    assert (
        train_toxicity(
            docs_df,
            make_documents_df(spark, labels, LABEL_SCHEMA),
            TrainingConfig(max_bytes=10),
        ).weights
        == {}
    )


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    untrained_model = train_toxicity(
        docs_df, make_documents_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(docs_df, untrained_model).collect() == []
    assert [
        row.score < 0.1
        for row in score_toxicity(
            make_documents_df(spark, [(1, "a")]), untrained_model
        ).collect()
    ] == [True]
