import pytest
from pyspark.sql.functions import col

from ladderlake.llm.fingerprints import (
    Sketcher,
    sketch_to_hex,
    compare_texts,
    containment,
    containment_in_corpus,
    corpus_sketch,
    resemblance,
    with_sketches,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    preserves_conflicting_columns,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

BOOK = random_text(1, 30_000)
CHAPTER = " ".join(BOOK.split()[5000:7000])


def compare_pairs(spark, pairs, sketch_fn) -> list:
    texts_df = make_documents_df(spark, pairs, "a string, b string")
    sketches_df = texts_df.select(
        *(Sketcher().sketch(col(name)).alias(name) for name in "ab")
    )
    return [
        row[0] for row in sketches_df.select(sketch_fn(col("a"), col("b"))).collect()
    ]


def test_sketch_keeps_all_shingle_hashes_below_threshold(spark):
    docs_df = with_sketches(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows()), "sketch"
        )
    )
    result = with_sketches(docs_df, Sketcher(fraction=1), to="everything").collect()
    for row in result:
        words = split_words(row.text)
        assert len(row.everything) == len(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
        assert row.sketch == (
            [value for value in row.everything if value < 2**60] or row.everything[:1]
        )
    assert preserves_conflicting_columns(result)
    assert not uses_python_udf(docs_df)


def test_containment_of_texts_with_very_different_lengths(spark):
    pairs = [
        (CHAPTER, BOOK),
        (f"{CHAPTER} {random_text(2, 2000)}", BOOK),
        (random_text(2, 2000), BOOK),
        (BOOK, CHAPTER),
    ]
    assert compare_pairs(spark, pairs, containment) == [
        1,
        pytest.approx(0.5, abs=0.07),
        0,
        pytest.approx(1 / 15, abs=0.02),
    ]


def test_resemblance_of_equal_short_and_empty_texts(spark):
    pairs = [("a b", "a\n b"), ("a b", "b a"), ("ab c", "a bc"), (None, " "), ("", "a")]
    assert compare_pairs(spark, pairs, resemblance) == [1, 0, 0, 1, 0]
    assert [
        len(hex_sketch)
        for hex_sketch in compare_pairs(
            spark, pairs, lambda sketch, _: sketch_to_hex(sketch)
        )
    ] == [16, 16, 16, 0, 0]


def test_compare_texts_scores_each_version(spark):
    texts_df = make_documents_df(
        spark,
        [(CHAPTER, CHAPTER, BOOK), (None, "", "a")],
        "text string, same string, longer string",
    )
    chapter_row, empty_row = compare_texts(texts_df, ["same", "longer"]).collect()
    assert (
        chapter_row.fingerprint
        == chapter_row.same_fingerprint
        != chapter_row.longer_fingerprint
    )
    assert (
        chapter_row.near_same,
        chapter_row.contained_in_longer,
        chapter_row.near_longer,
    ) == (1, 1, pytest.approx(1 / 15, abs=0.02))
    assert (empty_row.fingerprint, empty_row.near_same, empty_row.near_longer) == (
        "",
        1,
        0,
    )


def test_merged_sketches_equal_full_text_sketch(spark):
    word_lists = [
        random_text(n_words, n_words).split() for n_words in (6, 7, 9, 12, 800)
    ]
    halves = [
        (" ".join(words[: len(words) // 2 + 2]), " ".join(words[len(words) // 2 - 2 :]))
        for words in word_lists
    ]
    expected = compare_pairs(
        spark, [(" ".join(words), "") for words in word_lists], lambda sketch, _: sketch
    )
    assert compare_pairs(spark, halves, Sketcher().merge) == expected


def test_containment_in_corpus(spark):
    corpus_sketch_df = corpus_sketch(
        make_documents_df(spark, [(1, BOOK), (2, random_text(3, 500)), (3, None)])
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, CHAPTER),
            (1, random_text(3, 500)),
            (2, random_text(4, 500)),
            (None, None),
        ],
    )
    result = containment_in_corpus(docs_df, corpus_sketch_df).collect()
    assert {row.doc_id: row.containment for row in result} == {1: 1, 2: 0, None: None}


def test_empty_input_returns_no_rows(spark):
    assert (
        with_sketches(make_documents_df(spark, [])).collect()
        == corpus_sketch(make_documents_df(spark, [])).collect()
        == []
    )
