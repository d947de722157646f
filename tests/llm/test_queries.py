"""Test the queries and pipeline on a synthetic corpus against brute-force results and the tokenizer libraries."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ladderlake.llm import queries
from ladderlake.llm.corpus import tokenizer_file
from ladderlake.runtime import materialize
from tests.llm import (
    test_lines,
    test_near_duplicates,
    test_quality,
    test_substrings,
    test_suffixes,
)
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_rows,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_tokens import build_tiktoken_encoding

ORIGINAL = random_text(1, 300)
ROWS = [
    *{
        doc_id: (doc_id, text) for doc_id, text in make_edge_case_rows() if doc_id
    }.values(),
    (1, ORIGINAL),
    (2, ORIGINAL),
    (3, f"Seen again: {ORIGINAL}"),
    (4, f"{random_text(4, 80)}\nAll rights reserved."),
    (5, f"All rights reserved!\n{random_text(5, 80)}"),
    (6, random_text(6, 80).upper()),
    *(
        (n, f"{random_text(n, 60)}. {'You grumpkin' if n % 3 == 0 else 'You there'}!")
        for n in range(10, 70)
    ),
]
QUERY_NAMES = [
    *[
        "substring_dedup",
        "quality_rules",
        "minhash_near_dedup",
        "line_dedup",
        "curriculum_mix",
    ],
    *["byte_bpe_round_trip", "toxicity_scores", "suffix_dedup", "token_counts"],
]


def digest(data: str | bytes | None) -> str:
    return sha256(
        data if isinstance(data, bytes) else (data or "").encode()
    ).hexdigest()


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the test corpus and return its directory. Held-out labels are flipped to detect leakage into training."""
    path, (ids, texts) = tmp_path_factory.mktemp("corpus"), zip(*ROWS)
    sources = [["web", "books", None][doc_id % 3] for doc_id in ids]
    columns = {
        "doc_id": ids,
        "text": texts,
        "source": sources,
        "n_chars": [len(text or "") for text in texts],
    }
    pq.write_table(pa.table(columns), path / "documents.parquet")
    labels = [
        int(("grumpkin" in (text or "")) != is_held_out(doc_id))
        for doc_id, text in ROWS
    ]
    pq.write_table(pa.table({"doc_id": ids, "toxic": labels}), path / "labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder) -> dict[str, list]:
    """Run the queries concurrently in separate sessions, since a single small query leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        collected = pool.map(
            lambda name: getattr(queries, name)(spark.newSession(), folder).collect(),
            QUERY_NAMES,
        )
    return dict(zip(QUERY_NAMES, collected))


def test_substring_dedup(results):
    expected = Counter(
        (*counts, digest(kept_text))
        for *counts, kept_text in test_substrings.by_brute_force(ROWS, 50)
    )
    assert (
        to_multiset(
            results["substring_dedup"], "doc_id", "n_words", "n_removed", "kept_sha256"
        )
        == expected
    )


def test_suffix_dedup(results):
    expected = Counter(
        (*counts, digest(kept_bytes))
        for *counts, kept_bytes in test_suffixes.by_brute_force(ROWS, 200)
    )
    assert (
        to_multiset(
            results["suffix_dedup"],
            "doc_id",
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_minhash_and_line_dedup(results):
    groups = to_multiset(results["minhash_near_dedup"], *test_near_duplicates.FIGURES)
    assert groups == test_near_duplicates.by_brute_force(ROWS, 2)
    assert to_multiset(
        results["line_dedup"], *test_lines.RESULT_COLUMNS
    ) == test_lines.brute_force_dedup(ROWS, 1)


def test_quality_rules(results):
    rows_by_id = {row.doc_id: row for row in results["quality_rules"]}
    for doc_id, text in ROWS:
        n_words, *_, n_repeated = metrics = test_quality.measured(text)
        base_failed = n_words < 50 or 2 * n_repeated > n_words
        assert rows_by_id[doc_id][1:8] == (
            *metrics,
            base_failed,
            not base_failed and doc_id != 6,
        )


def test_mix_targets_sum_to_150_percent_of_corpus_size(results):
    mix = results["curriculum_mix"]
    assert to_multiset(mix, "doc_id", "size") == Counter(
        (doc_id, len(split_words(text))) for doc_id, text in ROWS
    )
    assert sum({row.source: row.target for row in mix}.values()) == pytest.approx(
        1.5 * sum(row.size for row in mix)
    )


def test_bpe_round_trip_and_token_counts(results):
    encoding = build_tiktoken_encoding()
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_VOCABULARY))
    encoded_by_id, counts_by_id = (
        {row[0]: row[1:] for row in results[name]}
        for name in ("byte_bpe_round_trip", "token_counts")
    )
    for doc_id, text in ROWS:
        token_ids = encoding.encode_ordinary(text or "")
        n_tokens = len(tokenizer.encode(text or ""))
        assert encoded_by_id[doc_id] == (
            len(token_ids),
            digest(" ".join(map(str, token_ids))),
            digest(text),
        )
        assert counts_by_id[doc_id] == (
            len((text or "").encode()),
            n_tokens,
            n_tokens > 2048,
        )


def test_toxicity_training_excludes_held_out_labels(results):
    expected = Counter(
        (doc_id, is_held_out(doc_id), int("grumpkin" in (text or "")))
        for doc_id, text in ROWS
    )
    assert (
        to_multiset(results["toxicity_scores"], "doc_id", "held_out", "predicted")
        == expected
    )


def test_pipeline_stages_transform_rows_and_preserve_schema(spark, folder):
    stored_df = spark.read.parquet(f"{folder}/documents.parquet")
    null_id_df = spark.createDataFrame(
        [(None, random_text(99, 60), None, None)], stored_df.schema
    )
    docs_df = input_df = with_conflicting_columns(
        stored_df.union(stored_df.filter("doc_id = 4")).union(null_id_df),
        "place",
        "token_ids",
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        stage_outputs.append(docs_df.collect())
        assert docs_df.dtypes == input_df.dtypes and preserves_conflicting_columns(
            stage_outputs[-1]
        )
    small_ids = [
        sorted(row.doc_id or 0 for row in rows if (row.doc_id or 0) < 10)
        for rows in stage_outputs
    ]
    assert small_ids[:3] == [[0, 1, 2, 3, 4, 4, 5], [0, 1, 3, 4, 4, 5], [0, 1, 4, 5]]
    assert [(row.text, row.n_chars) for row in stage_outputs[2] if row.doc_id == 5] == [
        (random_text(5, 80), len(random_text(5, 80)))
    ]
    assert (
        set(stage_outputs[3]) <= set(stage_outputs[2])
        and max(Counter(stage_outputs[3]).values()) == 2
    )
    encoded = corpus_pipeline.encode_documents(spark, docs_df, folder).collect()
    assert to_multiset(encoded, "doc_id", "decoded_sha256") == Counter(
        (row.doc_id, digest(row.text)) for row in stage_outputs[3]
    )
    assert len({row.place for row in encoded}) == len(encoded)


def test_encode_documents_accepts_in_memory_dataframe(spark):
    docs_df = spark.createDataFrame(
        [(None, None), (1, "a"), (1, "a")], "doc_id long, text string"
    )
    encoded = corpus_pipeline.encode_documents(spark, docs_df, "").collect()
    assert [(row.token_ids, row.place) for row in encoded] == [
        ([], None),
        ([64], None),
        ([64], None),
    ]


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    pq.write_table(
        pq.read_table(f"{folder}/documents.parquet")[:0], tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
