"""Queries that run each operator on all `documents` in a data directory and return per-document metrics and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from ladderlake.llm import byte_bpe, mixing, quality
from ladderlake.llm.corpus import read_documents, tokenizer_file, text_or_empty
from ladderlake.llm.lines import remove_repeated_lines
from ladderlake.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from ladderlake.llm.substrings import remove_repeated_passages
from ladderlake.llm.suffixes import remove_repeated_bytes
from ladderlake.llm.token_counts import count_tokens, load_counter
from ladderlake.llm.toxicity import score_toxicity, train_toxicity
from ladderlake.runtime import materialize

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
# Weight schedules with means 3, 1 and 2: one decays, one ramps up, and one peaks halfway.
CURRICULUM = [[4.5, 1.5], [0.5, 1.5], [1.0, 3.0, 1.0]]


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def standard_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix of 1.5x the corpus, with at most two epochs per source and `CURRICULUM` assigned round-robin."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(
        sizes, mixing.cyclic_schedules(sizes, CURRICULUM), volume=1.5, max_epochs=2
    )


def with_encoding_digests(docs: DataFrame, *carried: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, digests of the token ids and decoded text, `token_ids` and the `carried` columns."""
    codec = byte_bpe.load_codec(tokenizer_file(BYTE_VOCABULARY))
    return byte_bpe.encode(docs, codec, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
        "token_ids",
        *carried,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document. The digest normalizes whitespace."""
    result = remove_repeated_passages(_read_texts(spark, data_dir), min_words=50)
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return result.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "repeats",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics with the results of the base and prose policies."""
    metrics = quality.apply_policy(
        materialize(quality.compute_quality_metrics(_read_texts(spark, data_dir))),
        quality.PROSE_POLICY,
    )
    result = metrics.withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(col("failed_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return result.select(
        *leading_cols, *(name for name in result.columns if name not in leading_cols)
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that fail each rule, and how many more would pass each policy without it."""
    return quality.rule_ablations(
        quality.compute_quality_metrics(_read_texts(spark, data_dir))
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 80 percent."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line."""
    result = remove_repeated_lines(_read_texts(spark, data_dir), max_edits=1)
    return result.select("doc_id", "n_lines", "n_removed", "n_near", "kept_text")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words `standard_mix` samples from each document, and at which points in training."""
    return standard_mix(read_documents(spark, data_dir)).usage()


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's byte-level BPE token count, with digests of the token ids and decoded text."""
    return with_encoding_digests(read_documents(spark, data_dir)).drop("token_ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a toxicity model trained without the labels of the 25 percent `held_out` split."""
    docs = _read_texts(spark, data_dir)
    model = train_toxicity(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~_is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model, TOXICITY_THRESHOLD)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "offending"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every sequence of 200 or more bytes that occurs more than once in the corpus."""
    result = remove_repeated_bytes(_read_texts(spark, data_dir), min_bytes=200)
    n_spans = size("repeats").cast("long").alias("n_spans")
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return result.select("doc_id", "n_bytes", "n_removed", n_spans, digest, "repeats")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's size in bytes and tokens, and whether it exceeds the context length."""
    with_counts = count_tokens(
        _read_texts(spark, data_dir), load_counter(tokenizer_file(WORD_VOCABULARY))
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return with_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
