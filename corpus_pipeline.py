"""Turn raw documents into token ids in training order: filter, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the output of the previous one. All but the last preserve the input columns, including any extra
ones. Null text is treated as empty, and empty input produces empty output.
"""

import sys

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ladderlake.llm.corpus import repartition_if_small
from ladderlake.llm.lines import drop_repeated_lines
from ladderlake.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from ladderlake.llm.quality import PROSE_POLICY, filter_by_policy
from ladderlake.llm.queries import standard_mix, with_encoding_digests
from ladderlake.llm.steps import workspace
from ladderlake.runtime import build_session, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the prose quality policy. Empty texts are rejected as too short."""
    return filter_by_policy(repartition_if_small(docs), PROSE_POLICY)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, and documents with only such lines. Update `n_chars`."""
    deduped_df = drop_repeated_lines(docs, max_edits=1)
    length_type = dict(docs.dtypes).get("n_chars")
    return (
        deduped_df.withColumn("n_chars", length("text").cast(length_type))
        if length_type
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (five-word shingles, 80% similarity) and drop duplicate rows."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the standard mix in training order. Each document is sampled into zero, one or two rows."""
    return standard_mix(docs).in_training_order(docs)


def _with_file_position(docs: DataFrame) -> DataFrame:
    """Select each text with its Parquet part number and row index, which are null unless read directly from files."""
    position = r"struct(try_cast(regexp_substr(_metadata.file_name, r'\d+') AS long) AS part, _metadata.row_index AS row)"
    try:
        return docs.selectExpr("doc_id", "text", f"{position} AS place")
    except AnalysisException:
        return docs.selectExpr(
            "doc_id", "text", "CAST(NULL AS struct<part: long, row: long>) AS place"
        )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, its token count, and digests of the ids and the decoded text.

    Spark does not guarantee file read order, so `place` records each row's position. Sort by it for training order.
    """
    return with_encoding_digests(_with_file_position(docs), "place")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the folder's `documents`. Each stage reads its input from Parquet in `spark.checkpoint.dir`."""
    *cleaning_stages, (_, mix), (_, encode) = STAGES
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with workspace(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        mixed_df = materialize(mix(spark, docs, sf_dir))
    return encode(spark, mixed_df, sf_dir)


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output)
