"""Byte-level deduplication using a radix sort of the corpus's suffixes, limited in depth to the length threshold.

Suffixes tie at that depth if and only if they begin with a repeated window. Only ties matter, so the most significant
digit can be any function of the window. We use the hash of the window's minimizer (its minimum n-gram): adjacent
suffixes usually have the same one, so they are shuffled as a single segment instead of one window each.

1. The first pass counts the suffixes per bucket without shuffling text. A suffix in a singleton bucket is unique.
2. A bucket that is too large for one task is repartitioned by a longer n-gram, and finally by the whole window.
3. Tasks sort the remaining buckets by their raw bytes, so hash collisions cannot cause false matches.

The passes output the unique suffixes, and the repeats are their complement. Duplicates can therefore be pre-aggregated
before each shuffle, and no result has to be joined back to every occurrence of a frequent passage.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, flatten, struct

from ladderlake.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    hint_shuffle_join,
    select_keyed_text,
    text_or_empty,
    join_document_results,
)
from ladderlake.llm.kernels import radix
from ladderlake.llm.kernels.spans import SPANS_TYPE
from ladderlake.llm.steps import repartition_and_sort, split_skewed_groups, workspace
from ladderlake.runtime import materialize

_RANGE_SCHEMA = f"{KEY_SCHEMA}, start int, stop int"
_SEGMENT_SCHEMA = f"{KEY_SCHEMA}, start int, text binary, copies long, bucket long"
_RESULT_SCHEMA = (
    f"kept_bytes binary, repeats {SPANS_TYPE}, n_bytes long, n_removed long"
)


def _gram_lengths(depth: int) -> list[int]:
    """Return the n-gram length for each bucketing pass. The last one is the whole window."""
    min_length = max(depth // 5, 1)
    return sorted({min_length, depth + 1 - isqrt(depth + 1 - min_length), depth})


def _sum_copies(df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum `copies` by `group_cols`. The other columns are only meaningful when `copies` is 1."""
    location_aggs = [
        F.min(name).alias(name)
        for name in df.columns
        if name not in (*group_cols, "copies")
    ]
    return df.groupBy(*group_cols).agg(F.sum("copies").alias("copies"), *location_aggs)


def _collect_ranges_by_document(ranges: DataFrame) -> DataFrame:
    return (
        ranges.repartition(*KEY)
        .groupBy(*KEY)
        .agg(collect_list(struct("start", "stop")).alias("unique"))
    )


def _unique_suffixes(texts: DataFrame, depth: int, task_rows: int) -> DataFrame:
    """Return the ranges of suffixes whose first `depth` bytes occur nowhere else, for each document that has any."""
    first_gram, *longer_grams = _gram_lengths(depth)
    with workspace(texts.sparkSession) as store:

        def assign_buckets(kernel, df: DataFrame, gram: int) -> DataFrame:
            segments = df.mapInArrow(
                partial(kernel, depth=depth, gram=gram), _SEGMENT_SCHEMA
            )
            return store(_sum_copies(segments, "bucket", "text"))

        count_buckets = partial(radix.bucket_census, depth=depth, gram=first_gram)
        buckets = _sum_copies(
            texts.mapInArrow(
                count_buckets, f"{_RANGE_SCHEMA}, bucket long, copies long"
            ),
            "bucket",
        )
        singleton_ranges = store(
            _collect_ranges_by_document(buckets.filter("copies = 1"))
        )
        remaining, unskewed_dfs = (
            assign_buckets(
                radix.deal_documents,
                texts.join(hint_shuffle_join(singleton_ranges), list(KEY), "left"),
                first_gram,
            ),
            [],
        )
        for gram in longer_grams:
            unskewed, skewed = split_skewed_groups(
                store, remaining, "bucket", ["text"], task_rows
            )
            if skewed is None:
                break
            unskewed_dfs.append(unskewed)
            remaining = assign_buckets(radix.deal_stretches, skewed, gram)
        segments = repartition_and_sort(
            reduce(DataFrame.unionByName, unskewed_dfs, remaining), "bucket"
        )
        ranges_from_sort = _collect_ranges_by_document(
            segments.mapInArrow(
                partial(radix.unique_suffixes, depth=depth), _RANGE_SCHEMA
            )
        )
        ranges_by_doc = singleton_ranges.unionByName(ranges_from_sort).groupBy(*KEY)
        return materialize(
            ranges_by_doc.agg(flatten(collect_list("unique")).alias("unique"))
        )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, task_rows: int = 1024
) -> DataFrame:
    """Remove every sequence of at least `min_bytes` UTF-8 bytes that also occurs at another position in the corpus.

    Adds `kept_bytes`, `repeats` (the maximal removed byte ranges, zero-based, `stop` exclusive), `n_bytes` and
    `n_removed`. All occurrences are removed, including the first, overlapping ones and those within one document.
    Matches never span documents. A removed range may split a multi-byte character, so the result is binary.

    Ids do not affect the result and may be null or duplicated; a duplicate row counts as another occurrence. Null
    texts are treated as empty, and texts shorter than `min_bytes` are unchanged.

    `task_rows` only affects performance: a bucket with more distinct segments than this is split before sorting.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")

    @arrow_udf(_RESULT_SCHEMA)
    def remove_repeats_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, unique_ranges in batches:
            yield from radix.remove_repeats(texts, unique_ranges, min_bytes)

    unique_suffixes = _unique_suffixes(
        select_keyed_text(docs).withColumn("text", col("text").cast("binary")),
        min_bytes,
        task_rows,
    )
    return join_document_results(
        docs,
        unique_suffixes,
        lambda result: remove_repeats_udf(
            text_or_empty().cast("binary"), result["unique"]
        ),
    )
