"""Substring deduplication: remove passages that occur in an earlier document, using seed-and-extend matching.

Documents are joined on anchors selected by winnowing, which guarantees one in every window. Each occurrence of an
anchor is compared only with the earliest, so a passage in a million documents costs a million extensions. Occurrences
that remain unresolved are retried with a longer seed, so no duplicate is missed.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_set, count, expr, flatten, struct

from ladderlake.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    hint_shuffle_join,
    select_keyed_text,
    text_or_empty,
    join_document_results,
)
from ladderlake.llm.kernels import extension
from ladderlake.llm.kernels.spans import SPANS_TYPE
from ladderlake.llm.steps import (
    repartition_and_sort,
    split_skewed_groups,
    with_group_summary,
    workspace,
)
from ladderlake.runtime import materialize

_OCCURRENCE_SCHEMA = f"{KEY_SCHEMA}, positions array<int>, text string, lead int, seed long, first int, last int, is_repeat boolean"
_RESULT_SCHEMA = f"kept_text string, repeats {SPANS_TYPE}, n_words long, n_removed long"


def _repeated_ranges(
    texts: DataFrame, window: int, gram: int, task_rows: int
) -> DataFrame:
    """Return the word `ranges` covered by matches of at least `window` words, for each document that has any."""

    def apply_kernel(
        kernel, df: DataFrame, schema: str = _OCCURRENCE_SCHEMA
    ) -> DataFrame:
        return df.mapInArrow(partial(kernel, window=window, gram=gram), schema)

    with workspace(texts.sparkSession) as store:
        seeds = store(
            apply_kernel(extension.document_seeds, texts, f"{KEY_SCHEMA}, seed long")
        )
        shared_seeds = with_group_summary(
            seeds, "seed", KEY, "n_documents > 1", n_documents=count("*")
        )
        seeds_by_doc = store(
            shared_seeds.groupBy(*KEY).agg(collect_set("seed").alias("seeds"))
        )
        unresolved, unskewed_dfs, repeat_dfs = (
            store(
                apply_kernel(
                    extension.occurrences,
                    texts.join(hint_shuffle_join(seeds_by_doc), list(KEY)),
                )
            ),
            [],
            [],
        )
        # Each iteration lengthens the seeds, so the loop runs at most `window` times.
        while True:
            unskewed, skewed = split_skewed_groups(
                store, unresolved, "seed", KEY, task_rows
            )
            unskewed_dfs.append(unskewed)
            if skewed is None:
                break
            with_earliest = with_group_summary(
                skewed, "seed", KEY, earliest=F.min(struct("id", "lead", "text"))
            )
            extended = store(apply_kernel(extension.extend_once, with_earliest))
            repeat_dfs.append(extended.filter("is_repeat"))
            unresolved = extended.filter("NOT is_repeat")
        repeat_dfs.append(
            apply_kernel(
                extension.extend_fully,
                repartition_and_sort(
                    reduce(DataFrame.unionByName, unskewed_dfs), "seed"
                ),
            )
        )
        ranges_expr = f"transform(positions, at -> struct(at + first AS start, at + last + {window} AS stop))"
        repeats_by_doc = reduce(DataFrame.unionByName, repeat_dfs).groupBy(*KEY)
        return materialize(
            repeats_by_doc.agg(flatten(collect_set(expr(ranges_expr))).alias("ranges"))
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int | None = None,
    task_rows: int = 1024,
) -> DataFrame:
    """Remove every passage of at least `min_words` words that also occurs in a document with a smaller `doc_id`.

    Adds `kept_text`, `repeats` (the maximal removed word ranges, zero-based, `stop` exclusive), `n_words` and
    `n_removed`. Words are compared verbatim by 64-bit hash; whitespace between them is ignored when matching and
    preserved in the remaining text. Matching uses the input, so a removed passage still counts as an earlier one.

    Rows with the same id are never deduplicated against each other, and duplicate rows get the same result. Null ids
    sort last. Null texts are treated as empty, and texts shorter than `min_words` are unchanged.

    `anchor_words` (a third of `min_words` by default) and `task_rows` only affect performance: seeds with more than
    `task_rows` occurrences are extended with a salted join instead of within one task.
    """
    gram = max(min_words // 3, 1) if anchor_words is None else anchor_words
    if not 1 <= gram <= min_words or task_rows < 1:
        raise ValueError(
            "anchor_words must lie between 1 and min_words, and task_rows must be positive"
        )
    remove_repeats_udf = arrow_udf(extension.cut_repeats, _RESULT_SCHEMA)
    repeated_ranges = _repeated_ranges(
        select_keyed_text(docs), min_words, gram, task_rows
    )
    return join_document_results(
        docs,
        repeated_ranges,
        lambda result: remove_repeats_udf(text_or_empty(), result["ranges"]),
    )
