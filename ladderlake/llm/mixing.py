"""Interleave sources into a single training order with time-varying mixture weights.

A schedule lists a source's `weights` at evenly spaced points from the start to the end of training, with linear
interpolation between them; a single weight is constant. Its integral determines the source's share of the word budget,
and its cumulative integral (the demand) gives the number of words required by any point. Documents are shuffled within
each source, and each is positioned where the cumulative demand reaches its middle word.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ladderlake.llm.corpus import (
    KEY,
    WORD,
    key_columns,
    select_keyed_text,
    unused_column_name,
)
from ladderlake.operators.joins import lookup_join
from ladderlake.operators.sequences import (
    BLOCK_COLUMN,
    with_range_blocks,
    with_running_total,
)
from ladderlake.runtime import materialize, get_shuffle_partitions

_DOCUMENT_KEY = (*KEY, "queue")
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class Mix:
    """A data mix plan. `documents` has one row per document; `draws` has a `position` for each time one is sampled."""

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, its source's size and `target`, words sampled (`taken`) and `positions`."""
        positions = self.draws.groupBy(*_DOCUMENT_KEY).agg(
            sort_array(collect_list("position")).alias("positions")
        )
        joined = self.documents.join(positions, list(_DOCUMENT_KEY), "left")
        joined = joined.withColumn("positions", coalesce("positions", array()))
        sampled_words = (col("size") * F.size("positions")).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "positions",
        )

    def in_training_order(
        self, docs: DataFrame, position: str | None = None
    ) -> DataFrame:
        """Return one row of `docs` per draw, range-partitioned and sorted by position.

        If `position` is given, the position is added as a column with that name.
        """
        key_cols = [
            column.alias(name)
            for name, column in zip(_DOCUMENT_KEY, [*key_columns(), _source_join_key()])
        ]
        row_num = row_number().over(
            Window.partitionBy(*_DOCUMENT_KEY).orderBy(
                F.hash(col("row").cast("string"))
            )
        )
        rows = (
            docs.select(*key_cols, struct("*").alias("row"))
            .repartition(*_DOCUMENT_KEY)
            .withColumn("copy", row_num)
        )
        sort_col = unused_column_name(docs)
        sampled = rows.filter("copy = 1").join(self.draws, list(_DOCUMENT_KEY))
        ordered = sampled.select(
            "row.*", struct("position", *_DOCUMENT_KEY).alias(sort_col)
        ).orderBy(f"{sort_col}.position", sort_col)
        return (
            ordered.withColumn(position, col(sort_col)["position"])
            if position
            else ordered
        ).drop(sort_col)


def _source_join_key() -> Column:
    """Encode `source` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's word count as `size`, so mixes can be planned without rescanning the text.

    Rows are deduplicated by id, text and source. Null ids and sources are treated as ordinary values, and null text
    has size 0.
    """
    size = regexp_count("text", lit(WORD)).cast("long").alias("size")
    sizes = select_keyed_text(docs, "doc_id", "source").select(
        *KEY, _source_join_key().alias("queue"), "doc_id", "source", size
    )
    return materialize(sizes.distinct())


def cyclic_schedules(sizes: DataFrame, cycle: list[list[float]]) -> DataFrame:
    """Assign the schedules in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = sizes.selectExpr(
        "0 AS corpus", "source IS NULL AS is_last", "queue", "source"
    ).distinct()
    group_cols = ["corpus"]
    order_cols = ["is_last", "queue"]
    ranked = with_running_total(
        with_range_blocks(sources, group_cols, order_cols).withColumnRenamed(
            BLOCK_COLUMN, "part"
        ),
        group_cols,
        order_cols,
        "part",
    )
    schedules = array(
        *(array(*(lit(float(weight)) for weight in weights)) for weights in cycle)
    )
    return ranked.select(
        "source", schedules[col("before") % len(cycle)].alias("weights")
    )


def _with_cumulative_demand(schedules: DataFrame) -> DataFrame:
    """Validate the schedules and add `demand`, the cumulative integral at each point, and the mean `weight`."""
    has_valid_weights = (
        "size(weights) > 0 AND forall(weights, w -> w >= 0 AND w < DOUBLE('inf'))"
    )
    is_valid = f"count(*) OVER (PARTITION BY source) = 1 AND {has_valid_weights}"
    error_expr = "raise_error('Each source needs one schedule, of finite weights that are not negative')"
    validated_weights = expr(
        f"IF({is_valid}, CAST(weights AS array<double>), {error_expr})"
    )
    area_expr = "aggregate(sequence(1, i), 0D, (area, j) -> area + (weights[j - 1] + weights[j]) / 2)"
    return (
        schedules.select(
            _source_join_key().alias("queue"), validated_weights.alias("weights")
        )
        .withColumn(
            "weights", expr("IF(size(weights) = 1, concat(weights, weights), weights)")
        )
        .withColumn(
            "demand", expr(f"transform(weights, (w, i) -> IF(i = 0, 0D, {area_expr}))")
        )
        .withColumn("weight", expr("element_at(demand, -1) / (size(weights) - 1)"))
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Allocate the word budget by weight, capping each source and redistributing the excess to the others.

    Each pass over the materialized `sources` excludes those capped at the previous `rate` (words per unit of weight),
    which raises the rate. Weights are summed as decimals so that the result does not depend on row order.
    """
    cap = col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        allocation = col("weight") * rate
        n_words, n_capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(allocation >= cap, col("source_size")).otherwise(0)),
            F.sum(when(allocation < cap, col("weight")).cast("decimal(38, 18)")).cast(
                "double"
            ),
        ).first()
        next_rate = (
            (volume * n_words - max_epochs * n_capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn("target", least(allocation, cap))
        rate = next_rate


def _with_positions(draws: DataFrame) -> DataFrame:
    """Invert the cumulative demand to find the `position`, from 0 to 1, at which it reaches word offset `middle`."""
    return (
        draws.withColumn("due", expr("middle / target * element_at(demand, -1)"))
        .withColumn(
            "step",
            expr(
                "size(filter(slice(demand, 2, size(demand) - 2), area -> area < due))"
            ),
        )
        .withColumns({"rest": expr("due - demand[step]"), "low": expr("weights[step]")})
        .withColumn(
            "reached",
            expr("sqrt(greatest(low * low + 2 * (weights[step + 1] - low) * rest, 0))"),
        )
        .withColumn(
            "position",
            expr("(step + least(2 * rest / (low + reached), 1)) / (size(weights) - 1)"),
        )
    )


def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `volume` times the total word count in `sizes` (see `compute_document_sizes`).

    `schedules` has columns `source` and `weights`. Each source's target is capped at `max_epochs` times its size.
    Documents are never split, so a source misses its target by at most half a document, and all its documents are
    used once before any is repeated. Documents with no words and sources with no schedule or zero weight are never
    sampled. The plan is deterministic given the input rows and `seed`.
    Source cardinality may be as high as the document count, since no single task processes every source.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError("volume must not be negative, and max_epochs must be positive")
    source_sizes = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    weighted = source_sizes.join(
        _with_cumulative_demand(schedules), "queue", "left"
    ).fillna({"weight": 0.0})
    sources = _with_targets(materialize(weighted), volume, max_epochs)

    epochs = explode(sequence(lit(0), lit(math.ceil(max_epochs) - 1)))
    candidates = sizes.filter("size > 0").select(
        *_DOCUMENT_KEY, "size", epochs.alias("epoch")
    )
    candidates = candidates.withColumn("ticket", xxhash64(lit(seed), "epoch", *KEY))
    block_expr = f"shiftright(ticket, {64 - (_BLOCKS_PER_TASK * get_shuffle_partitions(sizes.sparkSession)).bit_length()})"
    doc_offsets = with_running_total(
        candidates, ["queue", "epoch"], ["ticket", *KEY], block_expr, "size"
    )
    doc_offsets = doc_offsets.withColumn(
        "middle", expr("epoch * total + before + size / 2")
    )
    draws = _with_positions(
        lookup_join(doc_offsets, sources, ["queue"], KEY).filter("middle < target")
    )
    documents = lookup_join(
        sizes, sources.select("queue", "source_size", "target"), ["queue"], KEY
    )
    return Mix(documents, materialize(draws.select(*_DOCUMENT_KEY, "position")))
