"""Utilities for multi-pass jobs: checkpointing intermediate DataFrames and handling skewed groups."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, shiftrightunsigned

from ladderlake.operators.joins import lookup_join
from ladderlake.runtime import staged

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SALT_BITS = 6


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Gives a function that computes a table once into `spark.checkpoint.dir`, where it stays until the block ends.

    A stored table survives the loss of any executor. Nothing needs the shuffle files behind it again, so within the
    block Spark frees them after each step, and a job takes the disk of its largest step instead of that of all.
    """
    with ExitStack() as cleanup:
        cleanup.callback(
            spark.conf.set, _SHUFFLE_CLEANUP_CONF, spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        yield lambda rows: cleanup.enter_context(staged(spark, rows))


def with_group_summary(
    rows: DataFrame,
    key: str,
    spread_by: Sequence[str],
    having: str = "true",
    **aggregations: Column
) -> DataFrame:
    """Add per-group `aggregations` to each row, keeping only the groups that satisfy `having`.

    Unlike a window, this does not need a whole group in one task: aggregates are partially computed before the shuffle,
    then joined back through a join that is salted by `spread_by` and that Spark can split further. A group's
    aggregates are replicated only for the salts that occur in it. `rows` is read twice.
    """
    salted = rows.withColumn(
        "_salt", shiftrightunsigned(F.hash(*spread_by), 32 - _SALT_BITS)
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    groups = (
        salted.groupBy(key)
        .agg(*agg_exprs, F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"))
        .filter(having)
    )
    replicated = groups.withColumn(
        "_salt", explode(sequence(lit(0), lit(2**_SALT_BITS - 1)))
    )
    return salted.join(
        replicated.filter("getbit(_salts, _salt) = 1"), [key, "_salt"]
    ).drop("_salt", "_salts")


def split_skewed_groups(
    store: Store, rows: DataFrame, key: str, spread_by: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split checkpointed `rows` into groups of at most `max_rows` rows and skewed groups (None if there are none)."""
    hot_keys = store(
        rows.groupBy(key)
        .agg(count("*").alias("_crowd"))
        .filter(col("_crowd") > max_rows)
    )
    if hot_keys.isEmpty():
        return rows, None
    flagged = lookup_join(rows, hot_keys, [key], spread_by, "left")
    return flagged.filter("_crowd IS NULL").drop("_crowd"), flagged.filter(
        "_crowd IS NOT NULL"
    ).drop("_crowd")


def repartition_and_sort(rows: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Make each group's rows contiguous within one partition, for kernels that process many small groups at once.

    Pass `sort_cols` if the kernel's output depends on row order, so that task retries are deterministic.
    """
    return rows.repartition(key).sortWithinPartitions(key, *sort_cols)


class _KernelPickleWrapper:
    """Unpickles as `value`, bundling the kernel code that default broadcast pickling would expect to be installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_vocabulary(spark: SparkSession, vocabulary: object) -> Broadcast:
    """Broadcast a fixed-size tokenizer. Each worker process loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_KernelPickleWrapper(vocabulary))
