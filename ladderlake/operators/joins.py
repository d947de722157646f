"""Join strategies for skewed keys."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    shiftright,
    xxhash64,
)

from ladderlake.runtime import (
    can_broadcast,
    materialize,
    get_shuffle_partitions,
    create_small_df,
)

_SALT = "_salt"
_SALTS_PER_TASK = 4
_MAX_HOT_KEYS = 4096
_KEY_BUCKETS = 2**19


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup`, which has few rows per key. `how` is `inner` or `left`.

    Skew is not a concern if either side can be broadcast. Otherwise the join keys are salted with a hash of
    `salt_cols`, which must vary within a hot key. A lookup row is replicated only for the salts that occur with its
    key: once for a key with one row, and never for a key absent from `df`.
    """
    if can_broadcast(df):
        return df.join(lookup, list(on), how)
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    # Avoid modulo, which is nullable: Spark would add a null filter to one of the two uses of `df` and compute it twice.
    salt_bits = (
        _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    salted = df.withColumn(_SALT, shiftright(xxhash64(*salt_cols), 64 - salt_bits))
    salted_keys = salted.select(*on, _SALT).distinct()
    return salted.join(lookup.join(salted_keys, list(on)), [*on, _SALT], how).drop(
        _SALT
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str, hot_keys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, for data dominated by a few keys or a lookup that is too wide to replicate.

    Rows matching `hot_keys` (see `find_hot_keys`) are broadcast-joined to their part of the lookup. The rest are
    distributed evenly enough to need no salting, so each side is shuffled once. Both sides are read twice.
    """

    def filter_by_hot_keys(table: DataFrame, join_type: str) -> DataFrame:
        return table.join(
            broadcast(hot_keys), xxhash64(on) == col("_frequent"), join_type
        )

    hot_joined = filter_by_hot_keys(df, "left_semi").join(
        broadcast(filter_by_hot_keys(lookup, "left_semi")), on, how
    )
    return hot_joined.unionByName(
        filter_by_hot_keys(df, "left_anti").join(lookup, on, how)
    )


def find_hot_keys(df: DataFrame, on: str) -> DataFrame:
    """Return hashes of the most frequent keys, including null, up to a limit. No other key can skew a partition."""
    max_keys = max(
        _MAX_HOT_KEYS, _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    repeated_keys = (
        df.groupBy(xxhash64(on).alias("_frequent")).count().filter("count > 1")
    )
    return materialize(
        repeated_keys.orderBy(desc("count"), "_frequent").limit(max_keys).drop("count")
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Apply a Bloom filter on `keys_df` without shuffling `df`. An exact join must follow to drop false positives.

    Each key sets one bit in its hash bucket. More keys raise the false positive rate, but the broadcast is bounded.
    """
    bucket = expr(f"pmod(xxhash64({on}), {_KEY_BUCKETS})")
    bit = expr(f"shiftleft(1L, INT(xxhash64({on}) >>> 58))")
    buckets = keys_df.groupBy(bucket.alias("_bucket")).agg(bit_or(bit).alias("_bits"))
    is_set = (bucket == col("_bucket")) & (bit.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(materialize(buckets)), is_set, "left_semi")


def fill_missing_keys(summary: DataFrame, **key_values: Sequence) -> DataFrame:
    """Return one summary row per combination of `key_values`, filling missing combinations with nulls."""
    keys_df = create_small_df(
        summary.sparkSession,
        product(*key_values.values()),
        summary.select(*key_values).schema,
    )
    return keys_df.join(summary, list(key_values), "left")
