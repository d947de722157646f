"""Top-N, running total and lag/lead operators for ordered groups that are too large for one task.

A window function sends each whole group to one task. These operators split each group into consecutive blocks, apply
the window within each block, and combine the results using one summary row per block. Sort orders and values are SQL
expression strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from ladderlake.runtime import can_broadcast, materialize

BLOCK_COLUMN = "_block"


def _over_clause(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"


def top_n(df: DataFrame, sort_keys: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows by ascending `sort_keys`, with a leading `position` column. Each task keeps a heap."""
    return (
        df.selectExpr(
            f"struct(struct({', '.join(sort_keys)}) AS standing, struct(*) AS row) AS entry"
        )
        .orderBy("entry")
        .limit(n)
        .selectExpr("sort_array(collect_list(entry)) AS entries")
        .selectExpr("posexplode(entries.row)")
        .selectExpr("pos + 1 AS position", "col.*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` rows per group, with their `position`. Each task applies the limit before the shuffle."""
    return df.selectExpr(
        "*", f"row_number() {_over_clause(keys, order_by)} AS position"
    ).filter(f"position <= {n}")


def sort_within_groups(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Co-locate each small group's rows and sort them by `order_by`. Unlike a global sort, this needs no extra pass."""
    return df.repartition(key).sortWithinPartitions(key, *order_by)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: str,
    weight: str = "1",
) -> DataFrame:
    """Add `before`, the sum of `weight` over the group's preceding rows, and `total`, its sum over the whole group.

    `block` must be non-decreasing in `order_by` order, and should split a group into many moderately sized blocks.
    Inputs known to be small enough to broadcast use a plain window instead.
    """

    def preceding_sum_sql(partition_by: Sequence[str]) -> str:
        return f"sum({weight}) {_over_clause(partition_by, order_by, 'ROWS UNBOUNDED PRECEDING')} - {weight}"

    if can_broadcast(df):
        return df.selectExpr(
            "*",
            f"{preceding_sum_sql(keys)} AS before",
            f"sum({weight}) {_over_clause(keys)} AS total",
        )
    with_blocks = df.selectExpr("*", f"{block} AS {BLOCK_COLUMN}")
    block_sizes = with_blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        expr(f"sum({weight}) AS size")
    )
    offsets = block_sizes.selectExpr(
        *keys,
        BLOCK_COLUMN,
        f"sum(size) {_over_clause(keys, [BLOCK_COLUMN])} - size AS before",
        f"sum(size) {_over_clause(keys)} AS total",
    )
    preceding_sum = expr(f"before + {preceding_sum_sql([*keys, BLOCK_COLUMN])}")
    return (
        with_blocks.join(offsets, [*keys, BLOCK_COLUMN])
        .withColumn("before", preceding_sum)
        .drop(BLOCK_COLUMN)
    )


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by `keys` and `order_by` into numbered blocks of roughly equal size, for `with_neighbours`.

    Spark samples the data to choose range bounds, so the result is materialized to give every consumer the same blocks.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
    )


def _get_block_boundaries(
    df: DataFrame, keys: Sequence[str], row_struct: str
) -> DataFrame:
    """Return row offsets and cross-block neighbours for each block's first and last group. At most two rows per block."""
    group_key = f"struct({', '.join(keys)})"
    boundary_groups = df.groupBy(BLOCK_COLUMN).agg(
        expr(f"array(min({group_key}), max({group_key})) AS groups")
    )
    boundary_summaries = (
        df.join(
            broadcast(boundary_groups.selectExpr(BLOCK_COLUMN, "inline(groups)")),
            [BLOCK_COLUMN, *keys],
            "left_semi",
        )
        .groupBy(BLOCK_COLUMN, *keys)
        .agg(
            expr("count(*) AS size"),
            expr(f"min({row_struct}) AS head"),
            expr(f"max({row_struct}) AS tail"),
        )
    )
    window = _over_clause(keys, [BLOCK_COLUMN])
    return boundary_summaries.selectExpr(
        BLOCK_COLUMN,
        *keys,
        f"sum(size) {window} - size AS position",
        f"lag(tail) {window} AS previous",
        f"lead(head) {window} AS following",
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add each row's `position` in its group, and the `previous` and `following` row's `order_by` and `carried` columns.

    Unless all groups are known to be small, `df` must come from `with_range_blocks`, optionally filtered afterwards.
    Keys must be non-null, and `order_by` must have no ties.
    """
    row_struct = f"struct({', '.join([*order_by, *carried])})"
    has_blocks = BLOCK_COLUMN in df.columns
    window = _over_clause([BLOCK_COLUMN, *keys] if has_blocks else keys, order_by)
    position = f"row_number() {window}"
    previous = f"lag({row_struct}) {window}"
    following = f"lead({row_struct}) {window}"
    if not has_blocks:
        return df.selectExpr(
            "*",
            f"{position} AS position",
            f"{previous} AS previous",
            f"{following} AS following",
        )
    return df.join(
        broadcast(_get_block_boundaries(df, keys, row_struct)),
        [BLOCK_COLUMN, *keys],
        "left",
    ).withColumns(
        {
            "position": expr(f"{position} + coalesce(position, 0)"),
            "previous": expr(f"coalesce({previous}, previous)"),
            "following": expr(f"coalesce({following}, following)"),
        }
    )
