"""Compute and apply net changes to a table. Small change sets filter the target by key without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ladderlake.runtime import estimate_size_bytes, can_broadcast

# Prefiltering with a shuffle join is only worthwhile if the target is several times larger than the changes.
_BULK_RATIO = 4


def _select_change_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the key columns, with a broadcast hint if small enough. Otherwise Spark shuffles both join sides."""
    keys_df = changes.select(*keys)
    return broadcast(keys_df) if can_broadcast(keys_df) else keys_df


def is_bulk(changes: DataFrame, keys: Sequence[str], table_bytes: int) -> bool:
    """Return whether `changes` is large enough that a full-table comparison is cheaper than prefiltering by key."""
    return not can_broadcast(
        changes.select(*keys)
    ) and table_bytes <= _BULK_RATIO * estimate_size_bytes(changes)


def net_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    keep_condition: str = "true",
    bulk: bool = False,
) -> DataFrame:
    """Return the rows to add to `target` (`sign` 1) and to remove from it (`sign` -1), omitting unchanged keys.

    `changes` holds one version per key, which replaces that key's target rows unless they sort earlier by
    `order_by`. A change that fails `keep_condition` acts as a delete. Null keys never match a target row.

    `changes` is read twice, first to filter the target by key. With `bulk`, the same result is computed with one
    read and one shuffle of each side.
    """
    if bulk:
        existing = target.filter(" AND ".join(f"{name} IS NOT NULL" for name in keys))
    else:
        existing = target.join(
            _select_change_keys(changes, keys), list(keys), "left_semi"
        )
    candidates = existing.selectExpr("*", "-1 AS sign").unionByName(
        changes.selectExpr("*", "1 AS sign")
    )
    window = f"PARTITION BY {', '.join(keys)}"
    precedence = ", ".join([*order_by, "sign DESC"])

    def collect_rows_sql(sign: int) -> str:
        return f"sort_array(collect_list(IF(sign = {sign}, struct({', '.join(target.columns)}), NULL)) OVER ({window}))"

    return (
        candidates.selectExpr(
            "*", f"first(sign) OVER ({window} ORDER BY {precedence}) AS _winner"
        )
        .filter(f"_winner = 1 AND ({keep_condition})")
        .selectExpr("*", f"{collect_rows_sql(1)} != {collect_rows_sql(-1)} AS _differs")
        .filter("_differs")
        .select(*target.columns, "sign")
    )


def apply_net_changes(
    target: DataFrame, net: DataFrame, keys: Sequence[str], log: DataFrame | None = None
) -> DataFrame:
    """Merge `net` into `target` by removing rows with matching keys and appending the rows with `sign` 1.

    If `net` was compacted from a `log` with the same keys, the keys are read from `log` so `net` is computed only once.
    """
    unchanged = target.join(
        _select_change_keys(net if log is None else log, keys), list(keys), "left_anti"
    )
    return unchanged.select(target.columns).union(
        net.filter("sign = 1").select(target.columns)
    )
