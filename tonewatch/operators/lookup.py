"""Skew-aware joins of per-group aggregates back to a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length, zeroifnull

from tonewatch.functions.columns import CATEGORICAL, columns_with_role, named
from tonewatch.sources.storage import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
HOT_GROUPS = 10_000


def lookup_join(
    rows: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    frozen: bool = False,
) -> DataFrame:
    """Join `rows` to the lookup table `groups` using null-safe equality.

    `groups` has one row per key, with the key's frequency in `count_col`. It is materialized first
    so that every task sees the same values; set `frozen` if it already is. It is broadcast if it
    fits in `max_broadcast_bytes`. Otherwise only the hot keys are broadcast: those with more than
    1 / `HOT_GROUPS` of the rows, of which there are fewer than `HOT_GROUPS`. The remaining rows
    use a shuffle join with no hot keys.
    """
    aliases = {key: f"_group_{index}" for index, key in enumerate(join_keys)}
    groups = (groups if frozen else materialize(groups)).withColumnsRenamed(aliases)
    join_condition = [
        named(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]

    total_bytes, total_count = groups.agg(
        _estimate_size_bytes(groups), F.sum(count_col)
    ).first()
    if total_bytes <= max_broadcast_bytes:
        joined = rows.join(broadcast(groups), join_condition, how)
    else:
        hot_groups = broadcast(groups.filter(col(count_col) > total_count / HOT_GROUPS))
        shuffle_joined = rows.join(hot_groups, join_condition, "left_anti").join(
            groups, join_condition, how
        )
        joined = rows.join(hot_groups, join_condition).unionByName(shuffle_joined)
    return joined.drop(*aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of string and numeric columns fits in `MAX_BROADCAST_BYTES`."""
    return df.agg(_estimate_size_bytes(df)).first()[0] <= MAX_BROADCAST_BYTES


def _estimate_size_bytes(df: DataFrame) -> Column:
    text = concat_ws("", *map(named, columns_with_role(df, CATEGORICAL)))
    return zeroifnull(F.sum(octet_length(text) + 8 * (1 + len(df.columns))))
