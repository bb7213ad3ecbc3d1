"""Sorting, row numbering and top-N selection without moving a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tonewatch.functions.columns import named
from tonewatch.operators.lookup import lookup_join
from tonewatch.session import create_local_dataframe
from tonewatch.sources.storage import materialize

GROUP_LIMIT_CONFIG_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def sort_order(column: str, descending: bool = False) -> Column:
    """Return a sort expression that treats null as the largest value, as in most SQL databases."""
    return (
        named(column).desc_nulls_first()
        if descending
        else named(column).asc_nulls_last()
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a global row number starting at 1. The `order_by` columns should have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Only each
    partition's first ID and row count are collected to the driver, to compute its offset.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, next_row_number = [], 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_row_number - first_id))
        next_row_number += row_count
    offsets = create_local_dataframe(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    row_number = col("_serial") + col("_shift")
    return partitioned_df.join(broadcast(offsets), "_range").select(
        *map(named, df.columns), row_number.alias(output_col)
    )


def with_row_number_in_group(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Number each group's rows from 1. Unlike a window, this spreads a large group over tasks."""
    numbered_df = with_row_number(df, output_col, [*map(named, keys), *order_by])
    group_starts_df = numbered_df.groupBy(*map(named, keys)).agg(
        F.min(output_col).alias("_start"), count("*").alias("_size")
    )
    return (
        lookup_join(numbered_df, group_starts_df, keys, "_size")
        .withColumn(output_col, col(output_col) - col("_start") + 1)
        .drop("_start", "_size")
    )


def top_n_per_group(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first `n` rows of each group, ranked from 1 in `output_col`.

    Below the window group limit threshold, Spark applies the limit in each task before the shuffle.
    """
    if n < int(df.sparkSession.conf.get(GROUP_LIMIT_CONFIG_KEY)):
        window = Window.partitionBy(*map(named, keys)).orderBy(*order_by)
        ranked_df = df.withColumn(output_col, F.row_number().over(window))
    else:
        ranked_df = with_row_number_in_group(df, output_col, keys, order_by)
    return ranked_df.filter(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast("int")
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, treating null as the smallest.

    Partial aggregation means each task shuffles at most one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_row = F.max(struct(*map(named, [*order_by, *other_cols]))).alias("_winner")
    return (
        df.groupBy(*map(named, keys))
        .agg(max_row)
        .select(*map(named, keys), "_winner.*")
        .select(*map(named, df.columns))
    )
