"""Exact and approximate quartiles per column or per group. Nulls and NaNs are ignored.

Exact quantiles use linear interpolation: for n sorted values, the p-quantile is at zero-based
position p * (n - 1).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    element_at,
    floor,
    isnan,
    percentile_approx,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tonewatch.functions.columns import (
    NUMERIC,
    columns_with_role,
    named,
    require_columns,
)
from tonewatch.operators.selection import Selection, select_order_statistics
from tonewatch.session import create_local_dataframe

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


class Summary(NamedTuple):
    """Summary statistics for a numeric column; `sd_value` is the sample standard deviation."""

    value_count: int = 0
    mean_value: float | None = None
    sd_value: float | None = None
    min_value: float | None = None
    q1: float | None = None
    median_value: float | None = None
    q3: float | None = None
    max_value: float | None = None


def summarize(df: DataFrame, columns: Sequence[str]) -> dict[str, Summary]:
    """Compute exact statistics for numeric columns in a few scans shared across all columns."""
    values_df = _unpivot(df, columns).filter(col("value").isNotNull())
    stats = values_df.groupBy("series").agg(
        avg("value").alias("mean"),
        stddev_samp("value").alias("sd"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    stats = {row.series: row for row in stats.collect()}
    bounds = {name: (row.low, row.high) for name, row in stats.items()}
    summaries = dict.fromkeys(columns, Summary())
    for name, selection in select_order_statistics(
        values_df, bounds, _quartile_positions
    ).items():
        row = stats[name]
        quartiles = [_interpolate(selection, p) for p in QUARTILES.values()]
        summaries[name] = Summary(
            selection.size, row.mean, row.sd, row.low, *quartiles, row.high
        )
    return summaries


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `summarize` statistics as one row per column, with the interquartile range."""
    stats_ddl = ", ".join(f"{name} double" for name in Summary._fields[1:])
    rows = [(name, *summary) for name, summary in summarize(df, columns).items()]
    report_df = create_local_dataframe(
        df.sparkSession, rows, f"column_name string, value_count bigint, {stats_ddl}"
    )
    return report_df.withColumn("iqr", col("q3") - col("q1"))


def describe_length_histogram(
    histogram_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the `Summary` columns per group from (keys, `length`, `frequency`) rows.

    A group has one row per distinct length, so its window partition size is bounded by the
    maximum text length, regardless of the number of texts.
    """
    length = col("length")
    frequency = col("frequency")
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(length).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_size = F.sum(frequency).over(group_window)
    cumulative_df = histogram_df.filter(length.isNotNull()).withColumns(
        {
            "_size": group_size,
            "_mean": F.sum(length * frequency).over(group_window) / group_size,
            "_so_far": F.sum(frequency).over(cumulative_window),
        }
    )

    def quantile_expr(p: float) -> Column:
        position = (col("_size") - 1) * p
        lower = F.min(when(col("_so_far") > floor(position), length))
        upper = F.min(when(col("_so_far") > ceil(position), length))
        return lower + (upper - lower) * F.max(position - floor(position))

    sum_of_squares = F.sum(frequency * (length - col("_mean")) ** 2)
    return cumulative_df.groupBy(*keys).agg(
        F.sum(frequency).alias("value_count"),
        F.max("_mean").alias("mean_value"),
        sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("sd_value"),
        F.min(length).alias("min_value"),
        *(quantile_expr(p).alias(name) for name, p in QUARTILES.items()),
        F.max(length).alias("max_value"),
    )


def approx_quartiles(value: Column) -> Column:
    """Return an aggregate expression that estimates the three quartiles with a mergeable sketch."""
    return percentile_approx(value, list(QUARTILES.values()), SKETCH_ACCURACY)


def estimate_column_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate quartiles in a single scan, returning one row per column and quartile (1 to 3)."""
    value = col("value")
    estimates_df = (
        _unpivot(df, columns)
        .groupBy(col("series").alias("column_name"))
        .agg(
            count(value).alias("value_count"),
            approx_quartiles(value).alias("estimates"),
        )
    )
    output_keys = [(name, quartile) for name in columns for quartile in (1, 2, 3)]
    return (
        create_local_dataframe(
            df.sparkSession, output_keys, "column_name string, quartile int"
        )
        .join(estimates_df, "column_name", "left")
        .fillna({"value_count": 0})
        .withColumn("estimate", element_at("estimates", col("quartile")))
        .drop("estimates")
    )


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into (`series`, `value`) rows, replacing NaN with null."""
    require_columns(df, *columns)
    if non_numeric_cols := set(columns) - set(columns_with_role(df, NUMERIC)):
        raise ValueError(
            f"Quantiles need numeric columns, unlike {sorted(non_numeric_cols)}"
        )
    if not columns:
        return create_local_dataframe(
            df.sparkSession, [], "series string, value double"
        )
    doubles_df = df.select(
        *(named(name).cast("double").alias(name) for name in columns)
    )
    unpivoted_df = doubles_df.unpivot([], None, "series", "value")
    return unpivoted_df.withColumn("value", when(~isnan("value"), col("value")))


def _quartile_positions(size: int) -> set[int]:
    return {
        round_fn(p * (size - 1))
        for p in QUARTILES.values()
        for round_fn in (math.floor, math.ceil)
    }


def _interpolate(selection: Selection, p: float) -> float:
    position = p * (selection.size - 1)
    lower = selection.at[math.floor(position)].value
    upper = selection.at[math.ceil(position)].value
    return lower if lower == upper else lower + (upper - lower) * (position % 1)
