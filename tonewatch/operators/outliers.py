"""Outlier detection by interquartile range (IQR), over a whole column or per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, count_if, floor, lit, when
from pyspark.sql.types import IntegralType

from tonewatch.functions.columns import named, nan_to_null, require_columns
from tonewatch.functions.text import text_length
from tonewatch.operators.lookup import lookup_join
from tonewatch.operators.quantiles import (
    describe_length_histogram,
    approx_quartiles,
    summarize,
)
from tonewatch.operators.ranking import with_row_number
from tonewatch.sources.storage import materialize

# Number of IQRs beyond the quartiles past which a value is an outlier or an extreme to trim.
OUTLIER_IQR_MULTIPLIER = 1.5
TRIM_IQR_MULTIPLIER = 3.0


def find_outliers(
    df: DataFrame, column: str, key: str, multiplier: float = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Return rows strictly outside the IQR bounds, with an `outlier_rank` by descending value."""
    low, high = _column_iqr_bounds(df, column, multiplier)
    outliers = nan_to_null(df).filter(~named(column).between(low, high))
    return with_row_number(outliers, "outlier_rank", [named(column).desc(), named(key)])


def trim_extremes(
    df: DataFrame, column: str, multiplier: float = TRIM_IQR_MULTIPLIER
) -> DataFrame:
    """Keep rows within the inclusive IQR bounds. Rows where `column` is null or NaN are dropped."""
    low, high = _column_iqr_bounds(df, column, multiplier)
    return nan_to_null(df).filter(named(column).between(low, high))


def find_length_outliers(
    df: DataFrame,
    key: str,
    group: str,
    text: str,
    multiplier: float = OUTLIER_IQR_MULTIPLIER,
) -> DataFrame:
    """Find 'short' and 'long' text length outliers using each group's exact quartiles."""
    require_columns(df, key, group, text)
    lengths = materialize(
        df.filter(named(group).isNotNull() & named(text).isNotNull()).select(
            named(key), named(group), text_length(named(text)).alias("text_length")
        )
    )
    length = col("text_length")
    histogram = lengths.groupBy(named(group), length.alias("length")).agg(
        count("*").alias("frequency")
    )
    low, high = _iqr_bounds(col("q1"), col("q3"), multiplier)
    groups_with_outliers = (
        describe_length_histogram(histogram, [group])
        .filter((col("min_value") < low) | (col("max_value") > high))
        .select(named(group), "q1", "q3", "value_count")
    )
    return (
        lookup_join(lengths, groups_with_outliers, [group], "value_count")
        .filter(~length.between(low, high))
        .withColumn("side", when(length < low, "short").otherwise("long"))
        .drop("value_count")
    )


def count_outliers_by_group(
    df: DataFrame, group: str, column: str, multiplier: float = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Return each group's approximate quartiles and exact counts outside their IQR bounds."""
    require_columns(df, group, column)
    value = col("_value")
    values = nan_to_null(
        df.select(named(group), named(column).cast("double").alias("_value"))
    )
    values = values.filter(value.isNotNull())
    quartiles = approx_quartiles(value)
    group_stats = values.groupBy(named(group)).agg(
        count("*").alias("value_count"),
        quartiles[0].alias("q1"),
        quartiles[2].alias("q3"),
    )
    low, high = _iqr_bounds(col("q1"), col("q3"), multiplier)
    return (
        lookup_join(values, group_stats, [group], "value_count")
        .groupBy(named(group), "value_count", "q1", "q3")
        .agg(
            count_if(value < low).alias("low_outliers"),
            count_if(value > high).alias("high_outliers"),
        )
    )


def _column_iqr_bounds(
    df: DataFrame, column: str, multiplier: float
) -> tuple[Column, Column]:
    """Return IQR bounds as constants, integral if the column is, to allow predicate pushdown."""
    summary = summarize(df, [column])[column]
    low, high = _iqr_bounds(
        lit(summary.q1).cast("double"), lit(summary.q3).cast("double"), multiplier
    )
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    return (ceil(low), floor(high)) if is_integral else (low, high)


def _iqr_bounds(q1: Column, q3: Column, multiplier: float) -> tuple[Column, Column]:
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
