"""Table profiling: schema, missing values, distinct values and group statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_avg,
    when,
)

from tonewatch.functions.columns import (
    feature_role,
    named,
    nan_to_null,
    require_columns,
)
from tonewatch.functions.numbers import rounded_percent
from tonewatch.operators.lookup import lookup_join
from tonewatch.sources.storage import materialize

# Missing-value percentages above which a column gets a warning or critical status.
MISSING_WARNING_PCT = 20
MISSING_CRITICAL_PCT = 60
PREVIEW_ROWS = 10


def shape(df: DataFrame) -> DataFrame:
    """Return one row per column with its index, type, feature role and the table's row count."""
    columns = [
        struct(
            lit(field.name).alias("column_name"),
            lit(index).alias("column_index"),
            lit(field.dataType.simpleString().removesuffix("_ntz")).alias("data_type"),
            lit(feature_role(field.dataType)).alias("feature_role"),
        )
        for index, field in enumerate(df.schema)
    ]
    return df.agg(count("*").alias("row_count")).select(inline(array(*columns)), "*")


def get_first_rows(
    df: DataFrame, key: str | None = None, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `limit` rows ordered by `key`, or arbitrary rows if no key is given."""
    return (df if key is None else df.orderBy(named(key))).limit(limit)


def profile_missing_values(df: DataFrame, group_by: Sequence[Column] = ()) -> DataFrame:
    """Report each column's null and NaN count and severity in one scan, optionally per group."""
    non_null_counts = array(*(count(named(name)) for name in df.columns))
    counts_df = (
        nan_to_null(df)
        .groupBy(*group_by)
        .agg(count("*").alias("row_count"), non_null_counts.alias("n"))
    )
    group_cols = counts_df.columns[: len(group_by)]
    per_column = explode(map_from_arrays(lit(df.columns), "n"))
    missing_count = col("row_count") - col("filled")
    missing_pct = coalesce(rounded_percent(missing_count, col("row_count")), lit(0.0))
    status = (
        when(missing_pct > MISSING_CRITICAL_PCT, "critical")
        .when(missing_pct > MISSING_WARNING_PCT, "warning")
        .otherwise("ok")
    )
    return counts_df.select("*", per_column.alias("column_name", "filled")).select(
        *map(named, group_cols),
        "column_name",
        "row_count",
        missing_count.alias("missing"),
        missing_pct.alias("missing_pct"),
        status.alias("status"),
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and distinct value, including null, in a single scan."""
    require_columns(df, *columns)
    strings_df = df.select(
        *(named(name).cast("string").alias(name) for name in columns)
    )
    return strings_df.unpivot([], None, "column_name", "value_text").distinct()


def group_statistics(df: DataFrame, group_col: str, target_col: str) -> DataFrame:
    """Compute each group's row count (`total`) and the target's `mean`, `min` and `max`.

    Statistics are rounded to two decimals, half away from zero. The mean uses decimal arithmetic
    whenever the values fit, so the summation order across tasks cannot affect rounding.
    """
    require_columns(df, group_col, target_col)
    value = named(target_col).cast("double")
    decimal_value = value.try_cast("decimal(28, 10)")
    decimal_mean = when(
        count(decimal_value) == count(value), F.round(try_avg(decimal_value), 2)
    )
    return (
        nan_to_null(df)
        .groupBy(named(group_col))
        .agg(
            count("*").alias("total"),
            coalesce(decimal_mean.cast("double"), F.round(avg(value), 2)).alias("mean"),
            F.round(F.min(value), 2).alias("min"),
            F.round(F.max(value), 2).alias("max"),
        )
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Compute each value's row count (`total`), `row_share` of non-null rows and `count_rank`.

    Ties share a rank. The unpartitioned ranking window runs over distinct counts only. A table of
    n rows has fewer than sqrt(2n) distinct counts, so it stays small even at high cardinality.
    """
    require_columns(df, column)
    value, total = named(column), col("total")
    counts_df = materialize(df.groupBy(value).agg(count("*").alias("total")))
    totals_df = counts_df.groupBy(total).agg(
        count("*").alias("_values"), (count(value) * total).alias("_rows")
    )
    rank_window = Window.orderBy(total.desc())
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks_df = totals_df.withColumns(
        {
            "count_rank": F.sum("_values").over(rank_window) - col("_values") + 1,
            "_rows": F.sum("_rows").over(unbounded_window),
        }
    )
    row_share = when(value.isNotNull(), total / col("_rows"))
    return lookup_join(counts_df, ranks_df, ["total"], "_values").select(
        value, total, row_share.alias("row_share"), "count_rank"
    )
