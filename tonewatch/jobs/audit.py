"""Data quality report for checking whether a table is suitable for training."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tonewatch.functions.columns import named
from tonewatch.operators.frames import build_modelling_frame
from tonewatch.operators.profiling import group_statistics, profile_missing_values
from tonewatch.operators.statements import run_statement
from tonewatch.session import create_local_dataframe
from tonewatch.sources.tables import Warehouse


def audit(
    source: Warehouse,
    table_name: str,
    target_column: str,
    drop_columns: Sequence[str],
    group_column: str,
    statement: str | None = None,
) -> DataFrame:
    """Build a data quality report with one row per `section`, `item` and `metric`.

    'ml_frame' counts the rows that are complete after dropping `drop_columns`, 'quality' grades
    each column's missing values, and 'groups' summarises the target per group. 'sql' contains
    the result of the statement, whose first column names the item and whose other columns must
    be numeric.
    """
    df = source.read(table_name)
    modelling_frame = build_modelling_frame(df, target_column, drop_columns)
    sections = {
        "ml_frame": create_local_dataframe(
            source.spark,
            [("all", modelling_frame.rows_kept, modelling_frame.rows_dropped)],
            "item string, rows_kept bigint, rows_dropped bigint",
        ),
        "groups": group_statistics(df, group_column, target_column),
    }
    if statement:
        sections["sql"] = run_statement(source.spark, statement, {table_name: df})
    section_dfs = [
        _unpivot_metrics(
            "quality", profile_missing_values(df).drop("row_count"), ["status"]
        )
    ]
    section_dfs += [
        _unpivot_metrics(name, metrics_df) for name, metrics_df in sections.items()
    ]
    report_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), section_dfs
    )
    return report_df.select("section", "item", "metric", "metric_value", "status")


def _unpivot_metrics(
    section: str, metrics_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    item_column, *metric_columns = (
        name for name in metrics_df.columns if name not in passthrough_columns
    )
    wide_df = metrics_df.select(
        lit(section).alias("section"),
        coalesce(named(item_column).cast("string"), lit("null")).alias("item"),
        *passthrough_columns,
        *(named(name).cast("double").alias(name) for name in metric_columns),
    )
    return wide_df.unpivot(
        ["section", "item", *passthrough_columns], None, "metric", "metric_value"
    )
