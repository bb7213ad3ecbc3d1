"""Helpers for escaping column names and classifying columns by data type."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

NUMERIC = "numeric"
CATEGORICAL = "categorical"
OTHER = "other"


def quoted(name: str) -> str:
    """Return the name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col(quoted(name))


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail fast with a ValueError if any required column is missing."""
    for name in names:
        if name not in df.columns:
            raise ValueError(f"Column {name!r} is absent; the table has {df.columns}")


def feature_role(data_type: DataType) -> str:
    """Map a data type to its feature role: numeric, categorical or other."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    return CATEGORICAL if isinstance(data_type, StringType) else OTHER


def columns_with_role(
    df: DataFrame, role: str, exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns with the given feature role, in schema order."""
    return [
        field.name
        for field in df.schema
        if feature_role(field.dataType) == role and field.name not in exclude
    ]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as non-null and larger than any number."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns(
        {name: when(~isnan(named(name)), named(name)) for name in float_columns}
    )
