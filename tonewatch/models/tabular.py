"""Feature preprocessing for mixed-type tables, with column roles inferred from the schema.

Numeric columns are imputed with the training median and standardised. String columns are imputed
with a constant and one-hot encoded using the training categories. Other types are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from tonewatch.functions.columns import (
    CATEGORICAL,
    NUMERIC,
    columns_with_role,
    named,
    quoted,
)
from tonewatch.operators.lookup import lookup_join
from tonewatch.operators.profiling import profile_missing_values
from tonewatch.operators.quantiles import Summary, summarize
from tonewatch.operators.ranking import with_row_number
from tonewatch.session import create_local_dataframe

MISSING_CATEGORY = "None"

# Default limit on one-hot indicators, since a model holds one coefficient for each in memory.
MAX_INDICATORS = 2**18


class Scaling(NamedTuple):
    """Imputation and standardisation parameters for a numeric column."""

    fill_value: float
    center: float
    divisor: float

    @classmethod
    def of(cls, summary: Summary, row_count: int) -> Scaling:
        """Derive the imputed column's mean and population standard deviation without a rescan."""
        median = summary.median_value
        if summary.min_value == summary.max_value:
            return cls(median, median, 1.0)
        value_count = summary.value_count
        missing_count = row_count - summary.value_count
        delta = median - summary.mean_value
        sum_squares = (
            (value_count - 1) * summary.sd_value**2
            + delta**2 * value_count * missing_count / row_count
        )
        return cls(
            median,
            summary.mean_value + delta * missing_count / row_count,
            math.sqrt(sum_squares / row_count),
        )

    def sql(self, column: str) -> str:
        """Return the SQL expression that imputes and standardises a column."""
        value = f"nanvl(CAST({quoted(column)} AS DOUBLE), NULL)"
        fill, center, divisor = (f"CAST('{number!r}' AS DOUBLE)" for number in self)
        return f"(coalesce({value}, {fill}) - {center}) / {divisor}"


@dataclass(frozen=True)
class TabularPreprocessorModel:
    """Preprocessing parameters fitted on the training data.

    `scalings` holds None for numeric columns with no training values; those columns are dropped.
    `categories` has one row per indicator: `column_index`, `feature` and `rows` (training count).
    """

    scalings: dict[str, Scaling | None]
    categorical: list[str]
    categories: DataFrame
    max_indicators: int = MAX_INDICATORS

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        exclude: Collection[str],
        max_indicators: int = MAX_INDICATORS,
    ) -> TabularPreprocessorModel:
        """Fit on all numeric and string columns not in `exclude`."""
        row_count = train_df.count()
        summaries = summarize(train_df, columns_with_role(train_df, NUMERIC, exclude))
        scalings = {
            name: Scaling.of(summary, row_count) if summary.value_count else None
            for name, summary in summaries.items()
        }
        categorical_cols = columns_with_role(train_df, CATEGORICAL, exclude)
        return cls(
            scalings,
            categorical_cols,
            _count_categories(train_df, categorical_cols),
            max_indicators,
        )

    @property
    def numeric(self) -> dict[str, Scaling]:
        """Scaling parameters for the numeric columns used as features."""
        return {name: scaling for name, scaling in self.scalings.items() if scaling}

    @cached_property
    def indicators(self) -> list[str]:
        """Indicator names in vector order: by column and value, after the numeric features."""
        categories = self.categories.limit(self.max_indicators + 1).collect()
        if len(categories) > self.max_indicators:
            raise ValueError(
                f"The columns {self.categorical} hold more than {self.max_indicators} categories; "
                "exclude those that are free text or identifiers, or raise max_indicators"
            )
        return [category.feature for category in sorted(categories)]

    def to_model(self) -> PipelineModel:
        """Build a persistable pipeline of built-in MLlib stages that adds a `features` vector."""
        scaled_exprs = {
            f"_scaled_{i}": s.sql(name)
            for i, (name, s) in enumerate(self.numeric.items())
        }
        select_exprs = [f"{sql} AS {name}" for name, sql in scaled_exprs.items()]
        select_exprs.append(f"{_indicator_names_sql(self.categorical)} AS _categories")
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
            )
        ]
        input_cols = list(scaled_exprs)
        if names := self.indicators:
            stages.append(
                CountVectorizerModel.from_vocabulary(
                    names, "_categories", "_indicators"
                )
            )
            input_cols.append("_indicators")
        if not input_cols:
            raise ValueError(
                "The training rows have no numeric or string values to learn from"
            )
        return PipelineModel(
            [*stages, VectorAssembler(inputCols=input_cols, outputCol="features")]
        )

    def long_features(self, df: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return the features of `to_model` in long format, with no limit on categories.

        Each input row produces one row per numeric feature and one per active indicator.
        """
        numeric_features = [
            struct(
                lit(name).alias("feature"),
                lit(index).alias("feature_index"),
                expr(scaling.sql(name)).alias("feature_value"),
            )
            for index, (name, scaling) in enumerate(self.numeric.items())
        ]
        passthrough_cols = list(map(named, keep_cols))
        join_keys = ["column_index", "feature"]
        indexed_categories_df = with_row_number(self.categories, "_place", join_keys)
        indicators_df = lookup_join(
            _explode_categories(df, self.categorical, keep_cols),
            indexed_categories_df,
            join_keys,
            "rows",
        ).select(
            *passthrough_cols,
            "feature",
            (col("_place") + len(numeric_features) - 1)
            .cast("int")
            .alias("feature_index"),
            lit(1.0).alias("feature_value"),
        )
        if not numeric_features:
            return indicators_df
        return df.select(
            *passthrough_cols, inline(array(*numeric_features))
        ).unionByName(indicators_df)

    def report(self, test_df: DataFrame) -> DataFrame:
        """Report each column's fitted parameters and counts of imputed and unseen test values."""
        null_scaling = (None,) * len(Scaling._fields)
        param_rows = [
            (name, None, NUMERIC, int(scaling is not None), *(scaling or null_scaling))
            for name, scaling in self.scalings.items()
        ] + [
            (name, i, CATEGORICAL, 0, *null_scaling)
            for i, name in enumerate(self.categorical)
        ]
        params_df = create_local_dataframe(
            test_df.sparkSession,
            param_rows,
            "column_name string, column_index int, feature_role string, width bigint, "
            "fill_value double, center double, divisor double",
        )
        test_counts_df = _count_categories(test_df, self.categorical).withColumnRenamed(
            "rows", "test_rows"
        )
        coverage_df = (
            self.categories.join(test_counts_df, ["column_index", "feature"], "full")
            .groupBy("column_index")
            .agg(
                count("rows").alias("categories"),
                F.sum(when(col("rows").isNull(), col("test_rows"))).alias("unseen"),
            )
        )
        return (
            params_df.join(coverage_df, "column_index", "left")
            .join(profile_missing_values(test_df), "column_name")
            .select(
                "column_name",
                "feature_role",
                coalesce("categories", "width").alias("width"),
                *Scaling._fields,
                col("missing").alias("test_filled"),
                coalesce("unseen", lit(0)).alias("test_unseen"),
            )
        )


class TabularPreprocessor(Estimator):
    """MLlib estimator wrapping `TabularPreprocessorModel`, for use as a pipeline's first stage."""

    def __init__(
        self, exclude: Collection[str], max_indicators: int = MAX_INDICATORS
    ) -> None:
        super().__init__()
        self.exclude = exclude
        self.max_indicators = max_indicators

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return TabularPreprocessorModel.fit(
            dataset, self.exclude, self.max_indicators
        ).to_model()


def _indicator_names_sql(columns: list[str]) -> str:
    """Return SQL for an array of a row's 'column=value' indicator names, in column order."""
    name_exprs = [
        f"concat({_quote_sql_string(name + '=')}, coalesce({quoted(name)}, '{MISSING_CATEGORY}'))"
        for name in columns
    ]
    return f"CAST(array({', '.join(name_exprs)}) AS ARRAY<STRING>)"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _explode_categories(
    df: DataFrame, columns: list[str], keep_cols: Collection[str] = ()
) -> DataFrame:
    indicator_names = posexplode(expr(_indicator_names_sql(columns)))
    return df.select(
        *map(named, keep_cols), indicator_names.alias("column_index", "feature")
    )


def _count_categories(df: DataFrame, columns: list[str]) -> DataFrame:
    exploded_df = _explode_categories(df, columns)
    return exploded_df.groupBy("column_index", "feature").agg(count("*").alias("rows"))
