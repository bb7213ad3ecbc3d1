"""Model evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    lit,
    row_number,
    try_divide,
    var_pop,
    when,
)

from tonewatch.functions.labels import POSITIVE

CONFUSION_CELLS = ("true_pos", "false_pos", "false_neg", "true_neg")
CONFIDENCE_BANDS = (50, 60, 70, 80, 90)


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, `accuracy` and positive-class `f1` of `prediction` vs `label`."""
    actual = col("label") == POSITIVE
    predicted = col("prediction") == POSITIVE
    counts = predictions.groupBy(*by).agg(
        count_if(actual & predicted).alias("true_pos"),
        count_if(~actual & predicted).alias("false_pos"),
        count_if(actual & ~predicted).alias("false_neg"),
        count_if(~actual & ~predicted).alias("true_neg"),
    )
    true_pos, false_pos, false_neg, true_neg = map(col, CONFUSION_CELLS)
    f1 = try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg)
    accuracy = try_divide(true_pos + true_neg, evaluated_row_count())
    return counts.withColumns({"accuracy": accuracy, "f1": coalesce(f1, lit(0.0))})


def evaluated_row_count() -> Column:
    """Return the number of predictions aggregated into a row of `classification_metrics`."""
    return sum(map(col, CONFUSION_CELLS))


def accuracy_by_band(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and mean `confidence` per 10-percentage-point confidence band."""
    confidence_pct = col("confidence") * 100
    band = greatest(
        *(when(confidence_pct >= start, start) for start in CONFIDENCE_BANDS)
    )
    correct_count = count_if(col("prediction") == col("label"))
    return predictions.groupBy(band.alias("band_start")).agg(
        count("*").alias("messages"),
        correct_count.alias("correct"),
        (correct_count / count("*")).alias("accuracy"),
        avg("confidence").alias("mean_confidence"),
    )


def r_squared(actual: Column, predicted: Column) -> Column:
    """Build the R-squared aggregate, 1 - MSE / variance. It is null if `actual` is constant."""
    unexplained = try_divide(avg((actual - predicted) ** 2), var_pop(actual))
    return when(F.min(actual) < F.max(actual), 1 - unexplained)


def model_rank(metric: str, name: str = "model_name") -> Column:
    """Rank models by descending `metric`, breaking ties by name. Expects one row per model."""
    return row_number().over(Window.orderBy(desc_nulls_last(metric), name))
