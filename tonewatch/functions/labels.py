"""Binary sentiment labels and their mappings from ratings and decision values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, when

NEGATIVE, POSITIVE = "negative", "positive"
CONFIDENCE_DECIMALS = 4


def rating_label(rating: Column) -> Column:
    """Map rating 1 to negative, 2 to positive and any other value to null."""
    return when(rating == 1, NEGATIVE).when(rating == 2, POSITIVE)


def predicted_label(margin: Column) -> Column:
    """Return the positive label if the margin exceeds 0, otherwise the negative label."""
    return when(margin > 0, POSITIVE).otherwise(NEGATIVE)


def confidence(log_odds: Column) -> Column:
    """Return the probability of the predicted class, between 0.5 and 1."""
    return 1.0 / (1.0 + exp(-F.abs(log_odds)))
