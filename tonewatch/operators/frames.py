"""Preprocessing of stored tables for modelling."""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit

from tonewatch.functions.columns import named, nan_to_null, require_columns
from tonewatch.functions.labels import rating_label
from tonewatch.functions.text import normalize_text

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModellingFrame:
    """Model input data. The target, if any, is the last column and is named `target`."""

    rows: DataFrame
    features: list[str]
    rows_kept: int
    rows_dropped: int


def build_modelling_frame(
    table: DataFrame,
    target: str | None = None,
    drop_columns: Sequence[str] = (),
    drop_incomplete: bool = True,
) -> ModellingFrame:
    """Drop unwanted columns, then rows with a null or NaN, and separate target from features.

    Column names missing from the table are ignored. Without a target, all columns are features.
    """
    df = nan_to_null(table.drop(*drop_columns))
    required_cols = df.columns if drop_incomplete else []
    is_complete = reduce(
        operator.and_, (named(name).isNotNull() for name in required_cols), lit(True)
    )
    kept_count, dropped_count = df.agg(
        count_if(is_complete), count_if(~is_complete)
    ).first()
    log.info(
        "Kept %d rows and dropped %d with missing values", kept_count, dropped_count
    )

    features = [name for name in df.columns if name != target]
    target_column = [named(target).alias("target")] if target in df.columns else []
    df = df.filter(is_complete).select(*map(named, features), *target_column)
    return ModellingFrame(df, features, kept_count, dropped_count)


def label_reviews(
    reviews: DataFrame, rating: str = "sentiment", text: str = "review_text"
) -> DataFrame:
    """Keep reviews with a valid rating and non-null text, and derive `label` from the rating."""
    require_columns(reviews, rating, text)
    valid_reviews = reviews.filter(named(rating).isin(1, 2) & named(text).isNotNull())
    return valid_reviews.withColumn("label", rating_label(named(rating)))


def prepare_training_rows(
    reviews: DataFrame,
    key: str = "review_id",
    rating: str = "sentiment",
    text: str = "review_text",
) -> DataFrame:
    """Return the key, `label` and `cleaned` text of each valid review, and log the row count."""
    labelled = label_reviews(reviews, rating, text)
    log.info("%d labelled reviews are left to train on", labelled.count())
    return labelled.select(
        named(key), "label", normalize_text(named(text)).alias("cleaned")
    )
