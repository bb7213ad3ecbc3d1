"""Transformations for the live feed, which has redelivered messages and out-of-order updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tonewatch.functions.labels import rating_label
from tonewatch.operators.frames import label_reviews
from tonewatch.operators.ranking import max_row_per_key

# Sort keys for picking a review's latest message. A null timestamp sorts as the oldest.
EDIT_ORDER = ("written_at", "message_id")
REVIEW_CONTENT = ("product_id", "sentiment", "title", "review_text")


def received_day() -> Column:
    """Return the date on which the service received a row."""
    return col("received_at").cast("date").alias("received_day")


def filter_rated_messages(feed: DataFrame) -> DataFrame:
    """Keep messages with a valid rating, with or without text, and add their `label`."""
    rating = col("sentiment")
    return feed.filter(rating.isin(1, 2)).withColumn("label", rating_label(rating))


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each review."""
    return max_row_per_key(feed, ["review_id"], EDIT_ORDER)


def upsert_rated_reviews(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each review's latest valid message into the stored reviews.

    `origin` records whether a row was 'kept', 'updated' or 'inserted'. The upsert is idempotent:
    inserted rows keep that origin when the same messages are merged again.
    """
    updates = get_latest_messages(
        label_reviews(feed).select("review_id", *EDIT_ORDER, *REVIEW_CONTENT)
    )
    updates = updates.select("review_id", struct(*REVIEW_CONTENT).alias("edit"))
    if "origin" not in reviews.columns:
        reviews = reviews.withColumn("origin", lit("kept"))
    has_update = col("edit").isNotNull()
    origin = col("origin")
    return reviews.join(updates, "review_id", "full").select(
        "review_id",
        *(
            when(has_update, col("edit")[name]).otherwise(col(name)).alias(name)
            for name in REVIEW_CONTENT
        ),
        when(origin.isNull(), "inserted")
        .when(has_update & (origin == "kept"), "updated")
        .otherwise(origin)
        .alias("origin"),
    )
