"""Live feed scoring and the reports derived directly from the scores.

Texts are scored map-side before redelivered messages are deduplicated, so only scores and
previews are shuffled, never full texts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from tonewatch.functions.labels import NEGATIVE, predicted_label
from tonewatch.functions.text import preview
from tonewatch.models.sentiment import SentimentModel
from tonewatch.operators import metrics
from tonewatch.operators.feed import (
    get_latest_messages,
    filter_rated_messages,
    received_day,
)
from tonewatch.operators.ranking import with_row_number_in_group
from tonewatch.session import create_local_dataframe

TEXT_COLUMN = "review_text"
PREVIEW_LENGTH = 100
NUM_EXPLANATION_TERMS = 5


def score_messages(feed_df: DataFrame, model: SentimentModel) -> DataFrame:
    """Return one row per message with its review ID, prediction, confidence and preview."""
    scored_df = model.score(feed_df, TEXT_COLUMN, rounded=True)
    return scored_df.select(
        "message_id", "review_id", *_score_output_columns()
    ).distinct()


def explain_predictions(
    feed_df: DataFrame, model: SentimentModel, terms: int = NUM_EXPLANATION_TERMS
) -> DataFrame:
    """Return the top terms supporting each message's `prediction`, with a 1-based `term_rank`.

    Ties are broken by term. A message with no supporting terms yields one row with null term columns.
    """
    log_odds = model.intercept + aggregate(
        "all.contribution", lit(0.0), lambda acc, x: acc + x
    )
    sort_sign = when(col("prediction") == NEGATIVE, 1).otherwise(-1)
    supporting_terms = transform(
        F.filter("all", lambda entry: entry["contribution"] * sort_sign < 0),
        lambda entry: struct(
            (entry["contribution"] * sort_sign).alias("order"), entry.alias("entry")
        ),
    )
    top_terms = F.slice(sort_array(supporting_terms), 1, terms)
    return (
        model.with_contributions(feed_df, TEXT_COLUMN, "all")
        .withColumn("prediction", predicted_label(log_odds))
        .select("message_id", "prediction", top_terms.alias("top"))
        .distinct()
        .select("message_id", "prediction", posexplode_outer("top.entry"))
        .select(
            "message_id", "prediction", (col("pos") + 1).alias("term_rank"), "col.*"
        )
    )


def build_complaint_queue(feed_df: DataFrame, model: SentimentModel) -> DataFrame:
    """Return reviews whose latest message is predicted negative, with a `priority` within each day.

    Complaints are ranked by descending confidence, with ties broken by arrival order.
    """
    scored_df = model.score(feed_df, TEXT_COLUMN, rounded=True).select(
        "review_id",
        "message_id",
        "product_id",
        "written_at",
        "received_at",
        *_score_output_columns(),
    )
    complaints_df = get_latest_messages(scored_df).filter(col("prediction") == NEGATIVE)
    queue_df = with_row_number_in_group(
        complaints_df.select("*", received_day()).drop("written_at", "prediction"),
        "priority",
        ["received_day"],
        [desc("confidence"), "received_at", "message_id"],
    )
    return queue_df.select(
        "review_id",
        "message_id",
        "product_id",
        "received_day",
        "priority",
        "confidence",
        "preview",
    )


def evaluate_models(
    feed_df: DataFrame, models: Mapping[str, SentimentModel]
) -> DataFrame:
    """Compute each model's confusion matrix, accuracy and F1 on rated messages in a single scan."""
    scored_df = filter_rated_messages(feed_df)
    predictions = []
    for index, model in enumerate(models.values()):
        scored_df = model.with_log_odds(scored_df, TEXT_COLUMN, f"log_odds_{index}")
        predictions.append(predicted_label(col(f"log_odds_{index}")))
    predictions_by_version = map_from_arrays(lit(list(models)), "predictions")
    predictions_df = (
        scored_df.select(
            "message_id", "label", array(*predictions).alias("predictions")
        )
        .distinct()
        .select(
            "label",
            explode(predictions_by_version).alias("model_version", "prediction"),
        )
    )
    # Unlabeled placeholder rows keep every model in the report without affecting its metrics.
    versions_df = create_local_dataframe(
        feed_df.sparkSession, [(name,) for name in models], "model_version string"
    )
    predictions_df = predictions_df.unionByName(versions_df, allowMissingColumns=True)
    return metrics.classification_metrics(predictions_df, ["model_version"]).select(
        "model_version",
        metrics.evaluated_row_count().alias("messages"),
        *metrics.CONFUSION_CELLS,
        "accuracy",
        "f1",
    )


def accuracy_by_confidence(feed_df: DataFrame, model: SentimentModel) -> DataFrame:
    """Compute accuracy on rated messages for each confidence band."""
    scored_df = model.score(filter_rated_messages(feed_df), TEXT_COLUMN)
    messages_df = scored_df.select(
        "message_id", "label", "prediction", "confidence"
    ).distinct()
    return metrics.accuracy_by_band(messages_df)


def daily_accuracy(feed_df: DataFrame, model: SentimentModel) -> DataFrame:
    """Compute daily accuracy and F1 on rated messages."""
    scored_df = model.score(filter_rated_messages(feed_df), TEXT_COLUMN)
    messages_df = scored_df.select(
        "message_id", received_day(), "label", "prediction"
    ).distinct()
    metrics_df = metrics.classification_metrics(messages_df, ["received_day"])
    return metrics_df.select(
        "received_day",
        metrics.evaluated_row_count().alias("messages"),
        "accuracy",
        "f1",
    )


def _score_output_columns() -> list[Column]:
    preview_col = preview(col(TEXT_COLUMN), PREVIEW_LENGTH).alias("preview")
    return [col("prediction"), col("confidence"), preview_col]
