"""Maintain a table with one score per message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, date_add, lit

from tonewatch.models.sentiment import SentimentModel
from tonewatch.operators.feed import received_day
from tonewatch.operators.lookup import lookup_join
from tonewatch.sources.storage import materialize
from tonewatch.sources.tables import Table, Warehouse

SCORES_TABLE = "scores"
SCORE_SCHEMA = (
    "message_id bigint, received_day date, prediction string, confidence double, "
    "model_version string, run_number int"
)


def score_table(warehouse: Warehouse) -> Table:
    """Return the scores table. `run_number` is the 1-based run that first inserted each row."""
    return warehouse.table(SCORES_TABLE, SCORE_SCHEMA)


def add_missing_scores(
    feed_df: DataFrame, model: SentimentModel, version: str, table: Table
) -> None:
    """Append scores for unscored messages, including late arrivals. Existing rows are unchanged.

    Messages received after the latest stored day are new and need no join. Older unscored messages
    are found by an anti join on id, and text is read only from the earliest of them onward.
    """
    existing_df, unscored_df = table.read(), feed_df
    if (latest_day := existing_df.agg(F.max("received_day")).first()[0]) is not None:
        is_new = col("received_at") >= date_add(lit(latest_day), 1).cast(
            "timestamp_ntz"
        )
        older_df = feed_df.filter(~is_new)
        unscored_df = feed_df.filter(is_new)
        message_ids_df = older_df.groupBy("message_id").agg(
            count("*").alias("copies"), F.min("received_at").alias("first_received")
        )
        missing_df = materialize(
            message_ids_df.join(existing_df, "message_id", "left_anti")
        )
        if start_ts := missing_df.agg(F.min("first_received").cast("string")).first()[
            0
        ]:
            recent_df = older_df.filter(
                col("received_at") >= lit(start_ts).cast("timestamp_ntz")
            )
            late_df = lookup_join(
                recent_df, missing_df, ["message_id"], "copies", frozen=True
            )
            unscored_df = unscored_df.unionByName(
                late_df.drop("copies", "first_received")
            )
    table.append(_score_rows(unscored_df, model, version, table))


def upsert_scores(
    feed_df: DataFrame, model: SentimentModel, version: str, table: Table
) -> DataFrame:
    """Rescore every message and upsert the results by `message_id`.

    Returns the count of updated `messages` and their mean confidences per old and new prediction.
    """
    existing_df = table.read()
    old_df = existing_df.alias("old")
    new_df = _score_rows(feed_df, model, version, table).alias("new")
    update_cols = ("received_day", "prediction", "confidence", "model_version")
    merged_df = old_df.join(new_df, "message_id", "full").select(
        "message_id",
        *(coalesce(f"new.{name}", f"old.{name}").alias(name) for name in update_cols),
        coalesce("old.run_number", "new.run_number").alias("run_number"),
    )
    table.replace(merged_df)

    updated_df = table.read().filter(col("model_version") == version)
    return (
        old_df.join(updated_df.alias("new"), "message_id")
        .groupBy(
            *(col(f"{s}.prediction").alias(f"{s}_prediction") for s in ("old", "new"))
        )
        .agg(
            count("*").alias("messages"),
            *(avg(f"{s}.confidence").alias(f"{s}_confidence") for s in ("old", "new")),
        )
    )


def _score_rows(
    feed_df: DataFrame, model: SentimentModel, version: str, table: Table
) -> DataFrame:
    scores_df = model.score(feed_df, "review_text", rounded=True).select(
        "message_id",
        received_day(),
        "prediction",
        "confidence",
        lit(version).alias("model_version"),
        lit(table.state().writes + 1).alias("run_number"),
    )
    return scores_df.distinct()
