"""Streaming jobs that maintain scores and drift metrics for the live feed.

No job sets a watermark, so a message counts toward its own hour or day however late it arrives.
All jobs support models of any size, and a micro-batch reads only the date partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    struct,
    window,
)

from tonewatch.functions.text import words
from tonewatch.models.sentiment import SentimentModel
from tonewatch.operators import drift
from tonewatch.operators.drift import DEFAULT_THRESHOLDS, Thresholds
from tonewatch.operators.feed import EDIT_ORDER, get_latest_messages, received_day
from tonewatch.operators.scoring import TEXT_COLUMN
from tonewatch.operators.words import drop_listed_words
from tonewatch.sources.storage import cached, repartition_small_scan
from tonewatch.sources.tables import StreamBatch, Warehouse
from tonewatch.streaming.sinks import (
    KeyedTable,
    RunningJob,
    create_empty_batch,
    start_stream,
)
from tonewatch.streaming.sources import deduplicate_stream

AGGREGATES_COLUMN = "_tallies"
COMMON_TERMS = 100_000


def hourly_sentiment(
    feed: DataFrame,
    model: SentimentModel,
    output: Warehouse,
    interval: str | None = None,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> RunningJob:
    """Maintain the predicted class balance per event-time hour, deduplicating by message ID.

    If the model fits in task memory, scoring runs before deduplication to avoid shuffling text.
    """
    event_time = coalesce("written_at", "received_at").alias("moment")
    messages_df = feed.select("message_id", event_time, TEXT_COLUMN)
    if model.fits_in_tasks:
        messages_df = deduplicate_stream(
            model.score(messages_df, TEXT_COLUMN).drop(TEXT_COLUMN), "message_id"
        )
    else:
        messages_df = messages_df.dropDuplicates(["message_id"])

    def aggregate_batch(rows: DataFrame) -> DataFrame:
        scored_df = rows if model.fits_in_tasks else model.score(rows, TEXT_COLUMN)
        return _aggregate_by_window(scored_df, [window("moment", "1 hour")], limits)

    positive_pct, status = drift.prediction_check(limits)
    message_count = col("current_rows").alias("messages")
    metrics = [message_count, col("positives"), positive_pct, status.alias("status")]
    return _start_incremental_aggregation(
        messages_df, aggregate_batch, [], metrics, output, "hourly_sentiment", interval
    )


def sliding_confidence(
    feed: DataFrame,
    model: SentimentModel,
    output: Warehouse,
    interval: str | None = None,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> RunningJob:
    """Maintain the confidence check per channel over 24-hour windows sliding every six hours."""
    name = "sliding_confidence"
    groups = [window("received_at", "24 hours", "6 hours"), "channel"]

    def aggregate_batch(rows: DataFrame) -> DataFrame:
        return _aggregate_by_window(model.score(rows, TEXT_COLUMN), groups, limits)

    *confidence_metrics, status = drift.confidence_check(limits)
    metrics = [col("current_rows"), *confidence_metrics, status.alias("status")]
    messages_df = feed.select("received_at", "channel", TEXT_COLUMN)
    return _start_incremental_aggregation(
        messages_df, aggregate_batch, ["channel"], metrics, output, name, interval
    )


def unknown_words(
    feed: DataFrame, terms: DataFrame, output: Warehouse, interval: str | None = None
) -> RunningJob:
    """Maintain the message count and first and last seen times of each word not in `terms`.

    The `COMMON_TERMS` terms with the lowest `idf` are broadcast and filtered out before any
    shuffle or stateful operator. Any remaining terms are rare and are filtered out on write.
    """
    name = "unknown_words"
    word = explode(array_distinct(words(col(TEXT_COLUMN)))).alias("word")
    common_terms_df = broadcast(
        terms.orderBy("idf", "term").limit(COMMON_TERMS).select("term")
    )
    occurrences_df = drop_listed_words(
        feed.select("message_id", "received_at", word), common_terms_df
    )
    word_stats_df = (
        deduplicate_stream(occurrences_df, "message_id", "word")
        .groupBy("word")
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    table = KeyedTable.like(word_stats_df, output, name, ["word"])

    def write_batch(updates_df: DataFrame, batch: StreamBatch) -> None:
        table.upsert(drop_listed_words(updates_df, terms.select("term")), batch)

    return RunningJob(
        start_stream(word_stats_df, write_batch, output, name, interval), table
    )


def latest_scores(
    feed: DataFrame,
    model: SentimentModel,
    output: Warehouse,
    interval: str | None = None,
) -> RunningJob:
    """Maintain the score of the latest message for each review.

    The target table resolves each key to its latest message, so the stream can be stateless.
    """
    name = "latest_scores"
    messages_df = feed.select("review_id", "message_id", "written_at", TEXT_COLUMN)

    def get_latest_scores(rows: DataFrame) -> DataFrame:
        return get_latest_messages(
            model.score(rows, TEXT_COLUMN, rounded=True).drop(TEXT_COLUMN)
        )

    table = KeyedTable.like(
        get_latest_scores(create_empty_batch(messages_df)),
        output,
        name,
        ["review_id"],
        EDIT_ORDER,
    )

    def write_batch(rows: DataFrame, batch: StreamBatch) -> None:
        table.upsert(get_latest_scores(rows), batch)

    return RunningJob(
        start_stream(messages_df, write_batch, output, name, interval), table
    )


def daily_report(
    feed: DataFrame,
    baseline: DataFrame,
    model: SentimentModel,
    output: Warehouse,
    interval: str | None = None,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> RunningJob:
    """Maintain the four daily drift checks against a fixed baseline.

    Each micro-batch upserts its distinct words into `daily_words`. The report for each affected
    day is then recomputed from that day's words and running aggregates. Only words from earlier
    batches are read from the table. Rows with a null day contribute no words.
    """
    name, day_col = "daily_report", "received_day"
    baseline_stats = drift.baseline_constants(baseline, TEXT_COLUMN)

    def aggregate_batch(rows: DataFrame) -> DataFrame:
        return drift.aggregate_current(rows, model, TEXT_COLUMN, [day_col], limits)

    def flag_words(rows: DataFrame) -> DataFrame:
        return drift.flag_known_words(rows, TEXT_COLUMN, model.terms, [day_col])

    def build_report(tallies: list[DataFrame], word_flags_df: DataFrame) -> DataFrame:
        totals_df = drift.merge_aggregates(
            [*tallies, drift.aggregate_word_flags(word_flags_df, [day_col])], [day_col]
        )
        aggregates_struct = _pack_aggregates(tallies[0], [day_col])
        return totals_df.withColumns(baseline_stats).select(
            day_col, *drift.report_columns(limits), aggregates_struct
        )

    messages_df = feed.select(received_day(), TEXT_COLUMN)
    empty_aggregates_df = aggregate_batch(create_empty_batch(messages_df))
    empty_words_df = flag_words(create_empty_batch(messages_df))
    words_table = KeyedTable.like(
        empty_words_df, output, "daily_words", [day_col, "word"], partition=day_col
    )
    report_table = KeyedTable.like(
        build_report([empty_aggregates_df], empty_words_df),
        output,
        name,
        [day_col],
        partition=day_col,
    )

    def merge_stored_words(word_flags_df: DataFrame, days: list[date]) -> DataFrame:
        # Anti-join so that stored words count once, even if a replayed batch already wrote them.
        stored_only_df = words_table.stored(days).join(
            word_flags_df, [day_col, "word"], "left_anti"
        )
        return word_flags_df.dropna(subset=day_col).unionByName(
            stored_only_df.select(word_flags_df.columns)
        )

    def write_batch(arrived: DataFrame, batch: StreamBatch) -> None:
        with _repartition_and_cache(arrived) as rows, cached(
            flag_words(rows)
        ) as word_flags_df:
            days = _collect_partition_dates(word_flags_df, report_table)
            all_words_df = merge_stored_words(word_flags_df, days)
            words_table.upsert(word_flags_df, batch)
            stored_aggregates_df = report_table.stored(days).select(
                day_col, f"{AGGREGATES_COLUMN}.*"
            )
            report_table.upsert(
                build_report(
                    [aggregate_batch(rows), stored_aggregates_df], all_words_df
                ),
                batch,
            )

    return RunningJob(
        start_stream(messages_df, write_batch, output, name, interval), report_table
    )


def _start_incremental_aggregation(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str],
    figures: Sequence[Column],
    output: Warehouse,
    name: str,
    interval: str | None,
) -> RunningJob:
    """Merge each batch's window aggregates into the stored totals and recompute `figures`."""
    keys = ["window_start", *group_cols]

    def compute_totals(*tallies: DataFrame) -> DataFrame:
        return drift.merge_aggregates(tallies, keys).select(
            *keys, *figures, _pack_aggregates(tallies[0], keys)
        )

    empty_totals_df = compute_totals(aggregate_batch(create_empty_batch(stream_df)))
    table = KeyedTable.like(
        empty_totals_df, output, name, keys, partition="date(window_start)"
    )

    def write_batch(rows: DataFrame, batch: StreamBatch) -> None:
        with cached(aggregate_batch(rows)) as aggregates_df:
            stored_aggregates_df = table.stored(
                _collect_partition_dates(aggregates_df, table)
            ).select(*keys, f"{AGGREGATES_COLUMN}.*")
            table.upsert(compute_totals(aggregates_df, stored_aggregates_df), batch)

    return RunningJob(
        start_stream(stream_df, write_batch, output, name, interval), table
    )


@contextmanager
def _repartition_and_cache(arrived: DataFrame) -> Iterator[DataFrame]:
    """Cache a single copy of a micro-batch, repartitioned if it would leave most cores idle.

    Spark cannot prune the columns of a micro-batch, so `repartition_small_scan` reads all of its
    text when checking for empty splits. Caching first avoids discarding that read.
    """
    with cached(arrived):
        rows = repartition_small_scan(arrived)
        if rows is arrived:
            yield rows
            return
    with cached(rows):
        yield rows


def _aggregate_by_window(
    scored_df: DataFrame, groups: list[Column | str], limits: Thresholds
) -> DataFrame:
    agg_exprs = [count("*").alias("current_rows"), *drift.score_aggregates(limits)]
    windowed_df = scored_df.groupBy(*groups).agg(*agg_exprs)
    return windowed_df.withColumn("window_start", col("window.start")).drop("window")


def _pack_aggregates(tallies: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*tallies.drop(*keys).columns).alias(AGGREGATES_COLUMN)


def _collect_partition_dates(rows: DataFrame, table: KeyedTable) -> list[date]:
    return [
        day for (day,) in rows.selectExpr(table.changes.partition).distinct().collect()
    ]
