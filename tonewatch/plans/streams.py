"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonewatch.models.sentiment import load_released_model, load_released_terms
from tonewatch.plans import sql_parts as sql
from tonewatch.plans.intake import unpacked
from tonewatch.session import session_settings
from tonewatch.sources.tables import Warehouse
from tonewatch.streaming import intake, sources, tracking

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _read_feed(source: Warehouse) -> DataFrame:
    return sources.read_feed_stream(source.spark, source.path("new_reviews.parquet"))


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every review file in the landing folder to the output table and return the table."""
    records = sources.read_review_file_stream(spark, unpacked(spark, data_dir))
    # Cap listing parallelism, or Spark launches one task per backlog file just to get its size.
    with session_settings(
        spark, {LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        return intake.ingest_files(records, Warehouse.scratch(spark, "stream")).result()


INGESTED_RECORDS_SQL = f"SELECT * FROM {sql.ACCEPTED_RECORDS}"


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream, returning one response per text in each valid request."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.scratch(spark, "stream")
    requests = sources.read_request_stream(
        spark, source.path("predict_requests.parquet")
    )
    return intake.serve_requests(requests, load_released_model(source), output).result()


TEXT_RESPONSES_SQL = f"SELECT * FROM {sql.RESPONSES}"


def stream_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the four daily drift checks as reviews arrive."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.scratch(spark, "stream")
    baseline = source.read("reviews")
    model = load_released_model(source)
    return tracking.daily_report(_read_feed(source), baseline, model, output).result()


DAILY_DRIFT_SQL = f"""
    SELECT g AS received_day, * EXCLUDE (g) FROM {sql.drift_report_query("received_at::DATE")}"""


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predicted class balance per event-time hour, including late messages."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.scratch(spark, "stream")
    return tracking.hourly_sentiment(
        _read_feed(source), load_released_model(source), output
    ).result()


HOURLY_CLASS_BALANCE_SQL = f"""
    SELECT date_trunc('hour', coalesce(written_at, received_at)) AS window_start,
           count(*) AS messages, {sql.POSITIVE_COUNT} AS positives,
           1e2 * positives / messages AS positive_pct, {sql.PREDICTION_STATUS} AS status
    FROM {sql.scoring_query(sql.MESSAGES)} GROUP BY window_start"""


def stream_sliding_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track confidence per channel in sliding 24-hour windows to catch drops between daily reports."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.scratch(spark, "stream")
    return tracking.sliding_confidence(
        _read_feed(source), load_released_model(source), output
    ).result()


SLIDING_CONFIDENCE_SQL = f"""
    SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(back) AS window_start, channel,
           count(*) AS current_rows, {sql.CONFIDENCE_METRICS}, {sql.CONFIDENCE_STATUS} AS status
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {sql.scoring_query("new_reviews")})
    GROUP BY window_start, channel"""


def stream_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each out-of-vocabulary word's message count and when it was first and last seen."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.scratch(spark, "stream")
    return tracking.unknown_words(
        _read_feed(source), load_released_terms(source), output
    ).result()


UNKNOWN_WORDS_SQL = f"""
    SELECT word, count(DISTINCT message_id) AS messages, min(received_at) AS first_seen,
           max(received_at) AS last_seen
    FROM (SELECT message_id, received_at, unnest({sql.WORDS}) AS word FROM new_reviews)
    WHERE word NOT IN {sql.SERVING_MODEL_TERMS} GROUP BY word"""


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest score for each review, handling out-of-order edits."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.scratch(spark, "stream")
    return tracking.latest_scores(
        _read_feed(source), load_released_model(source), output
    ).result()


LATEST_SCORES_SQL = f"""
    SELECT review_id, message_id, written_at, prediction, confidence
    FROM {sql.scoring_query("new_reviews")} QUALIFY {sql.IS_LATEST_MESSAGE}"""
