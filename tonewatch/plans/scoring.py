"""Queries that apply the released classifiers to requests and to the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonewatch.jobs import scores, serving
from tonewatch.models.sentiment import (
    PRODUCTION_VERSION,
    load_released_model,
    load_released_models,
)
from tonewatch.operators import scoring
from tonewatch.operators.requests import LIST_ENDPOINT, SINGLE_ENDPOINT
from tonewatch.plans import sql_parts as sql
from tonewatch.sources.tables import Warehouse

PREVIOUS_VERSION = "v1"
FIRST_RUN_AT = "2025-02-17 00:00:00"

_LABELLED_MESSAGES = f"""(
    SELECT *, {sql.LABEL} AS label FROM {sql.MESSAGES} WHERE sentiment IN (1, 2))"""


def _serve_endpoint(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    source = Warehouse(spark, data_dir)
    output = Warehouse.scratch(spark, "responses")
    return serving.process_requests(
        source.read("predict_requests"), endpoint, load_released_model(source), output
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's validation result, with a text count for valid requests."""
    requests = Warehouse(spark, data_dir).read("predict_requests")
    return serving.validate(requests, Warehouse.scratch(spark, "requests"))


REQUEST_VALIDATION_SQL = f"""
    SELECT request_id, verdict, len(texts) AS text_count FROM {sql.VALIDATED_REQUESTS}"""


def serve_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code, prediction, confidence and preview for each single-text request."""
    return _serve_endpoint(spark, data_dir, SINGLE_ENDPOINT).drop("total", "text_index")


SINGLE_RESPONSES_SQL = f"""
    SELECT request_id, CASE verdict WHEN 'ok' THEN 200 ELSE 422 END AS status_code,
           prediction, confidence, preview
    FROM {sql.VALIDATED_REQUESTS} r LEFT JOIN {sql.RESPONSES} USING (request_id)
    WHERE r.endpoint = '/predict'"""


def serve_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch request's status code and total, with one result per text in input order."""
    return _serve_endpoint(spark, data_dir, LIST_ENDPOINT)


BATCH_RESPONSES_SQL = f"""
    SELECT request_id, CASE verdict WHEN 'ok' THEN 200 ELSE 422 END AS status_code,
           len(texts) AS total, text_index, prediction, confidence, preview
    FROM {sql.VALIDATED_REQUESTS} r LEFT JOIN {sql.RESPONSES} USING (request_id)
    WHERE r.endpoint = '/predict_batch'"""


def serve_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve both endpoints and report daily response counts, rejection counts and drift checks."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.scratch(spark, "responses")
    requests = source.read("predict_requests")
    baseline = source.read("reviews")
    return serving.serve_and_monitor(
        requests, baseline, load_released_model(source), output
    )


_DATED_REQUESTS = f"""(
    SELECT * FROM {sql.VALIDATED_REQUESTS}
    JOIN (SELECT DISTINCT request_id, received_at::DATE AS received_day FROM predict_requests)
    USING (request_id) WHERE verdict <> 'other_endpoint')"""
_SERVED_TEXTS = (
    f"(SELECT received_day, unnest(texts) AS review_text FROM {_DATED_REQUESTS})"
)
SERVED_DRIFT_SQL = f"""
    SELECT * EXCLUDE (g) REPLACE (
        (SELECT count(*) FROM reviews) AS baseline_rows,
        (SELECT avg(length(review_text)) FROM reviews) AS baseline_length,
        {", ".join(f"coalesce({n}, 0) AS {n}" for n in ("current_rows", "words", "unknown_words"))},
        coalesce(unknown_pct, 0) AS unknown_pct,
        {", ".join(f"coalesce({check}_status, 'ok') AS {check}_status"
                   for check in ("prediction", "length", "vocabulary", "confidence"))})
    FROM (SELECT received_day,
                 count(*) FILTER (verdict = 'ok' AND endpoint = '/predict') AS single_responses,
                 count(*) FILTER (verdict = 'ok' AND endpoint <> '/predict') AS batch_responses,
                 count(*) FILTER (verdict <> 'ok') AS rejected
          FROM {_DATED_REQUESTS} GROUP BY received_day)
    LEFT JOIN {sql.drift_report_query("received_day", feed=_SERVED_TEXTS)} ON g = received_day"""


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every message in the live feed with the production model."""
    source = Warehouse(spark, data_dir)
    return scoring.score_messages(
        source.read_texts("new_reviews"), load_released_model(source)
    )


MESSAGE_SCORES_SQL = f"""
    SELECT message_id, review_id, prediction, confidence, left(review_text, 100) AS preview
    FROM {sql.scoring_query(sql.MESSAGES)}"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five terms that contribute most to each message's predicted class."""
    source = Warehouse(spark, data_dir)
    return scoring.explain_predictions(
        source.read_texts("new_reviews"), load_released_model(source)
    )


TOP_CONTRIBUTING_TERMS_SQL = f"""
    SELECT m.message_id, prediction,
           CASE WHEN term IS NOT NULL THEN row_number() OVER (
               PARTITION BY m.message_id ORDER BY abs(contribution) DESC, term)::INT
           END AS term_rank, term, contribution
    FROM {sql.scoring_query(sql.MESSAGES)} m
    LEFT JOIN (
        SELECT message_id, term, uses * idf * weight
               / sqrt(sum((uses * idf) ^ 2) OVER (PARTITION BY message_id)) AS contribution
        FROM {sql.term_counts_query(sql.MESSAGES, "message_id")}
        JOIN model_terms USING (term) JOIN model_versions USING (model_version)
        WHERE model_version = 'v2' AND term_words <= max_ngram
    ) t ON t.message_id = m.message_id AND if(z > 0, contribution > 0, contribution < 0)
    QUALIFY coalesce(term_rank, 1) <= 5"""


def complaint_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's predicted negative reviews by customer service priority."""
    source = Warehouse(spark, data_dir)
    return scoring.build_complaint_queue(
        source.read_texts("new_reviews"), load_released_model(source)
    )


COMPLAINT_QUEUE_SQL = f"""
    SELECT review_id, message_id, product_id, received_at::DATE AS received_day,
           row_number() OVER (PARTITION BY received_at::DATE
                              ORDER BY confidence DESC, received_at, message_id) AS priority,
           confidence, left(review_text, 100) AS preview
    FROM {sql.scoring_query(f"(FROM new_reviews QUALIFY {sql.IS_LATEST_MESSAGE})")}
    WHERE prediction = 'negative'"""


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every released model on the labelled messages."""
    source = Warehouse(spark, data_dir)
    return scoring.evaluate_models(
        source.read_texts("new_reviews"), load_released_models(source)
    )


MODEL_QUALITY_SQL = f"""
    SELECT model_version, count(*) AS messages,
           count(*) FILTER (label = 'positive' AND prediction = 'positive') AS true_pos,
           count(*) FILTER (label = 'negative' AND prediction = 'positive') AS false_pos,
           count(*) FILTER (label = 'positive' AND prediction = 'negative') AS false_neg,
           count(*) FILTER (label = 'negative' AND prediction = 'negative') AS true_neg,
           (true_pos + true_neg) / messages AS accuracy,
           coalesce(2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0), 0) AS f1
    FROM {sql.scoring_query(_LABELLED_MESSAGES, versions="true")} GROUP BY model_version"""


def accuracy_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per confidence band to show whether confidence is a reliable drift signal."""
    source = Warehouse(spark, data_dir)
    return scoring.accuracy_by_confidence(
        source.read_texts("new_reviews"), load_released_model(source)
    )


ACCURACY_BY_CONFIDENCE_SQL = f"""
    SELECT least(floor(certainty * 10) * 10, 90)::INT AS band_start, count(*) AS messages,
           count(*) FILTER (label = prediction) AS correct, correct / messages AS accuracy,
           avg(certainty) AS mean_confidence
    FROM {sql.scoring_query(_LABELLED_MESSAGES)} GROUP BY band_start"""


def daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy on labelled messages to show whether detected drift degraded it."""
    source = Warehouse(spark, data_dir)
    return scoring.daily_accuracy(
        source.read_texts("new_reviews"), load_released_model(source)
    )


DAILY_ACCURACY_SQL = f"""
    SELECT received_at::DATE AS received_day, count(*) AS messages,
           count(*) FILTER (label = prediction) / messages AS accuracy,
           coalesce(2 * count(*) FILTER (label = 'positive' AND prediction = 'positive')
                    / nullif(count(*) FILTER (label = 'positive') + {sql.POSITIVE_COUNT}, 0), 0) AS f1
    FROM {sql.scoring_query(_LABELLED_MESSAGES)} GROUP BY received_day"""


def incremental_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores after three incremental runs: the first two weeks, then the full feed twice."""
    source = Warehouse(spark, data_dir)
    feed = source.read_texts("new_reviews")
    model = load_released_model(source)
    table = scores.score_table(Warehouse.scratch(spark, "scores"))
    initial_batch = feed.filter(
        col("received_at") < lit(FIRST_RUN_AT).cast("timestamp_ntz")
    )
    for batch in (initial_batch, feed, feed):
        scores.add_missing_scores(batch, model, PRODUCTION_VERSION, table)
    return table.read().drop("model_version")


INCREMENTAL_SCORES_SQL = f"""
    SELECT message_id, received_at::DATE AS received_day, prediction, confidence,
           CASE WHEN received_at < TIMESTAMP '{FIRST_RUN_AT}' THEN 1 ELSE 2 END AS run_number
    FROM {sql.scoring_query(sql.MESSAGES)}"""


def rescore_with_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the previous model's scores, upsert the production model's and count label changes."""
    source = Warehouse(spark, data_dir)
    feed = source.read_texts("new_reviews")
    models = load_released_models(source)
    table = scores.score_table(Warehouse.scratch(spark, "scores"))
    scores.upsert_scores(feed, models[PREVIOUS_VERSION], PREVIOUS_VERSION, table)
    return scores.upsert_scores(
        feed, models[PRODUCTION_VERSION], PRODUCTION_VERSION, table
    )


LABEL_CHANGES_SQL = f"""
    WITH scores AS {sql.scoring_query(sql.MESSAGES, versions="true")}
    SELECT a.prediction AS old_prediction, b.prediction AS new_prediction, count(*) AS messages,
           avg(a.confidence) AS old_confidence, avg(b.confidence) AS new_confidence
    FROM scores a JOIN scores b USING (message_id)
    WHERE a.model_version = 'v1' AND b.model_version = 'v2' GROUP BY ALL"""
