"""Queries for drift monitoring, feedback merging and retraining on the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonewatch.jobs import monitoring
from tonewatch.models.sentiment import load_released_model, load_released_terms
from tonewatch.operators import drift, words
from tonewatch.operators.feed import received_day
from tonewatch.plans import sql_parts as sql
from tonewatch.plans.intake import unpacked
from tonewatch.sources.tables import Warehouse

TEXT_COLUMN = "review_text"


def _read_daily_texts(source: Warehouse) -> DataFrame:
    return source.read_texts("new_reviews").select(received_day(), TEXT_COLUMN)


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four drift checks on the full live feed, with the stored reviews as the baseline."""
    source = Warehouse(spark, data_dir)
    baseline = source.read("reviews")
    current = source.read_texts("new_reviews")
    return monitoring.monitor(baseline, current, load_released_model(source)).report


DRIFT_REPORT_SQL = f"SELECT * EXCLUDE (g) FROM {sql.drift_report_query('0')}"


def sampled_monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four drift checks on 1,000-row samples of the raw files and the live feed."""
    source = Warehouse(spark, data_dir)
    raw_dir = unpacked(spark, data_dir)
    feed = source.read("new_reviews")
    return monitoring.monitor_samples(raw_dir, feed, load_released_model(source)).report


def monitoring_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four drift checks per product, with its own stored reviews as the baseline."""
    source = Warehouse(spark, data_dir)
    has_product = col("product_id").isNotNull()
    baseline = source.read("reviews").filter(has_product)
    current = source.read_texts("new_reviews").filter(has_product)
    return drift.build_drift_report(
        baseline, current, load_released_model(source), TEXT_COLUMN, ["product_id"]
    )


PRODUCT_DRIFT_SQL = f"""
    SELECT g AS product_id, * EXCLUDE (g)
    FROM {sql.drift_report_query("product_id", "product_id", "b.g = c.g")} WHERE g IS NOT NULL"""


def daily_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of predicted classes and flag imbalanced days."""
    source = Warehouse(spark, data_dir)
    scored = load_released_model(source).score(_read_daily_texts(source), TEXT_COLUMN)
    return drift.prediction_drift(scored, ["received_day"])


DAILY_CLASS_BALANCE_SQL = f"""
    SELECT received_at::DATE AS received_day, count(*) AS current_rows,
           1e2 * {sql.POSITIVE_COUNT} / count(*) AS positive_pct, 100 - positive_pct AS negative_pct,
           {sql.PREDICTION_STATUS} AS status
    FROM {sql.scoring_query("new_reviews")} GROUP BY received_day"""


def daily_confidence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prediction confidence and flag low-confidence days."""
    source = Warehouse(spark, data_dir)
    scored = load_released_model(source).score(_read_daily_texts(source), TEXT_COLUMN)
    return drift.confidence_drift(scored, ["received_day"])


DAILY_CONFIDENCE_SQL = f"""
    SELECT received_at::DATE AS received_day, count(*) AS current_rows, {sql.CONFIDENCE_METRICS},
           {sql.CONFIDENCE_STATUS} AS status
    FROM {sql.scoring_query("new_reviews")} GROUP BY received_day"""


def length_drift_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean text length per day and channel with the stored reviews to locate drift."""
    source = Warehouse(spark, data_dir)
    baseline = source.read("reviews")
    current = source.read("new_reviews")
    report = drift.length_drift(
        baseline, current, TEXT_COLUMN, [received_day(), "channel"]
    )
    return report.withColumnRenamed("length_change_pct", "change_pct")


CHANNEL_LENGTHS_SQL = f"""
    SELECT *, {sql.LENGTH_CHANGE} AS change_pct, {sql.status_expr("change_pct > 20")} AS status
    FROM (SELECT received_at::DATE AS received_day, channel, count(review_text) AS texts,
                 (SELECT avg(length(review_text)) FROM reviews) AS baseline_length,
                 avg(length(review_text)) AS current_length
          FROM new_reviews GROUP BY received_day, channel)"""


def daily_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's daily out-of-vocabulary rate over distinct words."""
    source = Warehouse(spark, data_dir)
    texts = _read_daily_texts(source)
    terms = load_released_terms(source)
    return drift.vocabulary_drift(texts, TEXT_COLUMN, terms, ["received_day"])


DAILY_VOCABULARY_SQL = f"""
    SELECT received_day, count(word) AS words, count(word) FILTER (is_new) AS unknown_words,
           coalesce({sql.percent_expr("unknown_words", "words")}, 0) AS unknown_pct,
           {sql.VOCABULARY_STATUS} AS status,
           coalesce(array_to_string((list(word ORDER BY word) FILTER (is_new))[:10], ' '), '')
               AS examples
    FROM (SELECT DISTINCT *, word NOT IN {sql.SERVING_MODEL_TERMS} AS is_new
          FROM (SELECT received_at::DATE AS received_day,
                       unnest(list_concat({sql.WORDS}, [NULL])) AS word FROM new_reviews))
    GROUP BY received_day"""


def approx_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct and unknown word counts without storing word lists."""
    source = Warehouse(spark, data_dir)
    texts = _read_daily_texts(source)
    terms = load_released_terms(source)
    return drift.estimate_vocabulary_drift(texts, TEXT_COLUMN, terms, "received_day")


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each live feed word that is not in the production model's vocabulary."""
    source = Warehouse(spark, data_dir)
    counts = words.word_counts(source.read_texts("new_reviews"), TEXT_COLUMN)
    return words.drop_listed_words(counts, load_released_terms(source).select("term"))


UNKNOWN_WORDS_SQL = f"""
    SELECT word, count(*) AS occurrences FROM (SELECT unnest({sql.WORDS}) AS word FROM new_reviews)
    WHERE word NOT IN {sql.SERVING_MODEL_TERMS} GROUP BY word"""


def merge_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table after upserting the feed's newly labelled and edited reviews."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.scratch(spark, "merge")
    return monitoring.merge_feedback(
        source.read("reviews"), source.read("new_reviews"), output
    )


MERGED_REVIEWS_SQL = f"""
    WITH edits AS (
        SELECT review_id, product_id, sentiment, title, review_text FROM new_reviews
        WHERE sentiment IN (1, 2) AND review_text IS NOT NULL QUALIFY {sql.IS_LATEST_MESSAGE})
    SELECT *, 'kept' AS origin FROM reviews ANTI JOIN edits USING (review_id)
    UNION ALL SELECT *, 'updated' FROM edits SEMI JOIN reviews USING (review_id)
    UNION ALL SELECT *, 'inserted' FROM edits ANTI JOIN reviews USING (review_id)"""


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for vocabulary drift; on an alert, retrain, report metrics and rerun the check."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.scratch(spark, "retraining")
    reviews = source.read("reviews")
    feed = source.read_texts("new_reviews")
    return monitoring.retrain_on_drift(
        reviews, feed, load_released_terms(source), output
    )
