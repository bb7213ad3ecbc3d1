"""Monitor the live feed for drift and retrain the model when vocabulary drift is detected."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tonewatch.jobs import training
from tonewatch.models.sentiment import SentimentModel
from tonewatch.operators import drift
from tonewatch.operators.drift import DEFAULT_THRESHOLDS, Thresholds
from tonewatch.operators.feed import upsert_rated_reviews
from tonewatch.operators.sampling import sample_by_key, sample_by_file_position
from tonewatch.operators.words import flag_listed_words
from tonewatch.session import create_local_dataframe, map_concurrently
from tonewatch.sources.csv_files import RECORD_KEY, read_review_folder
from tonewatch.sources.storage import materialize
from tonewatch.sources.tables import Warehouse

log = logging.getLogger(__name__)

SNAPSHOT_ROWS = 1000
BASELINE_SEED, CURRENT_SEED = 42, 99
MERGED_REVIEWS = "merged_reviews"
RETRAINING_CONFIG = replace(
    training.PRODUCTION, table=MERGED_REVIEWS, run_name="retrained"
)
RETRAINING_REPORT_SCHEMA = (
    "unknown_pct_before double, status_before string, retrained boolean, train_rows bigint, "
    "test_rows bigint, vocabulary_size bigint, accuracy double, unknown_pct_after double, "
    "status_after string"
)


@dataclass(frozen=True)
class DriftResult:
    """A single-row drift report, the model's vocabulary size and sample out-of-vocabulary words."""

    report: DataFrame
    vocabulary_size: int
    unknown_examples: list[str]


def monitor(
    baseline_df: DataFrame,
    current_df: DataFrame,
    model: SentimentModel,
    text_col: str = "review_text",
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DriftResult:
    """Run the four drift checks on the current snapshot against a baseline."""
    words_df = materialize(drift.flag_known_words(current_df, text_col, model.terms))
    unknown_df = words_df.filter(col("word").isNotNull() & ~col("known")).orderBy(
        "word"
    )
    result = DriftResult(
        drift.build_drift_report(
            baseline_df,
            current_df,
            model,
            text_col,
            limits=limits,
            current_words=words_df,
        ),
        model.terms.count(),
        [row.word for row in unknown_df.take(drift.MAX_UNKNOWN_EXAMPLES)],
    )
    log.info(
        "The model knows %d terms; unknown words include %s",
        result.vocabulary_size,
        result.unknown_examples,
    )
    return result


def monitor_samples(
    baseline_dir: str,
    current_df: DataFrame,
    model: SentimentModel,
    text_col: str = "review_text",
    sample_size: int = SNAPSHOT_ROWS,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DriftResult:
    """Run `monitor` on seeded samples of the baseline files and current rows as a quick check."""
    spark = current_df.sparkSession
    records_df = read_review_folder(spark, baseline_dir).keyed
    baseline_df = records_df.select(*RECORD_KEY, col("review_text").alias(text_col))
    samplers = [
        lambda: sample_by_key(baseline_df, RECORD_KEY, sample_size, BASELINE_SEED),
        lambda: sample_by_file_position(
            current_df, [text_col], sample_size, CURRENT_SEED
        ),
    ]
    samples = map_concurrently(spark, lambda sampler: materialize(sampler()), samplers)
    return monitor(*samples, model, text_col, limits)


def merge_feedback(
    reviews_df: DataFrame,
    feed_df: DataFrame,
    output: Warehouse,
    table_name: str = MERGED_REVIEWS,
) -> DataFrame:
    """Upsert the feed's rated messages into the reviews, then write and return the merged table."""
    output.table(table_name).replace(upsert_rated_reviews(reviews_df, feed_df))
    return output.read(table_name)


def retrain_on_drift(
    reviews_df: DataFrame,
    feed_df: DataFrame,
    terms_df: DataFrame,
    output: Warehouse,
    config: training.TrainingConfig = RETRAINING_CONFIG,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Retrain once and recheck drift if too many of the feed's words are missing from `terms_df`.

    The new model is trained on the existing and newly rated reviews. It is saved and logged in
    `output`, but must be released manually. Retraining metrics are null if retraining is skipped.
    """
    words_df = materialize(drift.flag_known_words(feed_df, config.text, terms_df))
    drift_before = _check_vocabulary_drift(words_df, limits)
    should_retrain = drift_before.vocabulary_status == drift.ALERT
    metric_names = ("train_rows", "test_rows", "vocabulary_size", "accuracy")
    retrain_metrics = [None] * (len(metric_names) + len(drift_before))
    if should_retrain:
        merge_feedback(reviews_df, feed_df, output, config.table)
        run = training.train(output, output, config)
        new_terms_df = SentimentModel.load(
            output.spark, run.model_location
        ).terms.select("term")
        drift_after = _check_vocabulary_drift(
            flag_listed_words(words_df.drop("known"), new_terms_df, "known"), limits
        )
        retrain_metrics = [*(run.metrics[name] for name in metric_names), *drift_after]
    return create_local_dataframe(
        output.spark,
        [(*drift_before, should_retrain, *retrain_metrics)],
        RETRAINING_REPORT_SCHEMA,
    )


def _check_vocabulary_drift(words_df: DataFrame, limits: Thresholds) -> Row:
    result_df = drift.aggregate_word_flags(words_df).select(
        *drift.vocabulary_check(limits)
    )
    return result_df.select("unknown_pct", "vocabulary_status").first()
