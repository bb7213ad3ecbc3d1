"""End-to-end pipeline: ingest raw files, train a model, score a feed and report drift."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tonewatch.jobs import training
from tonewatch.jobs.ingest import DEFAULT_SAMPLE_SIZE, ingest
from tonewatch.jobs.monitoring import monitor
from tonewatch.models.sentiment import SentimentModel
from tonewatch.operators.drift import DEFAULT_THRESHOLDS, Thresholds
from tonewatch.operators.scoring import score_messages
from tonewatch.sources.tables import Warehouse

STAGES = ("ingest", "train", "score", "monitor")
SCORED_FEED = "scored_feed"
DRIFT_REPORT = "drift_report"


def run_pipeline(
    folder: str,
    feed: DataFrame,
    warehouse: Warehouse,
    config: training.TrainingConfig = training.PRODUCTION,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    start_at: str = STAGES[0],
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the pipeline from the `start_at` stage and return the stored scores.

    Stages read upstream outputs only from the warehouse, so an interrupted pipeline can be
    resumed at any stage.
    """
    if start_at not in STAGES:
        raise ValueError(f"Unknown stage {start_at!r}; the stages are {STAGES}")
    stages = STAGES[STAGES.index(start_at) :]
    if "ingest" in stages:
        ingest(folder, warehouse, config.table, sample_size, config.seed)
    if "train" in stages:
        training.train(warehouse, warehouse, config)
    model = SentimentModel.load(
        warehouse.spark, training.model_path(warehouse, config.run_name)
    )
    if "score" in stages:
        warehouse.table(SCORED_FEED).replace(score_messages(feed, model))
    drift_result = monitor(
        warehouse.read(config.table), feed, model, config.text, limits
    )
    warehouse.table(DRIFT_REPORT).replace(drift_result.report)
    return warehouse.read(SCORED_FEED)
