"""Streaming jobs that ingest review files and scoring requests exactly once.

Each stream has its own quarantine table, so several can run concurrently in one warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonewatch.models.sentiment import SentimentModel
from tonewatch.operators import requests as ops
from tonewatch.sources.csv_files import ReviewRecords
from tonewatch.sources.storage import cached
from tonewatch.sources.tables import StreamBatch, Warehouse
from tonewatch.streaming.sinks import (
    RunningJob,
    create_empty_batch,
    start_stream,
    get_table_like,
)

RESPONSES_TABLE = "answers"
REJECTED_REQUESTS_TABLE = "rejected_requests"


def ingest_files(
    records: ReviewRecords,
    output: Warehouse,
    table_name: str = "reviews",
    interval: str | None = None,
) -> RunningJob:
    """Append valid records from new files to a table, and the rest to `<table_name>_rejected`."""
    accepted_table = get_table_like(records.accepted, output, table_name)
    rejected_table = get_table_like(records.rejected, output, f"{table_name}_rejected")

    def write_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        with cached(batch_df):
            accepted_table.append(ReviewRecords(batch_df).accepted, batch)
            rejected_table.append(ReviewRecords(batch_df).rejected, batch)

    return RunningJob(
        start_stream(records.parsed, write_batch, output, table_name, interval),
        accepted_table,
    )


def serve_requests(
    requests_df: DataFrame,
    model: SentimentModel,
    output: Warehouse,
    interval: str | None = None,
) -> RunningJob:
    """Score valid requests and append one row per text to `answers`.

    Invalid requests are appended to `rejected_requests`.
    """

    def build_responses(validated_df: DataFrame) -> DataFrame:
        return (
            ops.score_request_texts(ops.filter_valid_requests(validated_df), model)
            .filter(col("text_index").isNotNull())
            .select(
                "request_id",
                "text_index",
                "endpoint",
                "prediction",
                "confidence",
                "preview",
            )
        )

    validated_df = ops.validate_requests(requests_df.dropDuplicates(["request_id"]))
    responses_table = get_table_like(
        build_responses(create_empty_batch(validated_df)), output, RESPONSES_TABLE
    )
    rejected_table = get_table_like(
        ops.rejected_requests(validated_df), output, REJECTED_REQUESTS_TABLE
    )

    def write_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        with cached(batch_df):
            responses_table.append(build_responses(batch_df), batch)
            rejected_table.append(ops.rejected_requests(batch_df), batch)

    return RunningJob(
        start_stream(validated_df, write_batch, output, RESPONSES_TABLE, interval),
        responses_table,
    )
