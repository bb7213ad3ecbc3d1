"""Streaming file sources and deduplication of redelivered records."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tonewatch.sources import csv_files, schemas, storage

# A backlog is processed in micro-batches of about this size, each committed independently.
MAX_BATCH_BYTES = 16 * 2**30

# By default, Spark ignores files whose timestamp is over a week older than the newest file's.
FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_feed_stream(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream feed messages from the Parquet files at a path."""
    return _create_stream_reader(
        spark, schemas.FEED_MESSAGE_SCHEMA, batch_bytes
    ).parquet(_to_glob_pattern(spark, path))


def read_request_stream(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream scoring requests from the Parquet files at a path."""
    return _create_stream_reader(spark, schemas.REQUEST_SCHEMA, batch_bytes).parquet(
        _to_glob_pattern(spark, path)
    )


def read_review_file_stream(
    spark: SparkSession,
    folder: str,
    batch_bytes: int = MAX_BATCH_BYTES,
    max_fields: int = csv_files.MAX_FIELDS,
) -> csv_files.ReviewRecords:
    """Stream review records from the headerless Latin-1 CSV files in a directory."""
    reader = _create_stream_reader(spark, csv_files.REVIEW_FILE_SCHEMA, batch_bytes)
    reader = reader.options(**csv_files.REVIEW_FILE_OPTIONS).option(
        "maxColumns", max_fields
    )
    return csv_files.parse_review_records(reader.csv(folder))


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row per key. State never expires, since a duplicate can arrive at any time.

    Spark's streaming deduplication shuffles every duplicate to the task that owns its key. Exact
    duplicates within each Arrow batch are dropped first, so a retry storm cannot overload that
    task. This only pays off for narrow rows; for rows with text, use `dropDuplicates` alone.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def _create_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, **FILE_AGE_OPTIONS
    )


def _to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    return f"{path[:-1]}[{path[-1]}]" if storage.is_file(spark, path) else path
