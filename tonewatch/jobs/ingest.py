"""Ingest raw review files into a warehouse table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from tonewatch.operators.sampling import DEFAULT_SEED, sample_by_key
from tonewatch.sources.csv_files import RECORD_KEY, ReviewRecords, read_review_folder
from tonewatch.sources.storage import materialize
from tonewatch.sources.tables import Warehouse

log = logging.getLogger(__name__)

DEFAULT_SAMPLE_SIZE = 50_000
REJECTED_RECORDS = "rejected_records"


def load_records(folder: str, warehouse: Warehouse) -> DataFrame:
    """Return the folder's accepted review records and quarantine the rest in `rejected_records`."""
    records = read_review_folder(warehouse.spark, folder)
    warehouse.table(REJECTED_RECORDS).replace(records.rejected)
    return records.accepted


def ingest(
    folder: str,
    warehouse: Warehouse,
    table_name: str = "reviews",
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Overwrite a table with a seeded sample of the folder's accepted records.

    Returns, per sentiment, the `records_read` from the files and the `rows_stored` in the table.
    The first scan counts records and quarantines rejects; the second samples. Nothing is cached.
    """
    records = read_review_folder(warehouse.spark, folder)
    reason = col("reason")
    source_file = when(reason.isNotNull(), col("source_file")).alias("source_file")
    counts_df = materialize(
        records.parsed.groupBy("sentiment", source_file, reason, "record").count()
    )
    copy_index = explode(sequence(lit(1), "count"))
    rejected_df = ReviewRecords(
        counts_df.filter(reason.isNotNull()).withColumn("copy", copy_index)
    ).rejected
    warehouse.table(REJECTED_RECORDS).replace(rejected_df)

    read_counts_df = counts_df.filter(reason.isNull()).select(
        "sentiment", col("count").alias("records_read")
    )
    accepted_count = read_counts_df.agg(F.sum("records_read")).first()[0] or 0
    sample_df = sample_by_key(
        records.keyed, RECORD_KEY, sample_size, seed, accepted_count
    )
    warehouse.table(table_name).replace(sample_df.drop(*RECORD_KEY))

    stored_df = warehouse.read(table_name)
    log.info(
        "Table %s now has %d rows and the columns %s",
        table_name,
        stored_df.count(),
        stored_df.columns,
    )
    stored_counts_df = stored_df.groupBy("sentiment").agg(
        count("*").alias("rows_stored")
    )
    return (
        read_counts_df.unionByName(stored_counts_df, allowMissingColumns=True)
        .fillna(0, ["records_read", "rows_stored"])
        .groupBy("sentiment")
        .agg(
            F.sum("records_read").alias("records_read"),
            F.sum("rows_stored").alias("rows_stored"),
        )
    )
