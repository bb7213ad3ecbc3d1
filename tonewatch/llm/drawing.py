"""Hash-based sampling and splitting: bounded training samples and balanced shards."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tonewatch.functions.columns import named, require_columns

HASH_RANGE = 2**62


def hash_sample(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    total_rows: int,
    salt: str = "sample",
) -> DataFrame:
    """Sample at most `max_rows` of the `total_rows` in `df`, taking the lowest key hashes.

    A pre-filter keeps slightly more rows than needed, so the rest are never sorted or shuffled.
    """
    if total_rows <= max_rows:
        return df
    key_hash = pmod(xxhash64(lit(salt), *keys), lit(HASH_RANGE))
    fraction = min(1.0, (max_rows + 6 * math.sqrt(max_rows) + 20) / total_rows)
    return (
        df.filter(key_hash < int(fraction * HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return at most `max_rows` training rows (id, label, text), one per id.

    Labels other than 0 and 1, labels with a null id and ids with conflicting labels are dropped.
    Null text is treated as empty. If an id has several texts, the last in sort order is used.
    """
    require_columns(documents, id_column, text_column)
    require_columns(labels, id_column, label_column)
    valid_labels = (
        labels.select(
            named(id_column).alias("id"), named(label_column).cast("int").alias("mark")
        )
        .filter(col("id").isNotNull() & col("mark").isin(0, 1))
        .groupBy("id")
        .agg(F.min("mark").alias("label"), F.max("mark").alias("highest"))
        .filter(col("label") == col("highest"))
    )
    sampled_labels = hash_sample(valid_labels, ["id"], max_rows, valid_labels.count())
    text = coalesce(named(text_column), lit(""))
    return (
        documents.select(named(id_column).alias("id"), text.alias("text"))
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` if it would leave at least half the cores idle, without the RDD API."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    nonempty_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(parallelism) if nonempty_partitions <= parallelism / 2 else df


def with_split_key(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: int
) -> tuple[DataFrame, int]:
    """Add a `lot` column for splitting rows evenly by modulo, and also return the row count.

    By default `lot` is a hash of the keys, so it does not depend on input partitioning. If any
    key has more than `max_rows_per_key` rows, it hashes the row's position in its sorted partition
    instead, which spreads out skewed keys and stays deterministic across task retries.
    """
    split_key = xxhash64(*keys)
    row_count, max_key_count = (
        df.groupBy(split_key).count().agg(F.sum("count"), F.max("count")).first()
    )
    if (max_key_count or 0) > max_rows_per_key:
        df = df.sortWithinPartitions(*map(named, df.columns))
        split_key = xxhash64(monotonically_increasing_id())
    return df.withColumn("lot", split_key), row_count or 0
