"""Helpers for `foreachBatch` table sinks, including a keyed table that supports upserts."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.columns import named
from tonewatch.operators.ranking import max_row_per_key
from tonewatch.session import create_local_dataframe, session_settings
from tonewatch.sources.storage import read_text, runs_in_one_process
from tonewatch.sources.tables import StreamBatch, Table, Warehouse

VERSION_COLUMN = "_version"

# State never expires, so use RocksDB to keep it on disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by micro-batch upserts.

    An upsert appends only its batch. Reads deduplicate by key, keeping the row with the highest
    `precedence` values and breaking ties by the latest write. Superseded rows are dropped during
    compaction. Columns prefixed with `_` are internal to the writer.
    """

    changes: Table
    keys: Sequence[str]
    precedence: Sequence[str] = ()

    @classmethod
    def like(
        cls,
        df: DataFrame,
        output: Warehouse,
        name: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        partition: str | None = None,
    ) -> KeyedTable:
        """Return the named table with the schema of `df`. `partition` must derive from the keys."""
        return cls(
            get_table_like(_with_version(df, 0), output, name, partition),
            keys,
            precedence,
        )

    def read(self) -> DataFrame:
        """Read the current row for each key, excluding internal columns."""
        df = self.stored()
        return df.drop(*(name for name in df.columns if name.startswith("_")))

    def stored(self, partitions: Iterable | None = None) -> DataFrame:
        """Read current rows with internal columns, optionally pruned to the given partitions."""
        return self._winners(self.changes.read(partitions))

    def upsert(self, df: DataFrame, batch: StreamBatch) -> None:
        """Insert or replace rows, at most one per key. Replaying a batch is a no-op."""
        if self.changes.partition:
            # A live batch usually falls in one partition, so also hash by key for parallelism.
            df = df.repartition(expr(self.changes.partition), *map(named, self.keys))
        self.changes.append(
            _with_version(df, self.changes.state().writes), batch, self._winners
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return max_row_per_key(df, self.keys, [*self.precedence, VERSION_COLUMN])


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and its target table."""

    query: StreamingQuery
    table: Table | KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with the stream's schema, for deriving table schemas."""
    return create_local_dataframe(
        stream_df.sparkSession, [], stream_df.schema.toNullable().toDDL()
    )


def get_table_like(
    df: DataFrame, output: Warehouse, name: str, partition: str | None = None
) -> Table:
    """Return the named table with the schema of `df`. It reads as empty before the first batch."""
    return output.table(name, df.schema.toNullable().toDDL(), partition=partition)


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, StreamBatch], None],
    output: Warehouse,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `write_batch`.

    With a trigger `interval` such as '1 minute' the query keeps running; without one it stops
    after processing all available data. The checkpoint is stored alongside the output tables, so
    a restarted query resumes where it left off.
    """
    checkpoint_dir = output.path(f"_progress/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(read_text(output.spark, f"{checkpoint_dir}/metadata"))[
            "id"
        ]
        write_batch(batch_df, StreamBatch(stream_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with session_settings(output.spark, _get_state_store_defaults(output.spark)):
        return writer.start(checkpointLocation=checkpoint_dir)


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return default settings for stateful streams. Values set on the session take precedence."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if runs_in_one_process(spark):
        # Each partition opens a state store and is never coalesced; 200 is too many for one host.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn(VERSION_COLUMN, lit(version).cast("bigint"))
