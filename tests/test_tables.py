from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
)

from tests.compare import assert_same_rows, collect_sorted_rows
from tonewatch.session import session_settings
from tonewatch.sources import storage, tables
from tonewatch.sources.database import JDBC_URL_KEY, Database
from tonewatch.sources.tables import StreamBatch, Warehouse
from tonewatch.streaming.sinks import KeyedTable


def test_replace_and_append(frame, warehouse):
    table = warehouse.table("t", "n int")
    assert table.read().count() == 0
    table.append(frame([(1,)], "n int"))
    table.append(frame([(1,)], "n int"))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", col("n") + 1))
    table.append(frame([(9,)], "n int"))
    assert collect_sorted_rows(warehouse.read("t")) == [(2,), (2,), (9,)]
    assert collect_sorted_rows(snapshot_df) == [(1,), (1,)]


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))

    def fail_before_commit(output_dir):
        spark.range(5).write.parquet(output_dir)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.publish(fail_before_commit)
    assert table.read().count() == 2
    table.replace(spark.range(3))
    assert table.read().count() == 3
    assert (
        len(table.superseded()) >= 2 and table.latest_folder() not in table.superseded()
    )


def test_batch_replay_is_idempotent_per_stream(spark, warehouse):
    table = warehouse.table("t")
    for batch in [("a", 0), ("b", 0), ("a", 1), ("b", 0), ("a", 1)]:
        table.append(spark.range(2), StreamBatch(*batch))
    assert table.read().count() == 6


def test_upserts_survive_compaction_and_replay(frame, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    table = KeyedTable(
        warehouse.table("t", partition="key IS NULL"), ["key"], ["edited"]
    )
    batches = [
        [("a", 5, "new"), (None, 1, "x")],
        [("a", 2, "late")],
        [(None, 1, "a")],
        [],
        [],
    ]
    for batch_id in (0, 1, 2, 2, 3, 4):
        batch_df = frame(batches[batch_id], "key string, edited int, value string")
        table.upsert(batch_df, StreamBatch("stream", batch_id))
    assert_same_rows(table.read(), [("a", 5, "new"), (None, 1, "a")])
    assert len(table.changes.state().folders) == 2 and table.changes.read().count() == 2


def test_upsert_writes_large_partition_with_multiple_tasks(spark, warehouse):
    df = spark.range(20_000).selectExpr(
        "DATE'2025-02-03' AS day", "md5(string(id)) AS word"
    )
    table = KeyedTable.like(df, warehouse, "t", ["day", "word"], partition="day")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        table.upsert(df, StreamBatch("stream", 0))
    assert len(table.changes.read().inputFiles()) > 1
    assert table.stored(["2025-02-03"]).count() == 20_000


def test_small_appends_are_compacted_without_rewriting_large_base(spark, warehouse):
    table = warehouse.table("t")
    base_dir = table.replace(spark.range(100, 100_000).withColumn("extra", lit("kept")))
    for i in range(100):
        table.append(spark.range(i, i + 1, 1, 1))
    df = warehouse.read("t")
    data_dirs = {Path(file).parent.name for file in df.inputFiles()}
    assert len(data_dirs) <= tables.MAX_FOLDERS and Path(base_dir).name in data_dirs
    assert df.agg(count("*"), count_distinct("id"), count("extra")).first() == (
        100_000,
        100_000,
        99_900,
    )
    with pytest.raises(ValueError, match="'id' is long, not string"):
        table.append(spark.range(1).select(lit("x").alias("id")))


def test_appends_extend_catalog_table_until_replaced(spark, warehouse):
    spark.range(3).createTempView("in_the_catalog")
    try:
        for target_warehouse, expected in (
            (warehouse, 5),
            (Warehouse.scratch(spark, "test"), 2),
        ):
            target_warehouse.table("in_the_catalog").append(spark.range(2))
            assert target_warehouse.read("in_the_catalog").count() == expected
        warehouse.table("in_the_catalog").replace(spark.range(1))
        assert warehouse.read("in_the_catalog").count() == 1
    finally:
        spark.catalog.dropTempView("in_the_catalog")


def test_checkpoint_context_removes_only_its_own_checkpoints(spark):
    existing_df = storage.materialize(spark.range(3))
    with storage.temporary_checkpoints(spark):
        storage.materialize(spark.range(3))
        temp_checkpoint_dir = spark.sparkContext.getCheckpointDir()
        assert storage.get_total_bytes(spark, temp_checkpoint_dir) > 0
    assert not storage.exists(spark, temp_checkpoint_dir)
    assert existing_df.count() == storage.materialize(spark.range(3)).count() == 3


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="no table 'nothing'"):
        warehouse.read("nothing")


def test_scratch_folders_are_unique_and_under_session_checkpoint_dir(spark):
    root = spark.conf.get(
        storage.CHECKPOINT_DIR_KEY, None
    ) or storage.get_checkpoint_dir(spark)
    first, second = (storage.scratch_folder(spark, "job") for _ in range(2))
    assert first != second and Path(first).parent == Path(second).parent == Path(root)


def test_jdbc_replace_overwrites_schema_and_data(spark, frame):
    database = Database.from_settings(spark)
    database.replace_table("t", spark.range(3))
    rows = [(-(2**63), None), (None, ""), (2**63 - 1, " É😀\n"), (4, "x" * 100_000)]
    for _ in range(2):
        database.replace_table("t", frame(rows, "key bigint, text string"))
    with session_settings(spark, {JDBC_URL_KEY: database.url}):
        assert_same_rows(Database.from_settings(spark).read_table("t", "key"), rows)


def test_jdbc_read_balances_partitions_despite_key_gaps(spark):
    database = replace(Database.from_settings(spark), connections=4)
    database.replace_table(
        "t", spark.range(1000).selectExpr("id * id * id AS id"), key="id"
    )
    partition_sizes = (
        database.read_table("t", "id").groupBy(spark_partition_id()).count().collect()
    )
    assert sorted(size for _, size in partition_sizes) == [247, 251, 251, 251]


def test_jdbc_replace_recovers_from_task_retry_duplicates(spark, monkeypatch):
    database = Database.from_settings(spark)
    original_count_rows = Database.count_rows
    retried_tables = []

    def count_after_simulated_retry(self, name):
        if not retried_tables:
            retried_tables.append(name)
            spark.range(2).write.jdbc(self.url, name, "append")
        return original_count_rows(self, name)

    monkeypatch.setattr(Database, "count_rows", count_after_simulated_retry)
    database.replace_table("t", spark.range(5))
    assert collect_sorted_rows(database.read_table("t", "id")) == [
        (n,) for n in range(5)
    ]


def test_jdbc_url_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "runs_in_one_process", lambda _: False)
    with pytest.raises(RuntimeError, match=JDBC_URL_KEY):
        Database.from_settings(spark)
