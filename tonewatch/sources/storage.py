"""Shared scratch storage and file system helpers that the DataFrame API does not provide."""

from __future__ import annotations

import math
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
PARTITION_BYTES = 64 * 2**20


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return True in local mode, where all tasks share this machine's disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, defaulting to a temporary one in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tonewatch-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Write checkpoints to a temporary directory that is deleted on exit.

    DataFrames created in the block are unusable after it, so write or collect results inside it.
    """
    root = get_checkpoint_dir(spark)
    previous_dir = spark.sparkContext.getCheckpointDir()
    file_system, temp_dir = _resolve_hadoop_path(
        spark, scratch_folder(spark, "checkpoints")
    )
    spark.sparkContext.setCheckpointDir(temp_dir.toString())
    try:
        yield
    finally:
        spark.sparkContext.setCheckpointDir(
            posixpath.dirname(previous_dir) if previous_dir else root
        )
        file_system.delete(temp_dir, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost partitions are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Large scans are never shuffled.

    A file with few row groups yields empty splits, so when there is about one split per core,
    only non-empty splits are counted.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_splits = scan_df.rdd.getNumPartitions()
    if num_cores / 2 < num_splits <= num_cores + 1:
        num_splits = scan_df.select(spark_partition_id()).distinct().count()
    return scan_df.repartition(num_cores) if num_splits <= num_cores / 2 else scan_df


def repartition_if_oversized(frame: DataFrame, row_bytes: Column) -> DataFrame:
    """Repartition evenly if any partition's estimated size exceeds `PARTITION_BYTES`.

    Spark sizes scan partitions by compressed file size, which can be far less than what model
    fitting caches and reads on every iteration. `row_bytes` estimates that expanded size per row.
    A DataFrame within the limit is returned unchanged.
    """
    return plan_bounded_partitions(frame, row_bytes)[0]


def plan_bounded_partitions(
    frame: DataFrame, row_bytes: Column
) -> tuple[DataFrame, int]:
    """Return the result of `repartition_if_oversized` and the maximum partitions per task.

    Spark coalesces partitions regardless of size, so each is assumed to be as big as the largest.
    """
    sizes_df = frame.groupBy(spark_partition_id()).agg(F.sum(row_bytes).alias("bytes"))
    total_bytes, max_bytes = sizes_df.agg(F.sum("bytes"), F.max("bytes")).first()
    if not total_bytes or max_bytes <= PARTITION_BYTES:
        return frame, math.floor(PARTITION_BYTES / (max_bytes or 1))
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    num_tasks = math.ceil(total_bytes / PARTITION_BYTES)
    return frame.repartition(num_cores * math.ceil(num_tasks / num_cores)), 1


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True if the path is a single file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def iter_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the entry names of a directory, if it exists, in arbitrary order."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory and its parents if missing, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another writer has created {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path`, which support every scheme Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
