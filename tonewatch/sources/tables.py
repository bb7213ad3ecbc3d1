"""Tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new subdirectory, which becomes visible only once a numbered entry in the
table's commit log references it. Nothing is overwritten or deleted, so readers see a consistent
snapshot, and a job can replace a table with rows computed from that same table. Each table
supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tonewatch.functions.columns import quoted
from tonewatch.session import create_local_dataframe
from tonewatch.sources import storage

SUBFOLDER_PATTERN = re.compile(r"\d{10}-[0-9a-f]{32}")
PARTITION_COLUMN = "_part"
MAX_FOLDERS = 16
COMPACTED_FILE_BYTES = 128 * 2**20


class StreamBatch(NamedTuple):
    """A micro-batch identifier: the streaming query ID and the batch ID."""

    stream: str
    number: int


@dataclass
class TableSnapshot:
    """A commit log entry: active subdirectories, their byte sizes and each stream's last batch."""

    writes: int = 0
    replaced: bool = False
    file_format: str = "parquet"
    columns: list[dict] = field(default_factory=list)
    folders: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A directory-backed table with atomic replace and append operations.

    With a `schema`, a table that was never written reads as empty. `partition` is a SQL
    expression to partition by, which must evaluate to a single word or a date. `base` loads the
    table's initial rows, which are included until the table is first replaced.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    file_format: str = "parquet"
    partition: str | None = None
    base: Callable[[], DataFrame | None] | None = None

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally pruned to the given partitions."""
        snapshot = self.state()
        base_df = (
            self.base()
            if self.base and not snapshot.replaced and partitions is None
            else None
        )
        if snapshot.writes:
            rows = self._load(snapshot, snapshot.folders, self.schema, partitions)
            return (
                rows
                if base_df is None
                else base_df.unionByName(rows, allowMissingColumns=True)
            )
        if base_df is None and self.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return (
            create_local_dataframe(self.spark, [], self.schema)
            if base_df is None
            else base_df
        )

    def replace(self, rows: DataFrame) -> str:
        """Replace the table's contents with `rows` and return the new subdirectory's path."""
        return self.publish(
            self._saver(rows, self.file_format), _merge_schema([], rows)
        )

    def publish(self, save: Callable[[str], None], columns: Iterable[dict] = ()) -> str:
        """Write a new subdirectory with `save` and commit it as the table's entire contents."""
        previous = self.state()
        snapshot = TableSnapshot(
            previous.writes, True, self.file_format, list(columns), {}, previous.batches
        )
        folder = self._add_folder(snapshot, save)
        self._commit(snapshot)
        return folder

    def append(
        self,
        rows: DataFrame,
        batch: StreamBatch | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append rows, skipping an already committed micro-batch that is replayed after a restart.

        Above `MAX_FOLDERS`, the newest subdirectories are compacted, with `compact` applied to
        their rows. An older one is included only once the newer ones together reach its size, so
        each row is rewritten a logarithmic number of times.
        """
        snapshot = self.state()
        if batch and snapshot.batches.get(batch.stream, -1) >= batch.number:
            # The batch must still be executed to update the stream's state store.
            rows.write.format("noop").mode("append").save()
            return
        snapshot.file_format = (
            snapshot.file_format if snapshot.writes else self.file_format
        )
        snapshot.columns = _merge_schema(snapshot.columns, rows)
        snapshot.batches.update([batch] if batch else [])
        self._add_folder(snapshot, self._saver(rows, snapshot.file_format))

        names = list(snapshot.folders)
        sizes = list(snapshot.folders.values())
        candidate_indices = [
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        ]
        if len(names) > MAX_FOLDERS and candidate_indices:
            folders_to_compact = {
                name: snapshot.folders.pop(name)
                for name in names[candidate_indices[0] :]
            }
            num_files = 1 + sum(folders_to_compact.values()) // COMPACTED_FILE_BYTES
            compacted_df = compact(self._load(snapshot, folders_to_compact)).coalesce(
                num_files
            )
            self._add_folder(snapshot, self._saver(compacted_df, snapshot.file_format))
        self._commit(snapshot)

    def state(self) -> TableSnapshot:
        """Return the latest snapshot. Versions have no gaps, so no directory listing is needed."""

        def is_missing(number: int) -> bool:
            return not storage.exists(self.spark, self._entry(number))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not latest_version:
            return TableSnapshot()
        return TableSnapshot(
            **json.loads(storage.read_text(self.spark, self._entry(latest_version)))
        )

    def latest_folder(self) -> str:
        """Return the latest data subdirectory, or `path` itself if it is a data subdirectory."""
        if SUBFOLDER_PATTERN.fullmatch(self.path.rpartition("/")[2]):
            return self.path
        if not (names := list(self.state().folders)):
            raise FileNotFoundError(f"Nothing has been saved at {self.path}")
        return f"{self.path}/{names[-1]}"

    def superseded(self) -> list[str]:
        """List the subdirectories of replaced, compacted and aborted writes for later cleanup."""
        snapshot = self.state()
        names = filter(
            SUBFOLDER_PATTERN.fullmatch, storage.iter_child_names(self.spark, self.path)
        )
        unreferenced = (name for name in names if name not in snapshot.folders)
        return sorted(
            f"{self.path}/{name}"
            for name in unreferenced
            if int(name[:10]) <= snapshot.writes
        )

    def _load(
        self,
        snapshot: TableSnapshot,
        names: Iterable[str],
        schema: str | None = None,
        partitions: Iterable | None = None,
    ) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in names]
        if partitions is not None:
            paths = [
                f"{path}/{PARTITION_COLUMN}={value}"
                for value in partitions
                for path in paths
            ]
            paths = [path for path in paths if storage.exists(self.spark, path)]
        schema = schema or StructType.fromJson({"fields": snapshot.columns})
        return self.spark.read.load(
            paths, snapshot.file_format, schema, recursiveFileLookup=True
        )

    def _saver(self, rows: DataFrame, file_format: str) -> Callable[[str], None]:
        if self.partition is None:
            return rows.write.format(file_format).save
        partitioned_df = rows.withColumn(PARTITION_COLUMN, expr(self.partition))
        return (
            partitioned_df.write.partitionBy(PARTITION_COLUMN).format(file_format).save
        )

    def _add_folder(self, snapshot: TableSnapshot, save: Callable[[str], None]) -> str:
        name = f"{snapshot.writes + 1:010d}-{uuid.uuid4().hex}"
        save(folder := f"{self.path}/{name}")
        snapshot.folders[name] = storage.get_total_bytes(self.spark, folder)
        return folder

    def _commit(self, snapshot: TableSnapshot) -> None:
        snapshot.writes += 1
        storage.create_text_file(
            self.spark, self._entry(snapshot.writes), json.dumps(asdict(snapshot))
        )

    def _entry(self, number: int) -> str:
        return f"{self.path}/_log/{number:010d}"


@dataclass(frozen=True)
class Warehouse:
    """A directory of named tables.

    A table's initial rows come from the plain `<name>.parquet` in the directory, falling back to
    the session catalog table of that name, if any. Jobs append to those rows or replace them.
    """

    spark: SparkSession
    root: str
    use_catalog: bool = True

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch storage."""
        return cls(spark, storage.scratch_folder(spark, purpose), use_catalog=False)

    def path(self, name: str) -> str:
        """Return the path of the named table, model or directory."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self, name: str, schema: str | None = None, **options: str | None
    ) -> Table:
        """Return a handle to the named table. `options` sets its `file_format` and `partition`."""
        return Table(
            self.spark,
            self.path(name),
            schema,
            base=lambda: self._base(name),
            **options,
        )

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the named table. Raise `FileNotFoundError` if it does not exist."""
        table = self.table(name, schema)
        rows = table.read() if table.state().writes else self._base(name, schema)
        if rows is None:
            raise FileNotFoundError(
                f"There is no table {name!r} in {self.root} or in the catalog"
            )
        return rows

    def read_texts(self, name: str) -> DataFrame:
        """Read a table, repartitioning a small scan to parallelize expensive per-row work."""
        return storage.repartition_small_scan(self.read(name))

    def _base(self, name: str, schema: str | None = None) -> DataFrame | None:
        if storage.exists(self.spark, parquet_path := self.path(f"{name}.parquet")):
            return self.spark.read.load(parquet_path, "parquet", schema)
        identifier = ".".join(map(quoted, name.split(".")))
        in_catalog = self.use_catalog and self.spark.catalog.tableExists(identifier)
        return self.spark.table(identifier) if in_catalog else None


def _merge_schema(columns: list[dict], rows: DataFrame) -> list[dict]:
    """Return `columns` followed by any new columns in `rows`. Type changes raise `ValueError`."""
    columns_by_name = {column["name"]: column for column in columns}
    for column in rows.schema.toNullable().jsonValue()["fields"]:
        if (
            stored_type := columns_by_name.setdefault(column["name"], column)["type"]
        ) != column["type"]:
            raise ValueError(
                f"Column {column['name']!r} is {stored_type}, not {column['type']}"
            )
    return list(columns_by_name.values())
