"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse
from urllib.request import url2pathname

from pyspark.sql import DataFrame, SparkSession

from tonewatch.sources import storage

JDBC_URL_KEY = "spark.tonewatch.jdbc.url"
JDBC_TABLE_KEY = "spark.tonewatch.jdbc.table"

JDBC_BATCH_SIZE = 5000
MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database client with a limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a client from the JDBC URL in the session config.

        In local mode, fall back to an embedded Derby database in scratch space if no URL is set.
        Embedded Derby is only visible to its own process, so a cluster always needs the URL.
        """
        if url := spark.conf.get(JDBC_URL_KEY, None):
            return cls(spark, url)
        if not storage.runs_in_one_process(spark):
            raise RuntimeError(
                f"Set {JDBC_URL_KEY} to a database that every executor can reach"
            )
        uri = storage.make_folder(spark, storage.scratch_folder(spark, "database"))
        folder = url2pathname(urlparse(uri).path)
        spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
        return cls(spark, f"jdbc:derby:{folder}/data;create=true", connections=2)

    def replace_table(self, table: str, df: DataFrame, key: str | None = None) -> None:
        """Overwrite the table's data and schema, and create an index on `key` if given.

        Each task commits its own transaction. If its executor is lost just after the commit, the
        retry inserts duplicates, so the row count is verified and the table rewritten on mismatch.
        """
        expected_count = df.count()
        writer = df.write.options(
            numPartitions=self.connections, batchsize=JDBC_BATCH_SIZE
        )
        for _ in range(MAX_WRITE_ATTEMPTS):
            writer.jdbc(self.url, table, "overwrite", dict(self.properties))
            if (actual_count := self.count_rows(table)) == expected_count:
                break
        else:
            raise RuntimeError(
                f"Table {table} holds {actual_count} rows instead of {expected_count}"
            )
        if key:
            self._execute(
                f"CREATE INDEX by_key_{uuid.uuid4().hex[:16]} ON {table} ({_quote_identifier(key)})"
            )

    def count_rows(self, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        return self._read(f"(SELECT COUNT(*) AS total FROM {table}) counted").first()[0]

    def read_table(self, table: str, key: str) -> DataFrame:
        """Read a table in evenly sized range partitions on an integer `key`, which should be indexed.

        Partition bounds are quantiles found in one index scan, so gaps in the keys cause no skew.
        """
        column, bounds = _quote_identifier(key), []
        rows_per_partition = self.count_rows(table) // self.connections
        for _ in range(self.connections - 1):
            predicate = (
                f"{column} > {bounds[-1]}" if bounds else f"{column} IS NOT NULL"
            )
            bound_row = self._read(
                f"(SELECT {column} FROM {table} WHERE {predicate} ORDER BY {column} "
                f"OFFSET {rows_per_partition} ROWS FETCH NEXT 1 ROW ONLY) bound"
            ).first()
            if bound_row is None:
                break
            bounds.append(bound_row[0])
        if not bounds:
            return self._read(table)
        range_predicates = [
            f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)
        ]
        edge_predicates = [
            f"{column} <= {bounds[0]}",
            f"{column} > {bounds[-1]}",
            f"{column} IS NULL",
        ]
        return self._read(table, range_predicates + edge_predicates)

    def _execute(self, statement: str) -> None:
        properties = self.spark._jvm.java.util.Properties()
        properties.update(self.properties)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    def _read(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {"fetchsize": str(JDBC_BATCH_SIZE), **self.properties}
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'
