from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tonewatch.sources.tables import Warehouse

# Names that collide with the operators' output and intermediate columns.
CLASHING_NAMES = (
    "id",
    "node",
    "root",
    "row",
    "rank",
    "score",
    "label",
    "vector",
    "copies",
    "host",
    "shard",
    "lot",
    "piece",
    "length",
    "offset",
    "tokens",
    "fingerprint",
    "component_id",
    "language",
    "votes",
    "kind",
    "found",
    "a.b",
)


@pytest.fixture
def cluttered(frame):
    """Return a factory like `frame` that adds extra columns to test for name collisions."""
    extra_columns = dict.fromkeys(CLASHING_NAMES, lit("clutter"))
    return lambda rows, schema: frame(rows, schema).withColumns(extra_columns)


@pytest.fixture(scope="session")
def odd_texts():
    """Return synthetic (doc_id, text) rows with null, blank and long text, duplicates and a null ID."""
    long_text = " ".join(f"word{i % 977} é{i}" for i in range(20_000))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, "Ünïcödé 😀 中文 \x00 text"),
        (6, long_text),
        (7, "the same row twice"),
        (7, "the same row twice"),
        (7, "the same id with quite another text"),
        (None, "a row without an id"),
        (-(2**63), "The same ROW twice"),
    ]


@pytest.fixture(scope="session")
def tables(spark, medium_dir):
    return Warehouse(spark, medium_dir)


@pytest.fixture(scope="session")
def large_tables(spark, large_dir):
    return Warehouse(spark, large_dir)
