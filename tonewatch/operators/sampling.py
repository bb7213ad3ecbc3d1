"""Deterministic, exact-size sampling and train/test splits.

Each row gets a pseudo-random position by hashing the seed and its key. A sample consists of the
rows up to a cutoff position, so it is independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    least,
    lit,
    md5,
    regexp_extract,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from tonewatch.functions.columns import named, require_columns
from tonewatch.operators.lookup import lookup_join
from tonewatch.operators.selection import select_order_statistics
from tonewatch.sources.storage import cached, materialize, repartition_small_scan

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2
TRAIN, TEST = "train", "test"

# Positions must be exactly representable as doubles.
POSITION_BITS = 52
COPIES_PER_TASK = 100_000
# Maximum sample size for a single-task sort; larger samples use histogram-based selection.
MAX_SORTED_ROWS = 200_000


@dataclass(frozen=True)
class Split:
    """A train/test split: rows labeled with `split_name`, and the row count of each set."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(col("split_name") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter(col("split_name") == TEST)


def split_rows(
    df: DataFrame,
    key: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Hold out exactly `test_share` of the rows, rounded up, without stratification.

    The test set is the first rows ordered by the MD5 digest of '<seed>:<key>' and then by key, so
    other systems can reproduce it. The key must be unique and non-null. For duplicate IDs, use a
    struct key: its first field is hashed, and the remaining fields only break ties.
    """
    require_columns(df, key)
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")

    def get_test_size(rows: int) -> int:
        return math.ceil(Fraction(str(test_share)) * rows)

    key_fields = getattr(df.schema[key].dataType, "names", ())
    key_cols = [named(key)[name] for name in key_fields] or [named(key)]
    digest = md5(concat(lit(f"{seed}:"), key_cols[0].cast("string")))
    position = conv(substring(digest, 1, POSITION_BITS // 4), 16, 10).cast("bigint")
    is_test, row_count = _build_top_n_filter(
        df, position, [digest, *key_cols], get_test_size
    )
    split_df = df.withColumn("split_name", when(is_test, TEST).otherwise(TRAIN))
    return Split(
        split_df, row_count - get_test_size(row_count), get_test_size(row_count)
    )


def sample_by_key(
    df: DataFrame, keys: list[str], size: int, seed: int, rows: int | None = None
) -> DataFrame:
    """Sample exactly `size` rows, or all if there are fewer, from a table with a unique key.

    Pass the row count as `rows`, if known, to avoid a count. It is used to prefilter candidates,
    oversampling by ten standard deviations, and only those candidates are shuffled. The
    probability of retaining too few is below 1e-20.
    """
    require_columns(df, *keys)
    if size < 0:
        raise ValueError(f"The sample size must not be negative, but is {size}")
    rows = df.count() if rows is None else rows
    if rows <= size:
        return df
    key_cols = [named(key) for key in keys]
    position = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - POSITION_BITS)
    fraction = min(1.0, (size + 10 * math.sqrt(size) + 100) / rows)
    candidates_df = df.filter(position < math.ceil(fraction * 2**POSITION_BITS))
    if size <= MAX_SORTED_ROWS:
        return candidates_df.orderBy(position, *key_cols).limit(size)
    candidates_df = materialize(candidates_df)
    return candidates_df.filter(
        _build_top_n_filter(candidates_df, position, key_cols, lambda _: size)[0]
    )


def sample_by_file_position(
    df: DataFrame, columns: list[str], size: int, seed: int
) -> DataFrame:
    """Sample `columns` from exactly `size` rows, or all if there are fewer, without a key.

    Rows from a Parquet scan are identified by file path and row index, which requires no
    shuffle. Other DataFrames fall back to `sample_records`.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        # Include partition directories, since a task writes the same file name to each of them.
        relative_path = regexp_extract(
            metadata["file_path"], "(?:/[^/]*=[^/]*)*/[^/]*$", 0
        )
        key = struct(relative_path, metadata["row_index"])
        keyed_df = df.select(*map(named, columns), key.alias("_key"))
    except AnalysisException:
        return sample_records(df.select(*map(named, columns)), size, seed)
    return sample_by_key(keyed_df, ["_key"], size, seed).drop("_key")


def sample_records(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows, or all if there are fewer, from a table without a key.

    Duplicate rows are sampled individually, regardless of partitioning. This shuffles all
    fingerprints, but full rows are shuffled only for the sampled fingerprints.
    """
    fingerprint = _fingerprint(df)
    hashed_df = df.withColumns(fingerprint)
    keys = list(fingerprint)
    row_keys_df = _replicate_rows(
        materialize(hashed_df.groupBy(keys).agg(count("*").alias("_copies")))
    )
    sampled_keys_df = sample_by_key(row_keys_df, [*keys, "_copy"], size, seed)
    sample_counts_df = sampled_keys_df.groupBy(keys).agg(count("*").alias("_copies"))
    distinct_df = materialize(
        lookup_join(hashed_df, sample_counts_df, keys, "_copies").drop(*keys).distinct()
    )
    return _replicate_rows(distinct_df).drop("_copy")


def with_derived_key(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique, deterministic surrogate key from each row's fingerprint and duplicate index."""
    counts_df = df.groupBy(*map(named, df.columns)).agg(count("*").alias("_copies"))
    key = concat_ws(":", *_fingerprint(df).values(), "_copy")
    return (
        _replicate_rows(repartition_small_scan(materialize(counts_df)))
        .withColumn(output_col, key)
        .drop("_copy")
    )


def _build_top_n_filter(
    df: DataFrame,
    position: Column,
    tiebreakers: list[Column],
    get_limit: Callable[[int], int],
) -> tuple[Column, int]:
    """Return a predicate for exactly the first `get_limit(row_count)` rows, and the row count."""
    series = lit("position").alias("series")
    with cached(
        df.select(series, position.cast("double").alias("value"))
    ) as positions_df:
        selection = select_order_statistics(
            positions_df,
            {"position": (0.0, 2.0**POSITION_BITS)},
            lambda rows: [get_limit(rows) - 1] if get_limit(rows) < rows else [],
        )["position"]
    if not selection.at:
        return lit(get_limit(selection.size) > 0), selection.size

    (cutoff_stat,) = selection.at.values()
    cutoff = int(cutoff_stat.value)
    if cutoff_stat.place_among_equals is None:
        return position <= cutoff, selection.size
    ties_df = df.filter(position == cutoff).orderBy(*tiebreakers).select(*tiebreakers)
    cutoff_row = ties_df.offset(cutoff_stat.place_among_equals).first()
    return (
        _literal_struct([position, *tiebreakers])
        <= _literal_struct([cutoff, *cutoff_row]),
        selection.size,
    )


def _literal_struct(values: list) -> Column:
    return struct(
        *(lit(value).alias(f"_{index}") for index, value in enumerate(values))
    )


def _fingerprint(df: DataFrame) -> dict[str, Column]:
    """Build a 128-bit row hash. Null indicators are included because xxhash64 skips nulls."""
    values = [named(name) for name in df.columns]
    hash_inputs = [*values, *(value.isNull() for value in values)]
    return {
        f"_fingerprint_{salt}": xxhash64(lit(salt), *hash_inputs) for salt in (1, 2)
    }


def _replicate_rows(counts_df: DataFrame) -> DataFrame:
    """Repeat each row `_copies` times, indexed from 0 in `_copy`, splitting skewed rows across tasks."""
    last_index = col("_copies") - 1
    chunk_starts = explode(sequence(lit(0), last_index, lit(COPIES_PER_TASK)))
    non_skewed_df = counts_df.filter(last_index < COPIES_PER_TASK).withColumn(
        "_start", lit(0)
    )
    skewed_df = counts_df.filter(last_index >= COPIES_PER_TASK).withColumn(
        "_start", chunk_starts
    )
    num_partitions = counts_df.sparkSession.sparkContext.defaultParallelism
    copy_indices = sequence(
        "_start", least(col("_start") + COPIES_PER_TASK - 1, last_index)
    )
    return (
        non_skewed_df.unionByName(skewed_df.repartition(num_partitions))
        .withColumn("_copy", explode(copy_indices))
        .drop("_copies", "_start")
    )
