"""Helpers for running vectorized Arrow and NumPy code on bounded chunks inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

CHUNK_BYTES = 2 * 2**20
BATCH_BYTES = 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], pa.Array]
Batches = Iterator[pa.RecordBatch]


def batch_bytes(spark: SparkSession) -> str:
    """Return the session's `BATCH_SETTING` value, or a default suited to full documents if unset.

    Spark's default lets a batch of texts or token ids reach 64 MB. Every task holds several
    off-heap copies of it, in the JVM and in its Python worker.
    """
    return spark.conf.get(BATCH_SETTING, None) or str(BATCH_BYTES)


def map_arrays(
    column: Column, kernel_factory: Callable[[], Kernel], return_type: str
) -> Column:
    """Apply a kernel, created once per task, to the Arrow batches of a column."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(kernel_factory(), batches)

    return _make_nondeterministic_udf(apply_kernel, return_type)(column)


def map_texts(
    text: Column, kernel_factory: Callable[[], Kernel], return_type: str
) -> Column:
    """Apply a kernel, created once per task, to full texts as UTF-8 bytes. Nulls become empty."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for start, stop in iter_chunk_bounds(texts):
                yield kernel(texts[start:stop])
        # Workers are reused across tasks, and their allocators would otherwise retain freed memory.
        del kernel
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return _make_nondeterministic_udf(apply_kernel, return_type)(
        coalesce(text, lit("")).cast("binary")
    )


def _make_nondeterministic_udf(
    func: Callable, return_type: str
) -> Callable[[Column], Column]:
    """Create a nondeterministic UDF so Spark does not inline it into every filter on its result."""
    return arrow_udf(func, return_type).asNondeterministic()


def iter_chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for chunks of about `CHUNK_BYTES` each, plus at most one longer text."""
    return iter_run_bounds(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // CHUNK_BYTES
    )


def iter_sorted_groups(batches: Batches, key_col: str) -> Iterator[tuple[int, Batches]]:
    """Stream groups from a partition sorted by an integer key, without buffering a whole group."""

    def iter_keyed_slices():
        for batch in batches:
            keys = batch[key_col].to_numpy()
            for start, stop in iter_run_bounds(keys):
                yield int(keys[start]), batch[start:stop]

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for each run of equal values."""
    return pairwise([*np.flatnonzero(changes(values)).tolist(), len(values)])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index `i` `counts[i]` times and return (indices, positions within each run)."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - lengths_to_offsets(counts)[indices]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets in that buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and byte offsets, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to the rows of a float64 matrix, zero-padded to `width`."""
    values = pc.list_flatten(lists).to_numpy().astype(np.float64)
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width))
    matrix[expand_counts(pc.list_value_length(lists).to_numpy())] = values
    return matrix
