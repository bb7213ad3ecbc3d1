"""Shared helpers for embedding operators: vector validation and bounded sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_max, array_min, coalesce, lit

from tonewatch.llm.batches import padded_matrix
from tonewatch.llm.drawing import hash_sample

MAX_SAMPLE_VALUES = 2**23


def is_valid_vector(vector: Column) -> Column:
    """Return false if a vector is null, empty or all zeros, or has a null or non-finite element."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    # NaN sorts above infinity, and array_contains returns null on no match if any element is null.
    is_finite = (max_value < math.inf) & ~array_contains(vector, -math.inf)
    return coalesce(is_finite & ((min_value != 0) | (max_value != 0)), lit(False))


def sample_matrix(
    df: DataFrame, keys: Sequence[str], max_rows: int, total_rows: int, width: int
) -> np.ndarray:
    """Collect a hash sample of the `vector` column as a matrix of sorted, distinct rows.

    The sample has at most `max_rows` rows and `MAX_SAMPLE_VALUES` elements (64 MB).
    """
    max_rows = max(1, min(max_rows, MAX_SAMPLE_VALUES // width))
    sample = hash_sample(df, keys, max_rows, total_rows).select("vector").toArrow()
    return np.unique(padded_matrix(sample["vector"], width), axis=0)
