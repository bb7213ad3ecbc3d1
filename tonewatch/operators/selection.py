"""Exact order statistics (k-th smallest values) of a column, computed without sorting it.

Each pass builds a histogram of up to a few thousand equal-width buckets per candidate range, and
the next pass refines only the buckets that contain a requested rank. Only bucket statistics are
shuffled or collected, and a trillion uniformly distributed values take four passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, try_divide, when

from tonewatch.session import create_local_dataframe

BUCKETS_PER_RANGE = 4096
BUCKETS_PER_PASS = 2**18


class ValueRange(NamedTuple):
    """An inclusive range of values from `low` to `high` in one series."""

    series: str
    low: float
    high: float


class Bucket(NamedTuple):
    """A histogram bucket with its observed minimum, maximum and value count."""

    low: float
    high: float
    size: int


class OrderStatistic(NamedTuple):
    """The value at a given rank.

    `place_among_equals` is its zero-based index among ties, or None if no tied values follow it.
    """

    value: float
    place_among_equals: int | None


class Selection(NamedTuple):
    """The size of a series and its requested order statistics, keyed by rank."""

    size: int
    at: dict[int, OrderStatistic]


def select_order_statistics(
    values: DataFrame,
    bounds: Mapping[str, tuple[float, float]],
    get_ranks: Callable[[int], Iterable[int]],
) -> dict[str, Selection]:
    """Find the values at the requested zero-based ranks of each series.

    `values` has a `series` name and a double `value`; `bounds` gives inclusive bounds for each
    series. `get_ranks` maps the size of a series to the ranks to select.
    """
    initial_ranges = [ValueRange(series, *limits) for series, limits in bounds.items()]
    histograms = _compute_histograms(values, initial_ranges)
    selections, searches = {}, []
    for value_range in initial_ranges:
        size = sum(bucket.size for bucket in histograms[value_range])
        selections[value_range.series] = Selection(size, {})
        searches += [
            (rank, value_range, rank) for rank in get_ranks(size) if 0 <= rank < size
        ]

    while searches:
        next_searches = []
        for rank, value_range, offset in searches:
            bucket, offset = _bucket_at(histograms[value_range], offset)
            if offset == bucket.size - 1:
                selections[value_range.series].at[rank] = OrderStatistic(
                    bucket.high, None
                )
            elif bucket.low == bucket.high:
                selections[value_range.series].at[rank] = OrderStatistic(
                    bucket.high, offset
                )
            else:
                next_searches.append(
                    (
                        rank,
                        ValueRange(value_range.series, bucket.low, bucket.high),
                        offset,
                    )
                )
        searches = next_searches
        histograms = _compute_histograms(
            values, list({value_range for _, value_range, _ in searches})
        )
    return selections


def _bucket_at(buckets: list[Bucket], offset: int) -> tuple[Bucket, int]:
    """Return the bucket containing the value at `offset`, and that value's offset within it."""
    for bucket in buckets:
        if offset < bucket.size:
            return bucket, offset
        offset -= bucket.size
    raise RuntimeError("The input changed between two passes over it")


def _compute_histograms(
    values: DataFrame, ranges: list[ValueRange]
) -> dict[ValueRange, list[Bucket]]:
    """Compute the sorted, non-empty buckets of every range in a single pass over the values."""
    histograms = defaultdict(list)
    if not ranges:
        return histograms
    range_rows = [(index, *value_range) for index, value_range in enumerate(ranges)]
    ranges_df = create_local_dataframe(
        values.sparkSession,
        range_rows,
        "span int, series string, low double, high double",
    )
    value = col("value")
    low = col("low")
    high = col("high")
    num_buckets = max(16, min(BUCKETS_PER_RANGE, BUCKETS_PER_PASS // len(ranges)))
    # Halving prevents overflow. Endpoints get their own buckets, so every pass narrows the range.
    interior_bucket_id = floor(
        try_divide(value / 2 - low / 2, high / 2 - low / 2) * num_buckets
    )
    bucket_id = (
        when(value == low, -1).when(value == high, -2).otherwise(interior_bucket_id)
    )
    bucket_stats = (
        values.join(broadcast(ranges_df), "series")
        .filter(value.between(low, high))
        .groupBy("span", bucket_id.alias("bucket"))
        .agg(F.min(value), F.max(value), count("*"))
        .drop("bucket")
        .toArrow()
    )
    for index, *stats in sorted(zip(*bucket_stats.to_pydict().values())):
        histograms[ranges[index]].append(Bucket(*stats))
    return histograms
