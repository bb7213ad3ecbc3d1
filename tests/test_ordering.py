"""Tests for ranking, lookup joins, quantiles and outliers on skewed and extreme values."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests import made_up
from tests.compare import assert_same_rows, collect_sorted_rows
from tonewatch.operators import lookup, outliers, quantiles, ranking, selection
from tonewatch.plans import profiling
from tonewatch.session import session_settings


@pytest.fixture
def skewed_rows():
    rng = random.Random(0)
    return [
        (rng.choice(["hot", "hot", None, f"g{n % 40}"]), n % 7, n) for n in range(5000)
    ]


def expected_ranked_rows(rows):
    for group in {row[0] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda r: (-r[1], r[2])
        )
        yield from ((*row, rank) for rank, row in enumerate(group_rows, 1))


def test_row_numbers_for_groups_spanning_partitions(spark, frame, skewed_rows):
    df = frame(skewed_rows, "g string, value int, id int")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = ranking.with_row_number_in_group(
            df, "place", ["g"], [desc("value"), "id"]
        )
    assert_same_rows(ranked_df, expected_ranked_rows(skewed_rows))
    assert (
        ranked_df.filter("g = 'hot'").select(spark_partition_id()).distinct().count()
        > 2
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(frame, skewed_rows, count):
    df = frame(skewed_rows, "g string, value int, id int")
    top_df = ranking.top_n_per_group(df, "place", ["g"], [desc("value"), "id"], count)
    assert_same_rows(
        top_df, [row for row in expected_ranked_rows(skewed_rows) if row[-1] <= count]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_lookup_join_result_is_independent_of_broadcast_threshold(
    frame, skewed_rows, monkeypatch, how, max_broadcast_bytes
):
    monkeypatch.setattr(lookup, "HOT_GROUPS", 10)
    sizes = {"hot": 2500, None: 1250, "g1": 30, "unused": 1}
    df = frame(skewed_rows, "g string, value int, id int")
    lookup_df = frame(sizes.items(), "g string, size int")
    expected = [
        (*r, sizes.get(r[0])) for r in skewed_rows if how == "left" or r[0] in sizes
    ]
    assert_same_rows(
        lookup.lookup_join(df, lookup_df, ["g"], "size", how, max_broadcast_bytes),
        expected,
    )


@pytest.mark.parametrize("buckets", [16, 4096])
def test_exact_quartiles_match_numpy(frame, monkeypatch, buckets):
    monkeypatch.setattr(selection, "BUCKETS_PER_RANGE", buckets)
    rng, size = np.random.default_rng(0), 3002
    columns = {
        "heavy.tail": rng.lognormal(0, 6, size),
        "one_third_equal": np.where(rng.random(size) < 0.34, 0.5, rng.random(size)),
        "huge_range": np.append(rng.normal(size=size - 2), [-1.7e308, 1.7e308]),
        "adjacent": 1 + rng.integers(0, 9, size) * 2.0**-52,
        "tiny": rng.integers(-3, 4, size) * 5e-324,
        "gaps": np.where(rng.random(size) < 0.5, np.nan, rng.integers(0, 99, size)),
    }
    df = frame(
        zip(*columns.values()), ", ".join(f"`{name}` double" for name in columns)
    )
    for name, summary in quantiles.summarize(df, list(columns)).items():
        expected = np.nanquantile(columns[name], [0.25, 0.5, 0.75])
        actual = (summary.q1, summary.median_value, summary.q3)
        assert actual == pytest.approx(expected, rel=1e-15, abs=0), name


def test_summarize_handles_small_samples_and_infinite_values(frame):
    rows = [(1, None, 7.0, -math.inf), (2, None, None, 1.0), (3, None, math.nan, 2.0)]
    rows += [(4, None, None, 3.0), (None, None, None, math.inf)]
    summaries = quantiles.summarize(
        frame(rows, "a int, b int, c double, d double"), list("abcd")
    )
    assert summaries["a"] == pytest.approx((4, 2.5, 1.2909944, 1, 1.75, 2.5, 3.25, 4))
    assert summaries["b"] == quantiles.Summary(value_count=0)
    assert summaries["c"] == (1, 7, None, 7, 7, 7, 7, 7)
    assert summaries["d"][3:] == (-math.inf, 1, 2, 3, math.inf)


def test_iqr_bounds_are_inclusive(frame):
    values = [*range(1, 11), 19, 28, 29, None]
    df = frame(list(enumerate(values)), "id int, x int")
    assert_same_rows(outliers.find_outliers(df, "x", "id"), [(12, 29, 1), (11, 28, 2)])
    assert_same_rows(outliers.trim_extremes(df, "x"), list(enumerate(values))[:12])


def test_trim_extremes_rejects_missing_or_non_numeric_column(frame):
    df = frame([(1, "a")], "x int, name string")
    with pytest.raises(ValueError, match="'area' is absent"):
        outliers.trim_extremes(df, "area")
    with pytest.raises(ValueError, match="numeric"):
        outliers.trim_extremes(df, "name")


def assert_approx_quantile(values, p, estimate):
    assert min(values) <= estimate <= max(values)
    assert sum(value < estimate for value in values) <= (p + 0.001) * len(values) + 1
    assert sum(value <= estimate for value in values) >= (p - 0.001) * len(values) - 1


def test_approx_quartiles_beyond_sketch_capacity(spark):
    df = spark.range(200_000).select(
        (col("id") ** 2).alias("x"), lit(math.nan).alias("none")
    )
    for row in quantiles.estimate_column_quartiles(df, ["x", "none"]).collect():
        if row.column_name == "x":
            assert row.value_count == 200_000
            assert_approx_quantile(
                [n**2 for n in range(200_000)], row.quartile / 4, row.estimate
            )
        else:
            assert (row.value_count, row.estimate) == (0, None)


def test_group_outlier_counts_match_reported_quartiles(spark, awkward_dir):
    sales = [
        (h[1], h[-1])
        for h in made_up.make_houses()
        if h[-1] is not None and h[-1] == h[-1]
    ]
    actual = collect_sorted_rows(profiling.approx_outliers_by_group(spark, awkward_dir))
    assert {row[0] for row in actual} == {group for group, _ in sales}
    for group, size, q1, q3, low_count, high_count in actual:
        prices = [price for sale_group, price in sales if sale_group == group]
        assert_approx_quantile(prices, 0.25, q1)
        assert_approx_quantile(prices, 0.75, q3)
        assert size == len(prices)
        assert low_count == sum(price < q1 - 1.5 * (q3 - q1) for price in prices)
        assert high_count == sum(price > q3 + 1.5 * (q3 - q1) for price in prices)
