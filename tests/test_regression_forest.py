"""Test the regression forest against a recursive reference implementation on synthetic data."""

import math
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import lit, xxhash64

from tonewatch.jobs import regression
from tonewatch.models import regression_forest, regressors
from tonewatch.sources.storage import materialize


def as_rows(spark, x, y):
    def to_vector(n, values):
        nonzero = np.flatnonzero(values)
        return (
            Vectors.dense(values)
            if n % 2
            else Vectors.sparse(len(values), nonzero, values[nonzero])
        )

    rows = [
        (n, to_vector(n, values), float(y[n]))
        for n, values in enumerate(np.array(x, float))
    ]
    return materialize(
        spark.createDataFrame(rows, ["key", "features", "label"]).coalesce(2)
    )


def collect_predictions(forest, df):
    return [
        value
        for _, value in sorted(forest.transform(df)["key", "prediction"].collect())
    ]


def reference_tree_predictions(x, y, weights, depth, min_leaf_rows):
    """Return each row's weighted leaf mean, trying each feature's outermost thresholds first."""

    def squared_error(mask):
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    splits = [
        column * sign >= threshold
        for column in x.T
        for sign in (-1, 1)
        for threshold in (3, 2, 1)
    ]
    splits = [
        split
        for split in splits
        if min(weights @ split, weights @ ~split) >= min_leaf_rows
    ]
    means = np.full(len(y), np.average(y, weights=weights))
    if depth and splits:
        best_split = min(
            splits, key=lambda split: squared_error(split) + squared_error(~split)
        )
        for mask in (best_split, ~best_split):
            means[mask] = reference_tree_predictions(
                x[mask], y[mask], weights[mask], depth - 1, min_leaf_rows
            )
    return means


@pytest.mark.parametrize("branch_rows", [10_000, 200, 1])
def test_splits_are_optimal_regardless_of_branch_size(spark, monkeypatch, branch_rows):
    monkeypatch.setattr(regression_forest, "BRANCH_ROWS", branch_rows)
    monkeypatch.setattr(regression_forest, "BRANCH_TREES", 2)
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.integers(-3, 4, (900, 2)), rng.random((900, 3)) < 0.2])
    y = x[:, 0] * x[:, 1] + 5 * x[:, 2] - 3 * x[:, 4] + rng.normal(size=900)
    df = as_rows(spark, x, y)
    row_hash = xxhash64(lit(1), "key", "label", regression_forest._vector_entries())
    hashes = np.array(sorted(df.select("key", row_hash).collect()))[:, 1]
    tree_predictions = [
        reference_tree_predictions(
            x, y, regression_forest._bootstrap_counts(hashes, n), 4, 20
        )
        for n in range(5)
    ]

    forest = regressors.fit_forest(df, trees=5, depth=4, min_leaf_rows=20, seed=1)
    assert collect_predictions(forest, df) == pytest.approx(
        np.mean(tree_predictions, axis=0), abs=1e-9
    )
    assert all(
        bool(row.path) == (branch_rows < 900) for row in forest.branches.collect()
    )


def test_forest_fits_single_row_with_all_zero_features(spark):
    df = as_rows(spark, [[0, 0]], [7.1])
    assert collect_predictions(regressors.fit_forest(df), df) == [7.1]


@pytest.mark.parametrize(("feature", "label"), [(math.nan, 1), (1, -math.inf)])
def test_rejects_non_finite_values(spark, feature, label):
    with pytest.raises(ValueError, match="1 of 2 rows"):
        regressors.fit_forest(as_rows(spark, [[2], [feature]], [2, label]))


def test_saved_forest_is_compact_and_preserves_predictions(spark, frame, tmp_path):
    rows = [(n, n * 7 % 31, "abc"[n % 3], n * 7 % 31 + n % 3 / 7) for n in range(500)]
    df = frame(rows, "key int, x int, kind string, y double")
    task = regression.RegressionTask.prepare(df, "key", "y")
    fitted = task.features().fit(regressors.fit_forest)
    regression.save_model(spark, fitted, str(tmp_path))
    reloaded = regression.load_model(spark, str(tmp_path))
    assert collect_predictions(reloaded, df) == collect_predictions(fitted, df)
    branches = reloaded.stages[-1].branches.toArrow()
    assert branches.nbytes < 13 * sum(map(len, branches["cuts"]))


def test_fit_and_rank_trains_forest_on_custom_features(frame):
    df = frame(
        [(n, n % 5 - 2, n % 5 * 3.0) for n in range(400)], "id int, x int, y double"
    )
    ranking, models = regression.fit_and_rank(
        regression.RegressionTask.prepare(df, "id", "y"),
        VectorAssembler(inputCols=["x"], outputCol="features"),
        {"forest": partial(regressors.REGRESSORS["random_forest"], trees=4)},
    )
    assert ranking.first().r2 == pytest.approx(1)
    assert [
        len(row.cuts) for row in models["forest"].stages[-1].branches.collect()
    ] == [4 * 9]


@pytest.mark.parametrize(("features", "mark_bytes"), [(3, 2), (32_764, 2), (40_000, 4)])
def test_bin_index_dtype_depends_on_split_count(spark, features, mark_bytes):
    splits = regression_forest.SplitPoints.of(
        spark.range(features).select("id", lit(1.0))
    )
    last = features - 1
    bins = splits.marks(
        pa.array([{"feature": n, "value": [1.0] * len(n)} for n in ([last], [])])
    )
    assert bins.itemsize == mark_bytes
    assert splits.passed(bins, last).tolist() == [True, False]
    assert not any(
        splits.passed(bins, split).any() for split in (0, regression_forest.LEAF)
    )


def test_build_histogram_does_not_copy_full_bin_matrix():
    bins = np.arange(50, dtype=np.int16)[:, None].repeat(20_000, axis=1)
    weights = regression_forest._pack_weights(
        np.full(20_000, 2.0), np.full(20_000, 3.0)
    )
    tracemalloc.start()
    keys, counts, sums = regression_forest._build_histogram(bins, 2, 52, weights)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (keys.tolist(), set(counts), set(sums)) == (
        list(range(2, 52)),
        {40_000},
        {120_000},
    )
    assert peak_bytes < bins.nbytes / 2
