"""Four regressors, each fitted on a DataFrame with `key`, `features` and a numeric `label`."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import GBTRegressor, LinearRegression, LinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, stddev_pop, xxhash64

from tonewatch.models.regression_forest import grow_forest
from tonewatch.operators.sampling import DEFAULT_SEED
from tonewatch.sources.storage import repartition_if_oversized, materialize

TREES = 100
LEARNING_RATE = 0.1
BOOSTING_DEPTH = 3
# Beyond this depth, an extra level adds less than 0.001 to held-out R squared on house prices.
FOREST_DEPTH = 16

# MLlib's boosting caches each row as a few objects plus one integer per feature, including zeros.
BOOSTING_ROW_BYTES = 128
BOOSTING_FEATURE_BYTES = 4

# Up to this many features, MLlib builds the normal equations in one pass and solves them locally,
# so a tight tolerance needs no extra scans. Above it, every iteration scans the data.
MAX_NORMAL_FEATURES = 4096
CONVERGENCE_PARAMS = {"maxIter": 10_000, "tol": 1e-12}
# Lasso needs many more of these cheap local iterations when there are fewer rows than features.
MAX_NORMAL_ITERATIONS = 1_000_000


def fit_ridge(rows: DataFrame, penalty: float = 1.0) -> Model:
    """Minimise the sum of squared errors plus `penalty` times the sum of squared coefficients.

    MLlib averages the error and standardises the label, so the penalty is rescaled to compensate.
    Constant features have a coefficient of 0 and are dropped because they would force MLlib to
    fall back from the exact solver to an iterative one.
    """
    features = col("features")
    row_count, label_stddev, bounds = rows.agg(
        count("*"),
        stddev_pop("label"),
        Summarizer.metrics("min", "max").summary(features),
    ).first()
    varying_indices = np.flatnonzero(
        bounds["min"].toArray() < bounds["max"].toArray()
    ).tolist()
    slicer = VectorSlicer(
        inputCol="features", outputCol="_varying", indices=varying_indices or [0]
    )
    scaled_penalty = penalty * label_stddev / row_count
    model = _fit_linear(
        slicer.transform(rows), featuresCol="_varying", regParam=scaled_penalty
    )
    return PipelineModel([slicer, model])


def fit_lasso(rows: DataFrame, penalty: float = 1.0) -> LinearRegressionModel:
    """Minimise half the mean squared error plus `penalty` times the coefficients' L1 norm."""
    return _fit_linear(rows, regParam=penalty, elasticNetParam=1.0)


def fit_forest(
    rows: DataFrame,
    trees: int = TREES,
    depth: int = FOREST_DEPTH,
    min_leaf_rows: int = 1,
    seed: int = DEFAULT_SEED,
) -> Model:
    """Fit a random forest that considers all features at every split."""
    return grow_forest(rows, trees, depth, seed, min_leaf_rows)


def fit_boosting(
    rows: DataFrame, trees: int = TREES, seed: int = DEFAULT_SEED
) -> Model:
    """Fit gradient-boosted trees with squared error loss.

    MLlib fits each tree to twice the residual, so its step size is half the learning rate.
    It samples and zips rows by position, so repartitioned rows are sorted deterministically.
    """
    num_features = sum(len(row.features) for row in rows.select("features").take(1))
    partitioned_df = repartition_if_oversized(
        rows, lit(BOOSTING_ROW_BYTES + BOOSTING_FEATURE_BYTES * num_features)
    )
    if partitioned_df is not rows:
        rows = materialize(
            partitioned_df.sortWithinPartitions(xxhash64("label", "features"))
        )
    return GBTRegressor(
        maxIter=trees, stepSize=LEARNING_RATE / 2, maxDepth=BOOSTING_DEPTH, seed=seed
    ).fit(rows)


def _fit_linear(rows: DataFrame, **settings: object) -> LinearRegressionModel:
    """Fit a linear model to the same tolerance for any feature count. Raise on non-convergence."""
    model = LinearRegression(
        standardization=False, **CONVERGENCE_PARAMS, **settings
    ).fit(rows)
    reached_max_iter = model.summary.totalIterations >= model.getMaxIter()
    if reached_max_iter and model.numFeatures <= MAX_NORMAL_FEATURES:
        retry_params = CONVERGENCE_PARAMS | {"maxIter": MAX_NORMAL_ITERATIONS}
        model = LinearRegression(standardization=False, **retry_params, **settings).fit(
            rows
        )
    if model.summary.totalIterations >= model.getMaxIter():
        raise RuntimeError(
            f"The linear fit of {model.numFeatures} features did not converge in "
            f"{model.getMaxIter()} iterations; raise the penalty or drop collinear features"
        )
    return model


REGRESSORS: dict[str, Callable[[DataFrame], Model]] = {
    "ridge": fit_ridge,
    "lasso": fit_lasso,
    "random_forest": fit_forest,
    "gradient_boosting": fit_boosting,
}
