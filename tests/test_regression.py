import math
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows
from tonewatch.jobs import regression
from tonewatch.models import regressors, tabular
from tonewatch.plans import regression as plans
from tonewatch.sources.storage import materialize


@pytest.fixture(scope="module")
def task(awkward):
    return regression.RegressionTask.prepare(
        awkward.read("houses"), "house_id", "sale_price"
    )


def collect_features_and_labels(preprocessor, houses):
    rows = preprocessor.to_model().transform(houses).orderBy("house_id").collect()
    return np.array([r.features.toArray() for r in rows]), np.array(
        [r.sale_price for r in rows]
    )


def test_imputation_scaling_and_one_hot_encoding(frame):
    schema = "id int, `x.1` double, flat int, none double, `it's` string, flag boolean"
    train = [
        (n, x, 3, None, c, True)
        for n, (x, c) in enumerate(zip([1, 2, 3, 4, None], "ababa"))
    ]
    model = tabular.TabularPreprocessor(["id"]).fit(frame(train, schema))
    df = frame([*train, (5, math.nan, 5, 1.0, "z", None)], schema)
    vectors = [row.features.toArray().tolist() for row in model.transform(df).collect()]
    scaled = [-1.5, -0.5, 0.5, 1.5, 0, 0]
    constant = [0, 0, 0, 0, 0, 2]
    is_a = [1, 0, 1, 0, 1, 0]
    is_b = [0, 1, 0, 1, 0, 0]
    assert np.allclose(np.transpose(vectors), [scaled, constant, is_a, is_b])


@pytest.mark.parametrize(
    "columns", [["*"], ["house_id", "lot_area"], ["house_id", "pool_type"]]
)
def test_long_format_features_match_vectors(task, columns):
    preprocessor = tabular.TabularPreprocessorModel.fit(
        task.train.select(columns), [task.key, task.target]
    )
    transformed = preprocessor.to_model().transform(task.split.rows).collect()
    vectors = {row.house_id: row.features.toArray().copy() for row in transformed}
    feature_names = [*preprocessor.numeric, *preprocessor.indicators]
    for row in preprocessor.long_features(task.split.rows, ["house_id"]).collect():
        assert feature_names[row.feature_index] == row.feature
        vectors[row.house_id][row.feature_index] -= row.feature_value
    assert not np.any(list(vectors.values()))


def test_rejects_too_many_categories(task):
    with pytest.raises(ValueError, match="more than 5 categories"):
        replace(task, max_indicators=5).features()


def test_linear_models_above_normal_solver_feature_limit(spark):
    # With two rows per category, ridge scales each effect by 2/3 and this lasso soft-thresholds at 1.
    width = regressors.MAX_NORMAL_FEATURES + 4
    effects = np.tile([-6.0, -0.5, 0.5, 6.0], width // 4)
    data = [
        (10 + y, Vectors.sparse(width, [n], [1.0]))
        for n, y in enumerate(effects.tolist())
    ]
    data = materialize(
        spark.createDataFrame(data * 2, ["label", "features"]).coalesce(2)
    )
    ridge = regressors.fit_ridge(data).stages[-1]
    lasso = regressors.fit_lasso(data, 1 / width)
    assert ridge.coefficients.toArray() == pytest.approx(effects * 2 / 3, abs=1e-3)
    assert lasso.coefficients.toArray() == pytest.approx(
        effects - effects.clip(-1, 1), abs=1e-3
    )


@pytest.mark.parametrize(
    ("name", "width"),
    [
        ("lasso", 20),
        *((name, regressors.MAX_NORMAL_FEATURES + 4) for name in ("ridge", "lasso")),
    ],
)
def test_linear_fit_raises_on_non_convergence(spark, monkeypatch, name, width):
    monkeypatch.setattr(
        regressors,
        "LinearRegression",
        lambda **kwargs: LinearRegression(**kwargs).setMaxIter(2),
    )
    data = [(float(n % 7), Vectors.sparse(width, [n], [1.0])) for n in range(width)]
    data = spark.createDataFrame(data + data[:5] * 50, ["label", "features"]).coalesce(
        2
    )
    with pytest.raises(RuntimeError, match="did not converge in 2 iterations"):
        regressors.REGRESSORS[name](materialize(data), 0.1 / width)


def test_ridge_matches_exact_solution(spark, awkward_dir, task):
    preprocessor = task.learn_preprocessing()
    intercept, weights = brute_force.fit_ridge(
        *collect_features_and_labels(preprocessor, task.train)
    )
    expected = (
        collect_features_and_labels(preprocessor, task.split.test)[0] @ weights
        + intercept
    )
    actual = plans.ridge_regression(spark, awkward_dir).orderBy("house_id").collect()
    assert [row.predicted_price for row in actual] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "medium_dir"])
def test_lasso_converges_to_minimum_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    houses = spark.read.parquet(f"{data_dir}/houses.parquet")
    task = regression.RegressionTask.prepare(houses, "house_id", "sale_price")
    preprocessor = task.learn_preprocessing()
    train = collect_features_and_labels(preprocessor, task.train)

    coefficients = dict(plans.lasso_regression(spark, data_dir).collect())
    weights = np.array(
        [coefficients[n] for n in (*preprocessor.numeric, *preprocessor.indicators)]
    )
    min_loss = brute_force.lasso_loss(*train, *brute_force.fit_lasso(*train))
    assert (
        brute_force.lasso_loss(*train, coefficients["(intercept)"], weights)
        <= min_loss * 1.00001
    )
    assert coefficients["dwellings"] == 0 and len(coefficients) == len(weights) + 1
    assert not weights[np.ptp(train[0], axis=0) == 0].any()


def test_trimming_refits_pipeline_and_evaluates_on_full_test_set(task):
    areas = [
        row.gr_liv_area for row in task.train.dropna(subset="gr_liv_area").collect()
    ]
    q1, q3 = np.quantile(areas, [0.25, 0.75]).tolist()
    trimmed_df = task.train.filter(
        f"gr_liv_area BETWEEN {4 * q1 - 3 * q3} AND {4 * q3 - 3 * q1}"
    )
    expected = []
    for name, train_df in (("all", task.train), ("trimmed", trimmed_df)):
        preprocessor = tabular.TabularPreprocessorModel.fit(
            train_df, ["house_id", "sale_price"]
        )
        intercept, weights = brute_force.fit_ridge(
            *collect_features_and_labels(preprocessor, train_df)
        )
        x, y = collect_features_and_labels(preprocessor, task.split.test)
        r2 = brute_force.r_squared(y, x @ weights + intercept)
        expected.append((name, train_df.count(), len(y), r2))
    assert_same_rows(regression.compare_trimming(task, "gr_liv_area"), expected)


def test_all_regressors_are_ranked_and_exceed_r2_threshold(spark, medium_dir):
    ranked = plans.compare_regressors(spark, medium_dir).orderBy("model_rank").collect()
    assert ranked == sorted(ranked, key=lambda row: -row.r2)
    assert {row.model_name for row in ranked} == set(regressors.REGRESSORS) and ranked[
        -1
    ].r2 > 0.75


@pytest.fixture(scope="module")
def ridge_by_hand(spark, medium_dir):
    """Return training prices and the reference ridge's test R2 and unsold-house predictions."""
    houses = spark.read.parquet(f"{medium_dir}/houses.parquet")
    task = regression.RegressionTask.prepare(houses, "house_id", "sale_price")
    preprocessor = task.learn_preprocessing()
    splits = (task.train, task.split.test, task.unlabelled)
    train, test, unsold = (
        collect_features_and_labels(preprocessor, df) for df in splits
    )
    intercept, weights = brute_force.fit_ridge(*train)
    r2 = brute_force.r_squared(test[1], test[0] @ weights + intercept)
    return train[1], r2, unsold[0] @ weights + intercept


@pytest.mark.parametrize("query", [plans.forest_regression, plans.train_price_model])
def test_tree_model_r2_is_comparable_to_ridge(spark, medium_dir, ridge_by_hand, query):
    prices, ridge_r2, _ = ridge_by_hand
    _, actual, predicted = np.array(query(spark, medium_dir).collect()).T
    assert brute_force.r_squared(actual, predicted) >= ridge_r2 - 0.2
    if query is plans.forest_regression:
        assert prices.min() <= predicted.min() and predicted.max() <= prices.max()


def test_unsold_house_predictions_correlate_with_ridge(
    spark, medium_dir, ridge_by_hand
):
    rows = plans.predict_missing_prices(spark, medium_dir).orderBy("house_id").collect()
    assert (
        np.corrcoef([row.predicted_price for row in rows], ridge_by_hand[2])[0, 1]
        >= 0.8
    )


def test_forest_is_independent_of_partitioning(task):
    features = task.features()
    first_df, second_df = (
        replace(features, rows=features.rows.repartition(num_partitions))
        .fit(partial(regressors.fit_forest, trees=5))
        .transform(task.split.test)
        .select("house_id", "prediction")
        for num_partitions in (1, 5)
    )
    assert_same_rows(first_df, second_df.collect())


def test_compare_regressors_with_custom_preprocessor_and_constant_target(frame):
    df = frame([(n, n % 5, 7.5) for n in range(40)], "id int, x int, y double")
    candidates = regressors.REGRESSORS | {
        "gradient_boosting": partial(regressors.fit_boosting, trees=2)
    }
    assembler = VectorAssembler(inputCols=["x"], outputCol="features")
    task = regression.RegressionTask.prepare(df, "id", "y")
    assert_same_rows(
        regression.compare_regressors(task, assembler, candidates),
        [(name, 32, 8, None, rank) for rank, name in enumerate(sorted(candidates), 1)],
    )


def test_boosting_step_reduces_residual_by_ten_percent(spark):
    # Nine distinct labels need nine leaves, so two of them must share a leaf in the first tree.
    labels = [0.0, 2.0, 100.0, 200.0, 300.0, 400.0, 500.0, 600.0, 700.0]
    df = spark.createDataFrame(
        [(y, Vectors.dense([y])) for y in labels], ["label", "features"]
    )
    errors = [
        max(abs(r.label - r.prediction) for r in model.transform(df).collect())
        for model in (regressors.fit_boosting(df, num_trees) for num_trees in (1, 2))
    ]
    assert errors[0] > 0 and errors[1] == pytest.approx(0.9 * errors[0])


def test_reloaded_model_matches_fitted_model_on_unlabelled_rows(task, tmp_path):
    fit = partial(regressors.fit_boosting, trees=5)
    imputed_df = regression.impute_missing_targets(task, str(tmp_path), fit)
    prices = collect_sorted_rows(imputed_df.select("house_id", "prediction"))
    expected_df = task.features().fit(fit).transform(task.unlabelled)
    assert prices == collect_sorted_rows(expected_df.select("house_id", "prediction"))
    assert prices and all(math.isfinite(price) for _, price in prices)


def test_compare_regressors_preprocesses_each_row_once(spark, frame):
    call_count = spark.sparkContext.accumulator(0)
    spark.udf.register("counted", lambda x: call_count.add(1) or x, "int")
    counter = SQLTransformer(statement="SELECT *, counted(x) AS seen FROM __THIS__")
    pipeline = PipelineModel(
        [counter, VectorAssembler(inputCols=["seen"], outputCol="features")]
    )
    df = frame([(n, n, 3.0 * n) for n in range(40)], "id int, x int, y double")
    candidates = {"ridge": regressors.fit_ridge, "lasso": regressors.fit_lasso}
    task = regression.RegressionTask.prepare(df, "id", "y")
    ranking = regression.compare_regressors(task, pipeline, candidates)
    assert [row.r2 for row in ranking.collect()] == pytest.approx([1, 1], abs=1e-3)
    assert ranking.filter("model_rank = 1").count() == 1
    assert call_count.value == 40
