"""Queries for house feature preprocessing and price regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs import regression
from tonewatch.models import regressors
from tonewatch.plans import sql_parts as sql
from tonewatch.sources.storage import scratch_folder
from tonewatch.sources.tables import Warehouse

_PREPROCESSING_CTES = f"""
    sides AS {sql.split(f"(FROM {sql.HOUSES} WHERE sale_price IS NOT NULL)", "house_id")},
    numbers AS (
        SELECT house_id, split_name, unnest({list(sql.HOUSE_NUMERIC_COLUMNS)}) AS column_name,
               unnest(range({len(sql.HOUSE_NUMERIC_COLUMNS)})) AS place,
               unnest([{", ".join(sql.HOUSE_NUMERIC_COLUMNS)}]) AS x
        FROM sides),
    strings AS (
        SELECT *, column_name || '=' || coalesce(x, 'None') AS feature
        FROM (SELECT house_id, split_name, unnest({list(sql.HOUSE_CATEGORICAL_COLUMNS)}) AS column_name,
                     unnest(range({len(sql.HOUSE_CATEGORICAL_COLUMNS)})) AS place,
                     unnest([{", ".join(sql.HOUSE_CATEGORICAL_COLUMNS)}]) AS x
              FROM sides)),
    scalings AS (
        SELECT column_name, place, fill_value, avg(coalesce(x, fill_value)) AS center,
               CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(coalesce(x, fill_value)) END
                   AS divisor
        FROM (SELECT *, median(x) OVER (PARTITION BY column_name) AS fill_value
              FROM numbers WHERE split_name = 'train')
        WHERE fill_value IS NOT NULL GROUP BY ALL),
    indicators AS (
        SELECT DISTINCT column_name, place, feature FROM strings WHERE split_name = 'train')"""


def _prepare_regression_task(
    spark: SparkSession, data_dir: str
) -> regression.RegressionTask:
    houses = Warehouse(spark, data_dir).read("houses")
    return regression.RegressionTask.prepare(houses, "house_id", "sale_price")


def _rename_prediction_column(predictions: DataFrame) -> DataFrame:
    return predictions.withColumnRenamed("prediction", "predicted_price")


def build_tabular_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for the sold houses in long format, one row per house and feature."""
    task = _prepare_regression_task(spark, data_dir)
    return task.learn_preprocessing().long_features(
        task.split.rows, ["house_id", "split_name"]
    )


HOUSE_FEATURES_SQL = f"""
    WITH {_PREPROCESSING_CTES}
    SELECT house_id, split_name, feature,
           (dense_rank() OVER (ORDER BY block, place, feature) - 1)::INT AS feature_index,
           feature_value
    FROM (SELECT house_id, split_name, 0 AS block, place, column_name AS feature,
                 (coalesce(x, fill_value) - center) / divisor AS feature_value
          FROM numbers JOIN scalings USING (column_name, place)
          UNION ALL
          SELECT house_id, split_name, 1, place, feature, 1
          FROM strings JOIN indicators USING (place, feature))"""


def fit_tabular_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training set; report each column's parameters and imputed and unseen test counts."""
    task = _prepare_regression_task(spark, data_dir)
    return task.learn_preprocessing().report(task.split.test)


PREPROCESSING_REPORT_SQL = f"""
    WITH {_PREPROCESSING_CTES}
    SELECT column_name, 'numeric' AS feature_role, (center IS NOT NULL)::BIGINT AS width,
           fill_value, center, divisor,
           count(*) FILTER (split_name = 'test' AND x IS NULL) AS test_filled,
           0::BIGINT AS test_unseen
    FROM numbers LEFT JOIN scalings USING (column_name) GROUP BY ALL
    UNION ALL
    SELECT s.column_name, 'categorical', count(DISTINCT i.feature), NULL, NULL, NULL,
           count(*) FILTER (split_name = 'test' AND x IS NULL), count(*) - count(i.feature)
    FROM strings s LEFT JOIN indicators i ON s.feature = i.feature GROUP BY s.column_name"""


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model (gradient-boosted trees) and predict prices for the test set."""
    return _rename_prediction_column(
        _prepare_regression_task(spark, data_dir).predict_held_out(
            regressors.fit_boosting
        )
    )


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge (L2) regression and predict prices for the test set."""
    return _rename_prediction_column(
        _prepare_regression_task(spark, data_dir).predict_held_out(regressors.fit_ridge)
    )


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and predict prices for the test set."""
    return _rename_prediction_column(
        _prepare_regression_task(spark, data_dir).predict_held_out(
            regressors.fit_forest
        )
    )


def lasso_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso (L1) price model and return its coefficients."""
    return regression.lasso_coefficients(_prepare_regression_task(spark, data_dir))


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank four price regressors with identical preprocessing by test set R squared."""
    return regression.compare_regressors(_prepare_regression_task(spark, data_dir))


def evaluate_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price models trained with and without extreme living area outliers."""
    return regression.compare_trimming(
        _prepare_regression_task(spark, data_dir), "gr_liv_area"
    )


def predict_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing house prices with the default model after saving and reloading it."""
    model_path = scratch_folder(spark, "price-model")
    predictions = regression.impute_missing_targets(
        _prepare_regression_task(spark, data_dir), model_path
    )
    return _rename_prediction_column(
        predictions.select("house_id", "neighborhood", "prediction")
    )
