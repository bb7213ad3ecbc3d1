"""Train, compare and apply regression models on tabular data with mixed column types."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tonewatch.functions.columns import named, nan_to_null, require_columns
from tonewatch.models import regressors
from tonewatch.models.sentiment import INTERCEPT
from tonewatch.models.tabular import (
    MAX_INDICATORS,
    TabularPreprocessorModel,
    TabularPreprocessor,
)
from tonewatch.operators import metrics, sampling
from tonewatch.operators.outliers import trim_extremes
from tonewatch.session import create_local_dataframe, map_concurrently
from tonewatch.sources.storage import cached, materialize
from tonewatch.sources.tables import Table

FitFunction = Callable[[DataFrame], Model]


@dataclass(frozen=True)
class FeatureSet:
    """A fitted preprocessor and the materialized training set (`key`, `features`, `label`)."""

    preprocessing: Transformer
    rows: DataFrame
    size: int

    def fit(self, fit_fn: FitFunction) -> PipelineModel:
        """Fit a regressor and return a pipeline that adds `prediction` to raw rows."""
        return PipelineModel([self.preprocessing, fit_fn(self.rows)])


@dataclass(frozen=True)
class RegressionTask:
    """A dataset whose rows with a non-null `target` are split into training and test sets."""

    key: str
    target: str
    split: sampling.Split
    unlabelled: DataFrame
    max_indicators: int = MAX_INDICATORS

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        key_col: str,
        target_col: str,
        test_fraction: float = sampling.DEFAULT_TEST_SHARE,
        seed: int = sampling.DEFAULT_SEED,
        max_indicators: int = MAX_INDICATORS,
    ) -> RegressionTask:
        """Split on the unique key, which is excluded from the features. NaN is treated as null."""
        require_columns(df, key_col, target_col)
        df = nan_to_null(df)
        has_target = named(target_col).isNotNull()
        split = sampling.split_rows(df.filter(has_target), key_col, test_fraction, seed)
        return cls(key_col, target_col, split, df.filter(~has_target), max_indicators)

    @property
    def train(self) -> DataFrame:
        """The raw training rows."""
        return self.split.train.drop("split_name")

    def learn_preprocessing(self) -> TabularPreprocessorModel:
        """Fit the default preprocessor on the training set."""
        return TabularPreprocessorModel.fit(
            self.train, [self.key, self.target], self.max_indicators
        )

    def features(
        self,
        preprocessor: Estimator | Transformer | None = None,
        train: DataFrame | None = None,
    ) -> FeatureSet:
        """Preprocess and materialize the training set, or a given subset, for reuse across fits.

        A custom preprocessor can be any MLlib stage that adds a `features` vector.
        """
        stage = preprocessor or TabularPreprocessor(
            [self.key, self.target], self.max_indicators
        )
        with cached(self.train if train is None else train) as raw_df:
            if not (row_count := raw_df.count()):
                raise ValueError(
                    f"There are no training rows with a value of {self.target!r}"
                )
            transformer = stage.fit(raw_df) if isinstance(stage, Estimator) else stage
            key = named(self.key)
            label = named(self.target).cast("double")
            preprocessed_df = transformer.transform(raw_df).select(
                key, "features", label
            )
            features_df = materialize(preprocessed_df.toDF("key", "features", "label"))
        return FeatureSet(transformer, features_df, row_count)

    def predict_held_out(self, fit_fn: FitFunction) -> DataFrame:
        """Fit a regressor and return the key, target and `prediction` of each test row."""
        predictions_df = self.features().fit(fit_fn).transform(self.split.test)
        return predictions_df.select(named(self.key), named(self.target), "prediction")

    def evaluate(self, model: Model, train_rows: int) -> DataFrame:
        """Return a single row with `train_rows`, `test_rows` and the model's test set `r2`."""
        return self.judge(model.transform(self.split.test), train_rows)

    def judge(self, predictions_df: DataFrame, train_rows: int) -> DataFrame:
        """Compute the same metrics as `evaluate` from existing test set predictions."""
        return predictions_df.agg(
            lit(train_rows).cast("bigint").alias("train_rows"),
            count("*").alias("test_rows"),
            metrics.r_squared(named(self.target), col("prediction")).alias("r2"),
        )


def compare_regressors(
    task: RegressionTask,
    preprocessor: Estimator | Transformer | None = None,
    candidates: Mapping[str, FitFunction] = regressors.REGRESSORS,
) -> DataFrame:
    """Fit all candidates with the same preprocessing and rank them by test set R squared."""
    return fit_and_rank(task, preprocessor, candidates)[0]


def fit_and_rank(
    task: RegressionTask,
    preprocessor: Estimator | Transformer | None = None,
    candidates: Mapping[str, FitFunction] = regressors.REGRESSORS,
) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Return the `compare_regressors` ranking and the fitted models keyed by name.

    The test set is preprocessed once and scored once per model, however often the ranking is read.
    """
    features, models = task.features(preprocessor), {}
    preprocessed_df = features.preprocessing.transform(task.split.test)
    test_df = materialize(
        preprocessed_df.select(named(task.key), named(task.target), "features")
    )

    def evaluate(name: str) -> DataFrame:
        models[name] = features.fit(candidates[name])
        # Evaluate eagerly to use the cores that slower fits leave idle between iterations.
        return materialize(
            task.judge(models[name].stages[-1].transform(test_df), features.size)
        )

    results_df = _evaluate_variants(task, "model_name", list(candidates), evaluate)
    return results_df.withColumn("model_rank", metrics.model_rank("r2")), models


def compare_trimming(
    task: RegressionTask, trim_col: str, fit_fn: FitFunction = regressors.fit_ridge
) -> DataFrame:
    """Compare R squared on the same test set with and without outliers in the training set."""
    variants = {"all": task.train, "trimmed": trim_extremes(task.train, trim_col)}

    def evaluate(name: str) -> DataFrame:
        features = task.features(train=variants[name])
        return task.evaluate(features.fit(fit_fn), features.size)

    return _evaluate_variants(task, "variant_name", list(variants), evaluate)


def lasso_coefficients(task: RegressionTask) -> DataFrame:
    """Fit a lasso model and return its intercept and feature coefficients."""
    preprocessor = task.learn_preprocessing()
    model = regressors.fit_lasso(task.features(preprocessor.to_model()).rows)
    feature_names = [INTERCEPT, *preprocessor.numeric, *preprocessor.indicators]
    coefficients = [model.intercept, *model.coefficients.toArray()]
    rows = zip(feature_names, coefficients, strict=True)
    return create_local_dataframe(
        task.train.sparkSession, rows, "feature string, coefficient double"
    )


def impute_missing_targets(
    task: RegressionTask, model_path: str, fit_fn: FitFunction = regressors.fit_boosting
) -> DataFrame:
    """Fit, save and reload a model, then add a `prediction` to each row with a null target."""
    spark = task.train.sparkSession
    save_model(spark, task.features().fit(fit_fn), model_path)
    predictions_df = load_model(spark, model_path).transform(task.unlabelled)
    return predictions_df.select(*map(named, task.unlabelled.columns), "prediction")


def save_model(spark: SparkSession, model: PipelineModel, model_path: str) -> str:
    """Save the preprocessor and regressor as one pipeline, replacing any model at `model_path`."""
    return Table(spark, model_path).publish(model.save)


def load_model(spark: SparkSession, model_path: str) -> PipelineModel:
    """Load the latest model saved at `model_path`."""
    return PipelineModel.load(Table(spark, model_path).latest_folder())


def _evaluate_variants(
    task: RegressionTask,
    name_col: str,
    names: list[str],
    evaluate_fn: Callable[[str], DataFrame],
) -> DataFrame:
    result_dfs = map_concurrently(
        task.train.sparkSession,
        lambda name: evaluate_fn(name).select(lit(name).alias(name_col), "*"),
        names,
    )
    return reduce(DataFrame.unionByName, result_dfs)
