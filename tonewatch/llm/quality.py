"""Score document quality with regularised quadratic discriminant analysis of text statistics.

Each class is a Gaussian over the standardised statistics. Its covariance is shrunk toward the
pooled covariance and toward a multiple of the identity (Friedman, "Regularized Discriminant
Analysis", 1989), by amounts chosen by cross-validation. The log-odds of a text are the
difference of its two log-densities, from Mahalanobis distances under stored Cholesky factors.

Scoring needs no shuffle and never truncates a text. A null text is treated as empty and is
scored on all-zero statistics. Identical texts get identical scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tonewatch.llm import batches
from tonewatch.llm.drawing import labelled_sample
from tonewatch.llm.logistic import sigmoid
from tonewatch.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 30_000
FOLDS = 5
POOLING_GRID = (1.0, 0.8, 0.5, 0.2, 0.0)
SHRINKAGE_GRID = (0.6, 0.3, 0.1, 0.03, 0.01)
MIN_SCALE = 0.02
MIN_VARIANCE = 1e-3
# Constant log-odds used when the training data lacks a class; with no data, texts count as good.
ONE_CLASS_LOG_ODDS = 3.0


@dataclass(frozen=True)
class Discriminant:
    """Per-class QDA parameters: mean, inverse Cholesky factor, log prior minus log determinant."""

    means: np.ndarray
    whiteners: np.ndarray
    levels: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, pooling: float, sphering: float
    ) -> Discriminant:
        """Fit a Gaussian per class with the given shrinkage coefficients, each from 0 to 1."""
        identity = np.eye(features.shape[1])
        class_counts = np.bincount(labels, minlength=2)
        if not class_counts.all():
            intercepts = np.array(
                [0, -ONE_CLASS_LOG_ODDS if class_counts[0] else ONE_CLASS_LOG_ODDS]
            )
            return cls(
                np.zeros((2, len(identity))), np.array([identity, identity]), intercepts
            )
        means = np.array([features[labels == label].mean(axis=0) for label in (0, 1)])
        centred = [features[labels == label] - means[label] for label in (0, 1)]
        covariances = np.array(
            [residuals.T @ residuals / len(residuals) for residuals in centred]
        )
        covariances = (1 - pooling) * covariances + pooling * covariances.mean(axis=0)
        mean_variances = np.trace(covariances, axis1=1, axis2=2)[:, None, None] / len(
            identity
        )
        covariances = (1 - sphering) * covariances + (
            sphering * mean_variances + MIN_VARIANCE
        ) * identity
        cholesky_factors = np.linalg.cholesky(covariances)
        log_determinants = np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(
            axis=1
        )
        return cls(
            means,
            np.linalg.inv(cholesky_factors),
            np.log(class_counts) - log_determinants,
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""
        whitened = np.einsum(
            "cij,cnj->cni", self.whiteners, features - self.means[:, None]
        )
        log_densities = self.levels[:, None] - np.square(whitened).sum(axis=2) / 2
        return log_densities[1] - log_densities[0]


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier that divides each statistic by its scale and applies a discriminant."""

    scales: np.ndarray
    discriminant: Discriminant

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> QualityModel:
        """Fit on at most `max_training_rows` labelled documents; label 1 means good quality.

        `labelled_sample` selects the training rows. If a class is missing, every text gets the same
        score, favouring the other class. Texts stay on the executors; only statistics are collected.
        """
        sample = labelled_sample(
            documents, labels, label_column, max_training_rows, id_column, text_column
        )
        statistics = batches.map_texts(
            col("text"), lambda: _compute_statistics_arrays, "array<double>"
        )
        rows = (
            sample.select("id", "label", statistics.alias("point"))
            .toArrow()
            .sort_by("id")
        )
        features, targets = (
            batches.padded_matrix(rows["point"], len(STATISTIC_NAMES)),
            rows["label"].to_numpy(),
        )
        scales = (
            np.maximum(features.std(axis=0), MIN_SCALE)
            if len(rows)
            else np.ones(len(STATISTIC_NAMES))
        )
        features = features / scales
        best_params = min(
            product(POOLING_GRID, SHRINKAGE_GRID),
            key=lambda params: _cross_validation_error(features, targets, *params),
        )
        return cls(scales, Discriminant.fit(features, targets, *best_params))

    def score(self, text: Column) -> Column:
        """Return the probability that a text is of good quality."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = compute_text_statistics(texts) / self.scales
            return pa.array(sigmoid(self.discriminant.log_odds(features)))

        return batches.map_texts(text, lambda: score_batch, "double")


def _compute_statistics_arrays(texts: pa.Array) -> pa.Array:
    return batches.matrix_to_list_array(compute_text_statistics(texts))


def _cross_validation_error(
    features: np.ndarray, labels: np.ndarray, pooling: float, sphering: float
) -> float:
    """Return the cross-validated squared error, rounded so near ties favour stronger shrinkage."""
    total_error = 0.0
    for fold in range(FOLDS):
        is_held_out = np.arange(len(features)) % FOLDS == fold
        model = Discriminant.fit(
            features[~is_held_out], labels[~is_held_out], pooling, sphering
        )
        total_error += np.square(
            sigmoid(model.log_odds(features[is_held_out])) - labels[is_held_out]
        ).sum()
    return round(total_error, 1)
