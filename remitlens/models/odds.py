"""Estimate the independent effects of large amounts and high frequency on laundering odds."""

import warnings
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from remitlens.defaults import CUTOFF, TILES
from remitlens.errors import ConvergenceWarning
from remitlens.operators.frames import constant_frame, empty_frame
from remitlens.plans.cohorts import HIGH_FREQUENCY, LARGE, aggregate_joint_cohorts
from remitlens.plans.tallies import nullify_non_binary_labels

_TERMS = ("intercept", LARGE, HIGH_FREQUENCY)
_RESULT_SCHEMA = {"term": "string", "odds_factor": "double", "training_count": "bigint"}
# L2 penalty of 0.5 * coefficient^2 per term. The intercept is not regularized.
_L2_PENALTY = np.diag([0.0, 1.0, 1.0])
_MAX_ITERATIONS = 1000


def fit_cohort_odds_model(
    payments: DataFrame, cutoff: date = CUTOFF, tiles: int = TILES
) -> DataFrame:
    """Fit an L2-regularized logistic regression on the main period and return its odds factors.

    The likelihood depends only on the labelled and positive counts of the four cohort combinations,
    so Spark aggregates those and the fit over four rows is exact. The result is empty unless both
    classes are present.
    """
    cohort_counts = aggregate_joint_cohorts(
        nullify_non_binary_labels(payments), cutoff, tiles
    )
    rows = cohort_counts.filter(col("label_count") > 0).collect()
    features = [
        (1, row.amount_type == LARGE, row.frequency_type == HIGH_FREQUENCY)
        for row in rows
    ]
    trials = [row.label_count for row in rows]
    positives = [row.laundering_count for row in rows]
    if not 0 < sum(positives) < sum(trials):
        return empty_frame(payments.sparkSession, _RESULT_SCHEMA)
    coefficients = _fit_logistic_regression(
        *(np.array(values, dtype=float) for values in (features, trials, positives))
    )
    odds_factors = constant_frame(
        payments.sparkSession, term=_TERMS, odds_factor=np.exp(coefficients).tolist()
    )
    return odds_factors.withColumn("training_count", lit(sum(trials)).cast("bigint"))


def _fit_logistic_regression(
    features: np.ndarray, trials: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method from the overall log-odds, damping steps to avoid overshooting."""
    coefficients = np.array(
        [np.log(positives.sum() / (trials - positives).sum()), 0.0, 0.0]
    )
    for _ in range(_MAX_ITERATIONS):
        probability = 1 / (1 + np.exp(-features @ coefficients))
        gradient = (
            features.T @ (positives - trials * probability) - _L2_PENALTY @ coefficients
        )
        neg_hessian = (
            features.T * (trials * probability * (1 - probability)) @ features
            + _L2_PENALTY
        )
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients += step / (1 + np.abs(step).sum())
        if np.abs(step).max() < 1e-12:
            break
    else:
        warnings.warn(
            f"the odds were still moving after {_MAX_ITERATIONS} steps",
            ConvergenceWarning,
        )
    return coefficients
