"""Predict churn from trend features with logistic regression."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.functions.columns import dot
from slopewise.models.inputs import INPUTS, compute_input_moments
from slopewise.models.labels import (
    CHURNED,
    ENTITY,
    STAYED,
    resolve_label_months,
    with_labels,
)
from slopewise.operators.resolve import resolve_spec, resolve_measures
from slopewise.operators.series import truncate_scoring_date_to_month
from slopewise.operators.trend import trend_features
from slopewise.plans.calendar import MONTHLY, first_day
from slopewise.plans.names import SCORING_DATE
from slopewise.plans.spec import TrendSpec
from slopewise.sources.files import VersionedJsonStore
from slopewise.sources.workspace import stage_to_parquet

# L2 regularization strength, relative to the summed variance of the labels.
RIDGE_PENALTY = 0.1
# The fit has converged once every weight and the intercept change by less than this in one step.
TOLERANCE = 1e-3
MAX_ITERATIONS = 25


@dataclass(frozen=True)
class ChurnModel:
    """A logistic churn model with an intercept and one weight per transformed feature."""

    intercept: float
    weights: dict[str, float]

    def log_odds(self, inputs: Column | str) -> Column:
        """Return the log-odds of churn for an input array in the same order as `weights`."""
        return self.intercept + dot(inputs, self.weights.values())

    def probability(self) -> Column:
        """Return the churn probability computed from a row's feature columns."""
        return 1 / (
            1 + F.exp(-self.log_odds(build_model_inputs(F.array(*self.weights))))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under `path`, keeping earlier versions."""
        store = VersionedJsonStore(spark, path)
        store.publish(store.latest() + 1, json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        """Load the latest model version from `path`."""
        store = VersionedJsonStore(spark, path)
        return cls(**json.loads(store.read(store.latest())))


def build_model_inputs(features: Column | str) -> Column:
    """Apply a signed log transform to a feature array to compress heavy tails."""
    return F.transform(features, lambda x: F.sign(x) * F.log1p(F.abs(x)))


def build_labelled_examples(
    records: DataFrame, spec: TrendSpec, label_counts: DataFrame
) -> DataFrame:
    """Build and stage the `INPUTS` and label counts for each entity and month that has both."""
    spec, months = resolve_label_months(resolve_measures(records, spec), label_counts)
    keyed_df = records.withColumn(ENTITY, F.struct(*spec.keys))
    features = trend_features(keyed_df, spec.but(keys=[ENTITY]), scoring_dates=months)
    assembled_df = features.select(
        ENTITY, SCORING_DATE, F.array(*spec.defined_features).alias(INPUTS)
    )
    examples = with_labels(assembled_df, spec, label_counts).select(
        f"{ENTITY}.*",
        SCORING_DATE,
        build_model_inputs(INPUTS).alias(INPUTS),
        CHURNED,
        STAYED,
    )
    return stage_to_parquet(examples, "examples", compression="zstd")


def fit_model(examples: DataFrame, features: Sequence[str]) -> ChurnModel:
    """Fit a model to `INPUTS` and label counts. The model is intercept-only if a class is missing.

    Each iteration rereads the examples, which avoids caching a second copy.
    """
    churned, stayed = (
        n or 0 for n in examples.select(F.sum(CHURNED), F.sum(STAYED)).first()
    )
    baseline_model = ChurnModel(
        log((churned + 0.5) / (stayed + 0.5)), dict.fromkeys(features, 0.0)
    )
    if not (churned and stayed):
        return baseline_model

    labelled_df = examples.filter(F.col(CHURNED) + F.col(STAYED) > 0)
    coefficients = _initialize_coefficients(labelled_df, len(features))
    if coefficients is None:
        return baseline_model
    # Newton steps need about ten passes over these correlated inputs; L-BFGS needs a hundred.
    for _ in range(MAX_ITERATIONS):
        previous = coefficients
        coefficients = _newton_step(labelled_df, coefficients)
        if np.abs(coefficients - previous).max() < TOLERANCE:
            break
    intercept, *weights = coefficients.tolist()
    return ChurnModel(intercept, dict(zip(features, weights, strict=True)))


def train_churn_model(
    records: DataFrame, spec: TrendSpec, label_counts: DataFrame
) -> ChurnModel:
    """Train on all labels before the spec's scoring months, excluding later ones to avoid leakage."""
    spec = resolve_spec(records, spec)
    first_scoring_month = dates.literal(first_day(spec.scoring_dates[-1], MONTHLY))
    train_labels_df = label_counts.filter(F.col(SCORING_DATE) < first_scoring_month)
    return fit_model(
        build_labelled_examples(records, spec, train_labels_df), spec.defined_features
    )


def score_churn(records: DataFrame, spec: TrendSpec, model: ChurnModel) -> DataFrame:
    """Return each entity's churn probability for each of the spec's scoring months."""
    features = truncate_scoring_date_to_month(trend_features(records, spec))
    return features.select(*spec.labels, model.probability().alias("churn_score"))


def _initialize_coefficients(examples: DataFrame, count: int) -> np.ndarray | None:
    """Return an initial intercept and `count` weights, or None if all inputs are constant.

    Uses ridge regression on the labels' smoothed log-odds, with standardized inputs and target.
    """

    def compute_weights_and_target(_, churned: np.ndarray, stayed: np.ndarray):
        return churned + stayed, np.log((churned + 0.5) / (stayed + 0.5))

    moments = compute_input_moments(examples, count, compute_weights_and_target)
    variances = np.diag(moments.covariances)
    target_stddev = np.sqrt(moments.target_variance)
    if not variances.any():
        return None
    penalties = RIDGE_PENALTY * np.where(variances > 0, variances, 1)
    regularized_cov = target_stddev * moments.covariances + np.diag(penalties)
    weights = np.linalg.solve(regularized_cov, target_stddev * moments.with_target)
    return np.append(moments.target_mean - weights @ moments.means, weights)


def _newton_step(examples: DataFrame, start: np.ndarray) -> np.ndarray:
    """Run one iteratively reweighted least squares step from `start` (intercept, then weights)."""

    def compute_weights_and_target(
        inputs: np.ndarray, churned: np.ndarray, stayed: np.ndarray
    ):
        log_odds = start[0] + inputs @ start[1:]
        num_labels = churned + stayed
        probability = np.exp(-np.logaddexp(0, -log_odds)).clip(1e-16, 1 - 1e-16)
        variance = num_labels * probability * (1 - probability)
        return variance, log_odds + (churned - num_labels * probability) / variance

    moments = compute_input_moments(
        examples, len(start) - 1, compute_weights_and_target
    )
    regularized_cov = moments.covariances + RIDGE_PENALTY * np.eye(len(start) - 1)
    weights = np.linalg.solve(regularized_cov, moments.with_target)
    return np.append(moments.target_mean - weights @ moments.means, weights)
