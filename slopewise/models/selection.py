"""Select a small feature subset that predicts churn about as well as the full set.

A model is first fitted to all features. Forward selection then repeatedly adds the feature that
best explains the residual of that model's log-odds. The log-odds are a far less noisy target than
rare labels, and a near duplicate of a selected feature adds no gain. The search needs only the
covariance matrix, so evaluating a candidate takes no extra pass over the data.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.analytics.correlation import compute_joint_statistics
from slopewise.functions.columns import dot
from slopewise.models.churn import fit_model, build_labelled_examples
from slopewise.models.evaluation import SCORE_NO, compute_auc
from slopewise.models.inputs import INPUTS
from slopewise.models.labels import CHURNED, STAYED
from slopewise.operators.resolve import resolve_measures
from slopewise.plans.spec import TrendSpec
from slopewise.sources.tables import create_local_dataframe
from slopewise.sources.workspace import stage_to_parquet

log = logging.getLogger(__name__)

# A feature whose residual variance ratio is below this is collinear with those already selected.
MIN_RESIDUAL_VARIANCE = 1e-6

REPORT_SCHEMA = """
    importance_rank int, feature string, importance double, explained_share double,
    weight double, holdout_auc double, all_features_auc double"""


class SelectionStep(NamedTuple):
    """A selected input's index and gain, and the weights of all inputs selected through this step."""

    position: int
    gain: float
    weights: np.ndarray


def select_features(
    records: DataFrame,
    spec: TrendSpec,
    label_counts: DataFrame,
    min_explained_share: float = 0.9,
    holdout_percent: int = 20,
) -> DataFrame:
    """Return the selected features, most important first, or no rows if a label class is missing.

    `importance` is the share of the full model's variance that a feature explains beyond those
    ranked above it, and `explained_share` is the cumulative total. The search stops when that
    reaches `min_explained_share`. `weight` is the feature's log-odds coefficient after refitting
    the selected features on all labels.

    `holdout_auc` evaluates the features up to this rank, and `all_features_auc` the full model, on
    the `holdout_percent` of entities excluded from the search. Both are null if there are too few
    labels to hold out both classes.
    """
    features = resolve_measures(records, spec).defined_features
    examples = build_labelled_examples(records, spec, label_counts)
    train_df, holdout_df = _split_train_holdout(examples, spec, holdout_percent)
    full_weights = np.array(list(fit_model(train_df, features).weights.values()))
    if not full_weights.any():
        log.warning(
            "No features are chosen: the labels lack a class, or no feature varies"
        )
        return create_local_dataframe(records.sparkSession, [], REPORT_SCHEMA)

    covariances = compute_joint_statistics(train_df, INPUTS, len(features)).covariances
    steps = forward_select(covariances, full_weights, min_explained_share)
    selected_inputs = F.array(*(F.col(INPUTS)[step.position] for step in steps))
    aucs = _compute_holdout_aucs(
        holdout_df.withColumn("_chosen", selected_inputs), full_weights, steps
    )
    selected_names = [features[step.position] for step in steps]
    selected_df = examples.select(selected_inputs.alias(INPUTS), CHURNED, STAYED)
    weights = fit_model(
        stage_to_parquet(selected_df, "chosen", compression="zstd"), selected_names
    ).weights
    explained_shares = np.cumsum([step.gain for step in steps])
    report_rows = [
        (
            i + 1,
            name,
            steps[i].gain,
            explained_shares[i],
            weights[name],
            aucs.get(i + 1),
            aucs.get(0),
        )
        for i, name in enumerate(selected_names)
    ]
    return create_local_dataframe(records.sparkSession, report_rows, REPORT_SCHEMA)


def forward_select(
    covariances: np.ndarray, full_weights: np.ndarray, min_explained_share: float
) -> list[SelectionStep]:
    """Run least-squares forward selection to approximate the target `inputs @ full_weights`."""
    target_cov = covariances @ full_weights
    target_variance = full_weights @ target_cov
    residual_cov = covariances.copy()
    min_var = MIN_RESIDUAL_VARIANCE * np.diag(covariances)
    steps: list[SelectionStep] = []
    while sum(step.gain for step in steps) < min_explained_share:
        residual_var = np.diag(residual_cov)
        gains = np.divide(
            (residual_cov @ full_weights) ** 2,
            residual_var,
            out=np.zeros_like(residual_var),
            where=residual_var > min_var,
        )
        best = int(gains.argmax())
        if gains[best] <= 0:
            break
        residual_cov -= (
            np.outer(residual_cov[best], residual_cov[best]) / residual_cov[best, best]
        )
        selected = [*(step.position for step in steps), best]
        weights = np.linalg.solve(
            covariances[np.ix_(selected, selected)], target_cov[selected]
        )
        steps.append(SelectionStep(best, gains[best] / target_variance, weights))
    return steps


def _split_train_holdout(
    examples: DataFrame, spec: TrendSpec, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Split by entity into train and holdout sets. Hold out nothing if training would lack a class."""
    is_holdout = F.pmod(F.xxhash64(*spec.keys), F.lit(100)) < percent
    if not all(
        examples.filter(~is_holdout).select(F.sum(CHURNED), F.sum(STAYED)).first()
    ):
        is_holdout = F.lit(False)
    return examples.filter(~is_holdout), examples.filter(is_holdout)


def _compute_holdout_aucs(
    holdout_df: DataFrame, full_weights: np.ndarray, steps: list[SelectionStep]
) -> dict[int, float | None]:
    """Return the holdout AUC keyed by number of selected features; key 0 is the full model."""
    subset_scores = (
        dot(F.slice("_chosen", 1, len(step.weights)), step.weights) for step in steps
    )
    scores = F.array(dot(INPUTS, full_weights), *subset_scores)
    auc_df = compute_auc(holdout_df, scores)
    return dict(auc_df.select(SCORE_NO, "auc").collect())
