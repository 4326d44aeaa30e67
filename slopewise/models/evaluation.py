"""Compute the exact area under the ROC curve (AUC) for multiple scores at once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.models.labels import CHURNED, STAYED, resolve_label_months, with_labels
from slopewise.operators.ranking import with_weight_below
from slopewise.operators.resolve import resolve_measures
from slopewise.operators.trend import compute_latest_slopes
from slopewise.plans.names import MEASURE
from slopewise.plans.spec import PanelSpec
from slopewise.sources.tables import create_local_dataframe

SCORE_NO = "score_no"


def compute_auc(examples: DataFrame, scores: Column | str) -> DataFrame:
    """Return the label counts and `auc` for each index (`SCORE_NO`) in an array of scores.

    AUC is the probability that a churned example scores higher than a retained one. Ties count as
    half, and the result is null if either class is missing. Pairs are counted from cumulative sums
    over the distinct scores, which avoids a cross join.
    """
    churned, stayed = F.sum(CHURNED), F.sum(STAYED)
    counts = [churned.alias(CHURNED), stayed.alias(STAYED)]
    distribution = (
        examples.select(CHURNED, STAYED, F.posexplode(scores).alias(SCORE_NO, "_score"))
        .groupBy(SCORE_NO, "_score")
        .agg(*counts)
    )
    u_statistic = F.sum(F.col(CHURNED) * (F.col("weight_below") + F.col(STAYED) / 2))
    return (
        with_weight_below(distribution, [SCORE_NO], "_score", STAYED)
        .groupBy(SCORE_NO)
        .agg(
            *counts,
            F.try_divide(u_statistic, churned.cast("double") * stayed).alias("auc"),
        )
    )


def compute_auc_by_window(
    records: DataFrame,
    spec: PanelSpec,
    label_counts: DataFrame,
    window_sizes: Sequence[int],
) -> DataFrame:
    """Return the AUC of negated velocity as a churn score, for each measure and window size."""
    spec = resolve_measures(records, spec)
    if not all(2 <= size <= spec.feature_range for size in window_sizes):
        raise ValueError(f"window sizes must lie between 2 and {spec.feature_range}")
    spec, months = resolve_label_months(spec, label_counts)
    slopes_df = compute_latest_slopes(records, spec, window_sizes, months)
    negated_slopes = F.array(*map(F.negative, slopes_df.columns[len(spec.labels) :]))
    auc_df = compute_auc(with_labels(slopes_df, spec, label_counts), negated_slopes)

    candidates = product(spec.measures, dict.fromkeys(window_sizes))
    candidate_rows = [(index, *candidate) for index, candidate in enumerate(candidates)]
    schema = f"{SCORE_NO} int, {MEASURE} string, window_size int"
    report_df = create_local_dataframe(
        records.sparkSession, candidate_rows, schema
    ).join(auc_df, SCORE_NO, "left")
    return report_df.fillna(0, [CHURNED, STAYED]).drop(SCORE_NO)
