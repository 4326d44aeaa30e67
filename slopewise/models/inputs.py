"""Aggregate example inputs into the sufficient statistics for fitting a linear model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.models.labels import CHURNED, STAYED

INPUTS = "_inputs"

# Maps the inputs (one row per example) and both label counts to each example's weight and target.
Weighting = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]

# Sentinel row number for the input minima and maxima emitted alongside the Gram matrix rows.
BOUNDS = -1


class Moments(NamedTuple):
    """Weighted population statistics of the inputs and target."""

    means: np.ndarray
    covariances: np.ndarray
    with_target: np.ndarray
    target_mean: float
    target_variance: float


def compute_input_moments(
    examples: DataFrame, num_inputs: int, weighting_fn: Weighting
) -> Moments:
    """Compute the weighted moments of `INPUTS` in one pass. Requires at least one example.

    A constant input has covariances of exactly 0. Each task computes a partial Gram matrix and
    Spark sums them, so the amount of data collected to the driver depends only on `num_inputs`.
    """
    matrix_size = num_inputs + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((matrix_size, matrix_size))
        bounds = []
        for batch in filter(len, batches):
            inputs = batch[INPUTS].flatten().to_numpy().reshape(len(batch), num_inputs)
            bounds += [inputs.min(axis=0), inputs.max(axis=0)]
            weights, target = weighting_fn(
                inputs, batch[CHURNED].to_numpy(), batch[STAYED].to_numpy()
            )
            terms = np.column_stack([np.ones(len(batch)), inputs, target])
            terms *= np.sqrt(weights)[:, None]
            partial_gram += terms.T @ terms
        if bounds:
            rows = [*partial_gram, np.min(bounds, axis=0), np.max(bounds, axis=0)]
            yield pa.record_batch(
                {"row_no": [*range(matrix_size), BOUNDS, BOUNDS], "row": rows}
            )

    row = array_to_vector("row")
    row_agg = F.when(F.col("row_no") == BOUNDS, Summarizer.std(row)).otherwise(
        Summarizer.sum(row)
    )
    totals = dict(
        examples.select(INPUTS, CHURNED, STAYED)
        .mapInArrow(aggregate_partition, "row_no long, row array<double>")
        .groupBy("row_no")
        .agg(row_agg)
        .collect()
    )
    gram = np.array([totals[row_no].toArray() for row_no in range(matrix_size)])
    gram /= gram[0, 0]
    means = gram[0, 1:]
    has_variance = np.append(totals[BOUNDS].toArray() > 0, True)
    joint_cov = np.where(
        np.outer(has_variance, has_variance), gram[1:, 1:] - np.outer(means, means), 0
    )
    return Moments(
        means[:-1],
        joint_cov[:-1, :-1],
        joint_cov[-1, :-1],
        means[-1],
        max(joint_cov[-1, -1], 0),
    )
