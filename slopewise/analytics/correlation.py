"""How the velocities of many measures move together.

Spark sums over the entities and projects them. Only matrices with one row and column per measure
are handled locally.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.columns import dot, alias_columns
from slopewise.operators.resolve import resolve_spec
from slopewise.operators.trend import compute_latest_velocity
from slopewise.plans.spec import TrendSpec
from slopewise.sources.tables import create_local_dataframe
from slopewise.sources.workspace import materialize

VELOCITIES = "_velocities"
PAIR_SCHEMA = (
    "measure_a string, measure_b string, entity_count bigint, correlation double"
)


class JointStatistics(NamedTuple):
    """Multivariate statistics. Constant variables have zero standard deviation and correlation."""

    count: int
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray

    @property
    def covariances(self) -> np.ndarray:
        return self.correlations * np.outer(self.deviations, self.deviations)


def velocity_correlations(records: DataFrame, spec: TrendSpec) -> DataFrame:
    """Compute the Pearson correlation of the latest velocities for each pair of measures.

    The correlation is null if either velocity is constant across entities.
    """
    spec = resolve_spec(records, spec.but(num_month=1))
    measures = sorted(spec.measures)
    stats = compute_joint_statistics(
        _velocities(records, spec.but(measures=measures)), VELOCITIES, len(measures)
    )
    has_variance = stats.deviations > 0
    pairs = [
        (
            a,
            b,
            stats.count,
            stats.correlations[i, j] if has_variance[i] and has_variance[j] else None,
        )
        for (i, a), (j, b) in combinations(enumerate(measures), 2)
    ]
    return create_local_dataframe(records.sparkSession, pairs, PAIR_SCHEMA)


def principal_components(
    records: DataFrame, spec: TrendSpec, num_components: int = 5
) -> DataFrame:
    """Compute each entity's PCA scores (`pc1`, `pc2`, ...) from its standardized velocities.

    Constant velocities are excluded. Components beyond the number of remaining measures are 0.
    """
    spec = resolve_spec(records, spec.but(num_month=1))
    velocities = _velocities(records, spec)
    stats = compute_joint_statistics(velocities, VELOCITIES, len(spec.measures))
    components = {
        f"pc{number}": dot(VELOCITIES, weights) - float(weights @ stats.means)
        for number, weights in enumerate(
            _component_weights(stats, num_components), start=1
        )
    }
    return velocities.select(*spec.keys, *alias_columns(components))


def compute_joint_statistics(
    df: DataFrame, array_column: Column | str, size: int
) -> JointStatistics:
    """Compute population statistics for arrays of `size` doubles. Scans `df` multiple times."""
    count = df.count()
    if count < 2:
        return JointStatistics(
            count, np.zeros(size), np.zeros(size), np.zeros((size, size))
        )
    vectors = df.select(array_to_vector(array_column).alias("vector"))
    summary = vectors.select(
        Summarizer.metrics("mean", "std").summary(F.col("vector"))
    ).first()[0]
    stddevs = summary.std.toArray() * np.sqrt((count - 1) / count)
    # Spark treats very small variances as zero, so scale to unit variance first.
    scale_factors = np.divide(1, stddevs, out=np.zeros(size), where=stddevs > 0)
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(scale_factors), inputCol="vector", outputCol="scaled"
    )
    correlations = (
        Correlation.corr(scaler.transform(vectors), "scaled").first()[0].toArray()
    )
    return JointStatistics(
        count, summary.mean.toArray(), stddevs, np.nan_to_num(correlations)
    )


def _velocities(records: DataFrame, spec: TrendSpec) -> DataFrame:
    velocity_array = F.array(*spec.measures).alias(VELOCITIES)
    return materialize(
        compute_latest_velocity(records, spec).select(*spec.keys, velocity_array)
    )


def _component_weights(stats: JointStatistics, num_components: int) -> np.ndarray:
    """Return PCA weights for centred, unscaled variables, ordered by descending eigenvalue."""
    weights = np.zeros((num_components, len(stats.means)))
    has_variance = stats.deviations > 0
    _, eigenvectors = np.linalg.eigh(
        stats.correlations[np.ix_(has_variance, has_variance)]
    )
    for row, loadings in zip(weights, eigenvectors.T[::-1], strict=False):
        # Eigenvector signs are arbitrary; make the largest loading positive for reproducibility.
        row[has_variance] = (
            loadings
            * np.sign(loadings[np.abs(loadings).argmax()])
            / stats.deviations[has_variance]
        )
    return weights
