"""Cluster entities by trend shape, independent of magnitude."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.columns import lookup, alias_columns
from slopewise.functions.numbers import to_scaled_units
from slopewise.operators.series import build_lag_series, weighted_sum
from slopewise.plans.formulas import build_trend_formulas
from slopewise.plans.names import window_name
from slopewise.plans.spec import TrendSpec
from slopewise.sources.workspace import materialize


def cluster_shapes(
    records: DataFrame, spec: TrendSpec, num_clusters: int = 6, num_runs: int = 2
) -> DataFrame:
    """Return each entity's shape (window slopes divided by mean magnitude) and k-means cluster.

    Keeps the lowest-cost model of several seeded runs. Cluster IDs are ordered by the centroid's
    latest slope, so cluster 0 declines fastest and IDs stay comparable between runs.
    """
    shapes_df = materialize(compute_trend_shapes(records, spec))
    if shapes_df.isEmpty():
        return shapes_df.withColumn("cluster_id", F.lit(0))

    feature_columns = shapes_df.drop(*spec.keys).columns
    vectors_df = shapes_df.withColumn(
        "_point", array_to_vector(F.array(*feature_columns))
    )
    # The block solver, which Spark picks for mostly flat shapes, fails on fewer points than k.
    kmeans = KMeans(
        k=num_clusters, featuresCol="_point", maxIter=100, tol=1e-3, solver="row"
    )
    models = [kmeans.setSeed(seed).fit(vectors_df) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = list(map(tuple, best_model.clusterCenters()))
    centroid_ranks = [sorted(centroids).index(centroid) for centroid in centroids]
    cluster_id = lookup(centroid_ranks, best_model.getPredictionCol()).alias(
        "cluster_id"
    )
    return best_model.transform(vectors_df).select(*shapes_df.columns, cluster_id)


def compute_trend_shapes(records: DataFrame, spec: TrendSpec) -> DataFrame:
    """Return each entity's latest window slopes, normalized by its series' mean absolute value."""
    series = build_lag_series(records, spec.but(num_month=1))
    y = to_scaled_units(series, spec.measure)
    magnitude = F.sum(F.abs(y.value)) / (y.scale * spec.feature_range)
    shape_columns = {}
    for window_number, formula in build_trend_formulas(spec)["velo_m"].items():
        normalized_slope = weighted_sum(series, spec.measure, formula) / magnitude
        shape_columns[window_name("shape", window_number)] = F.when(
            magnitude > 0, normalized_slope
        ).otherwise(0.0)
    return series.groupBy(*spec.keys).agg(*alias_columns(shape_columns))
