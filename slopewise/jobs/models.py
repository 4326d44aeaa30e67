"""Machine learning jobs built on trend features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.analytics.correlation import principal_components
from slopewise.functions import dates
from slopewise.jobs.catalog import (
    BILLED_MEASURES,
    DATA_REVENUE,
    FOUR_MONTHS,
    NEWEST_MONTH,
)
from slopewise.models.churn import ChurnModel, score_churn, train_churn_model
from slopewise.models.clusters import cluster_shapes
from slopewise.models.evaluation import compute_auc_by_window
from slopewise.models.forecaster import train_and_forecast
from slopewise.models.labels import count_labels
from slopewise.models.robust import fit_robust_lines
from slopewise.models.scaling import scale_features, fit_scaling_params
from slopewise.models.selection import select_features
from slopewise.operators.resolve import resolve_spec
from slopewise.operators.trend import trend_features
from slopewise.plans.names import SCORING_DATE, Layout, feature_names
from slopewise.sources.stored import StoredTable
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import new_workspace, stage_to_parquet


def feature_scaling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_day: date | None = None,
) -> DataFrame:
    """Clip and standardize KPI features with stored parameters fit on the three prior months."""
    kpi_df = read_table(spark, data_dir, "kpi_monthly")
    spec = resolve_spec(kpi_df, FOUR_MONTHS.on(scoring_day))
    features_df = stage_to_parquet(
        trend_features(kpi_df, spec, Layout.BY_MEASURE), "unscaled"
    )
    train_df = features_df.filter(F.col(SCORING_DATE) < dates.literal(spec.scoring_day))
    feature_cols = feature_names([None], spec.window_nos)
    params_table = StoredTable(spark, output_dir or new_workspace(spark, "scales"))
    params_table.overwrite(
        fit_scaling_params(train_df, feature_cols),
        scoring_day=spec.scoring_day.isoformat(),
    )
    return scale_features(features_df, params_table.read(), feature_cols)


def robust_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 12-month data revenue velocity that is robust to one outlier bill or credit."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return fit_robust_lines(revenue_df, DATA_REVENUE.but(feature_range=12))


def trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into six segments by the shape of their data revenue trend."""
    return cluster_shapes(read_table(spark, data_dir, "revenue_monthly"), DATA_REVENUE)


def trend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each subscriber's KPI velocities to five principal components."""
    return principal_components(
        read_table(spark, data_dir, "kpi_monthly"), NEWEST_MONTH
    )


def revenue_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest month's data revenue with linear trend and trained model forecasts."""
    forecasts_df = train_and_forecast(
        read_table(spark, data_dir, "revenue_monthly"), DATA_REVENUE
    )
    return forecasts_df.withColumnRenamed("actual", "actual_rev")


def churn_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a churn model on earlier months, save it, and score the latest four months."""
    model_dir = output_dir or new_workspace(spark, "churn_model")
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    spec = resolve_spec(revenue_df, FOUR_MONTHS)
    train_churn_model(revenue_df, spec, _label_counts(spark, data_dir)).save(
        spark, model_dir
    )
    return score_churn(revenue_df, spec, ChurnModel.load(spark, model_dir))


def churn_signal_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each revenue velocity's univariate churn AUC for windows of two to seven months."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    spec = NEWEST_MONTH.but(measures=BILLED_MEASURES)
    return compute_auc_by_window(
        revenue_df, spec, _label_counts(spark, data_dir), range(2, 8)
    )


def churn_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rank a small set of KPI features that predicts churn nearly as well as all 320."""
    kpi_df = read_table(spark, data_dir, "kpi_monthly")
    return select_features(kpi_df, NEWEST_MONTH, _label_counts(spark, data_dir))


def _label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    labels_df = read_table(spark, data_dir, "churn_labels")
    return count_labels(labels_df, NEWEST_MONTH, "month_id", "churned")
