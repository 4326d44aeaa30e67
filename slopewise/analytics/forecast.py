"""Forecast by extrapolating trend lines, and backtest forecast accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.functions.columns import lookup
from slopewise.operators.series import (
    AGE,
    any_observed,
    build_lag_series,
    value_at,
    weighted_sum,
)
from slopewise.operators.trend import trend_features
from slopewise.plans.formulas import line_at, window_points
from slopewise.plans.names import SCORING_DATE, feature_name
from slopewise.plans.spec import PanelSpec, TrendSpec

# Age of the forecast target period.
TARGET = -1


def project(records: DataFrame, spec: TrendSpec, max_horizon: int = 3) -> DataFrame:
    """Each entity's measure 1 to `horizons` periods after the scoring day.

    `linear_value` follows the newest velocity line. `curved_value` lets its slope keep changing
    by the acceleration once per stride, counted from the middle of the newest window.
    """
    slope = F.col(feature_name("velo_m", spec.measure, spec.start_period))
    intercept = F.col(feature_name("velo_b", spec.measure, spec.start_period))
    acceleration = F.col(feature_name("accel_m", spec.measure))
    horizon = F.col("horizon")
    linear = slope * (spec.feature_range + horizon) + intercept
    midpoint_offset = horizon + (spec.window_size - 1) / 2
    quadratic_term = F.try_divide(
        acceleration * midpoint_offset**2, F.lit(2 * spec.stride_size)
    )
    latest_period = dates.period_start(F.col(SCORING_DATE), spec.mode)
    return (
        trend_features(records, spec.but(num_month=1))
        .withColumn("horizon", F.explode(F.lit(list(range(1, max_horizon + 1)))))
        .select(
            *spec.keys,
            horizon,
            dates.subtract_periods(latest_period, -horizon, spec.mode).alias(
                "target_period"
            ),
            linear.alias("linear_value"),
            (linear + quadratic_term).alias("curved_value"),
        )
    )


def build_backtest_series(records: DataFrame, spec: PanelSpec) -> DataFrame:
    """Build the series preceding each scoring date, plus the scoring period at age `TARGET`."""
    extended_series = build_lag_series(
        records, spec.but(feature_range=spec.feature_range + 1)
    )
    return extended_series.withColumn(AGE, F.col(AGE) + TARGET)


def line_forecast(series: DataFrame, measure: str, window_size: int) -> Column:
    """Return an aggregate expression that extrapolates the latest window's trend to `TARGET`."""
    return weighted_sum(series, measure, line_at(window_points(window_size), TARGET))


def backtest(
    records: DataFrame, spec: PanelSpec, window_sizes: Sequence[int]
) -> DataFrame:
    """Compute linear forecast error metrics for each target period and window size.

    The spec's scoring dates are the targets. `naive_mae` is the MAE of a last-value baseline.
    """
    series = build_backtest_series(records, spec)
    measure = spec.measure
    forecasts = [line_forecast(series, measure, size) for size in window_sizes]
    predictions = (
        series.groupBy(*spec.labels)
        .agg(
            any_observed(0, spec.feature_range).alias("_has_history"),
            value_at(series, measure, TARGET).cast("double").alias("_actual"),
            value_at(series, measure, 0).cast("double").alias("_last"),
            F.array(*forecasts).alias("_forecasts"),
        )
        .filter(F.col("_has_history"))
        .select("*", F.posexplode("_forecasts").alias("_size_no", "_forecast"))
    )
    error, naive_error = (
        F.col(name) - F.col("_actual") for name in ("_forecast", "_last")
    )
    return predictions.groupBy(
        dates.period_start(F.col(SCORING_DATE), spec.mode).alias("target_period"),
        lookup(window_sizes, "_size_no").alias("window_size"),
    ).agg(
        F.count("*").alias("entity_count"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(naive_error)).alias("naive_mae"),
    )
