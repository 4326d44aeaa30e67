"""Estimate an outlier-robust velocity with least absolute deviations (LAD) regression."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.series import build_lag_series, values_by_age, weighted_sum
from slopewise.plans import formulas
from slopewise.plans.spec import PanelSpec

# Each step halves the interval; this many steps exhaust double precision.
BISECTION_STEPS = 60


def fit_robust_lines(records: DataFrame, spec: PanelSpec) -> DataFrame:
    """Fit a LAD line to each entity's latest feature range, with x = feature_range - age.

    `abs_error` is the sum of absolute residuals; `velo_m` is the least-squares slope.
    """
    series = build_lag_series(records, spec.but(num_month=1))
    series_length = spec.feature_range
    ols_formula = formulas.slope(formulas.window_points(series_length))
    return (
        series.groupBy(*spec.keys)
        .agg(
            weighted_sum(series, spec.measure, ols_formula).alias("velo_m"),
            values_by_age(series, spec.measure, series_length)
            .cast("array<double>")
            .alias("_values"),
        )
        .withColumn("_line", _make_line_solver(series_length)("_values"))
        .select(*spec.keys, "velo_m", "_line.*")
    )


def _make_line_solver(series_length: int):
    """Build an Arrow UDF that fits LAD lines to fixed-length series, ordered latest value first.

    For a given slope, the optimal intercept is the median offset, and the error is the sum of the
    upper half of the offsets minus that of the lower half. The error is convex in the slope, and
    decreases while the upper half has the larger sum of x, so bisection finds its minimum.
    A UDF is needed because built-in functions cannot iterate; it is vectorized per Arrow batch.
    """
    half = series_length // 2
    x = np.arange(series_length, 0, -1)

    @F.arrow_udf("robust_m double, robust_b double, abs_error double")
    def fit_lad_line(series: pa.Array) -> pa.Array:
        y = series.flatten().to_numpy().reshape(-1, series_length)
        diffs = y[:, :-1] - y[:, 1:]
        low, high = diffs.min(axis=1), diffs.max(axis=1)
        for _ in range(BISECTION_STEPS):
            slope = (low + high) / 2
            x_by_offset = x[np.argsort(y - np.outer(slope, x), axis=1, kind="stable")]
            is_slope_too_low = x_by_offset[:, -half:].sum(axis=1) > x_by_offset[
                :, :half
            ].sum(axis=1)
            low = np.where(is_slope_too_low, slope, low)
            high = np.where(is_slope_too_low, high, slope)
        offsets = y - np.outer(high, x)
        intercept = np.median(offsets, axis=1)
        error = np.abs(offsets - intercept[:, None]).sum(axis=1)
        fitted = {"robust_m": high, "robust_b": intercept, "abs_error": error}
        return pa.record_batch(fitted).to_struct_array()

    return fit_lad_line
