"""Goodness of fit, rolling regression and trend break detection.

Window functions in this module run over each entity's aggregated periods, never its raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType

from slopewise.functions import dates
from slopewise.functions.columns import ascending_sequence
from slopewise.functions.numbers import exact_square, to_scaled_units, finite_or_null
from slopewise.functions.regression import Line, Weights, centered_weight, x_variation
from slopewise.operators.resolve import resolve_spec, resolve_history
from slopewise.operators.series import (
    AGE,
    build_lag_series,
    reduce_by_age,
    weighted_sum,
    with_age,
)
from slopewise.plans.calendar import first_day
from slopewise.plans.formulas import slope, window_points
from slopewise.plans.names import WINDOW_NO
from slopewise.plans.spec import PanelSpec, TrendSpec


def fit_quality(records: DataFrame, spec: TrendSpec) -> DataFrame:
    """Compute the slope, R-squared and standard error of the slope for each window.

    `r_squared` is null for a constant window; the standard error is null for a window of size 2.
    """
    spec = resolve_spec(records, spec)
    series = build_lag_series(records, spec)
    size = spec.window_size
    windows = F.arrays_zip(
        F.lit(list(spec.window_nos)), F.lit(list(spec.window_starts))
    )
    y = to_scaled_units(series, spec.measure)
    weights = Weights.in_window(F.col(AGE) - F.col("_start"), size)
    line = Line.fit(y, weights, size)
    window_value = F.when(weights.total > 0, y.value)
    sum_squares = F.sum(F.when(weights.total > 0, exact_square(series, spec.measure)))
    total_ss, residual_ss = line.variation(
        sum_squares, F.count(window_value), F.var_pop(window_value)
    )
    return (
        series.select("*", F.inline(windows).alias(WINDOW_NO, "_start"))
        .groupBy(*spec.labels, WINDOW_NO)
        .agg(
            line.slope.alias("velo_m"),
            F.try_divide(total_ss - residual_ss, total_ss).alias("r_squared"),
            F.sqrt(_residual_variance(residual_ss, size) / x_variation(size)).alias(
                "slope_stderr"
            ),
        )
    )


def gap_aware_velocity(records: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute the full-range slope both with zero-filled gaps and from valid observations only.

    A decline in `velo_m` alone indicates less frequent activity; a decline in `observed_velo_m` too
    indicates lower values per active period. The latter is null with fewer than two valid values.
    """
    series = build_lag_series(records, spec)
    slope_formula = slope(window_points(spec.feature_range))
    value = finite_or_null(series, spec.measure)
    return series.groupBy(*spec.labels).agg(
        F.count(value).cast("int").alias("usable_periods"),
        weighted_sum(series, spec.measure, slope_formula).alias("velo_m"),
        F.regr_slope(value, spec.feature_range - F.col(AGE)).alias("observed_velo_m"),
    )


def rolling_velocity(records: DataFrame, spec: PanelSpec) -> DataFrame:
    """Fit a rolling regression over the feature range at each period with a full range of history.

    `observed_periods` counts the periods in the fit that have records and are not zero-filled.

    The sums change only when a period enters or leaves the range. Integers of up to 32 bits use
    incremental running sums, which are exact. Other types would accumulate rounding errors, so
    their sums are recomputed over the range at each change.
    """
    spec, recorded_periods = resolve_history(records, spec)
    size = spec.feature_range
    age = F.col(AGE)
    sign = F.col("_sign")
    periods = reduce_by_age(with_age(records, spec), spec)
    y = to_scaled_units(periods, spec.measure)

    entity_window = Window.partitionBy(*spec.keys).orderBy(F.desc("_from_age"))
    cumulative_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if isinstance(
        periods.schema[spec.measure].dataType, ByteType | ShortType | IntegerType
    ):
        term = sign * y.value
        sum_window = cumulative_window
    else:
        term = F.when(sign > 0, y.value)
        sum_window = entity_window.rangeBetween(1 - size, 0)
    intervals = (
        periods.withColumn("_sign", F.explode(F.lit([1, -1])))
        .withColumn("_from_age", F.when(sign > 0, age).otherwise(age - size))
        .select(
            *spec.keys,
            "_from_age",
            F.lead("_from_age").over(entity_window).alias("_next_change"),
            F.sum(sign).over(cumulative_window).cast("int").alias("observed_periods"),
            F.sum(term).over(sum_window).alias("_total"),
            F.sum(term * age).over(sum_window).alias("_aged_total"),
        )
        .filter(F.col("observed_periods") > 0)
    )
    scoring_ages = ascending_sequence(
        F.greatest(F.col("_next_change") + 1, F.lit(0)),
        F.least("_from_age", F.lit(recorded_periods - size)),
    )
    line = _line_from_totals(age, size, y.scale)
    return intervals.withColumn(AGE, F.explode(scoring_ages)).select(
        *spec.keys,
        _period_start(spec).alias("scoring_day"),
        "observed_periods",
        line.slope.alias("velo_m"),
        line.value_at(size).alias("velo_b"),
    )


def trend_breaks(
    records: DataFrame, spec: PanelSpec, min_observed: int, num_stddevs: float = 4
) -> DataFrame:
    """Find periods whose `value` deviates from the trend fitted over the preceding range.

    A break differs from `expected` by more than `num_stddevs` times `residual_sd`. A period is
    tested only if it has a value and at least `min_observed` periods in that range have records.
    A perfect fit provides no noise estimate, so it never produces a break.
    """
    spec = resolve_spec(records, spec)
    size, age = spec.feature_range, F.col(AGE)
    periods = reduce_by_age(with_age(records, spec), spec)
    y = to_scaled_units(periods, spec.measure)

    lookback_window = Window.partitionBy(*spec.keys).orderBy(AGE).rangeBetween(1, size)
    rolling_stats = periods.select(
        *spec.keys,
        AGE,
        finite_or_null(periods, spec.measure).alias("value"),
        F.count("*").over(lookback_window).alias("_observed"),
        F.sum(y.value).over(lookback_window).alias("_total"),
        F.sum(y.value * age).over(lookback_window).alias("_aged_total"),
        F.sum(exact_square(periods, spec.measure))
        .over(lookback_window)
        .alias("_squares"),
        F.var_pop(y.value).over(lookback_window).alias("_variance"),
    )
    line = _line_from_totals(age + 1, size, y.scale)
    residual_ss = line.variation(
        F.col("_squares"), F.col("_observed"), F.col("_variance")
    ).residual
    abs_error = F.abs(F.col("value") - F.col("expected"))
    residual_sd = F.col("residual_sd")
    return (
        rolling_stats.filter(F.col("_observed") >= min_observed)
        .select(
            *spec.keys,
            _period_start(spec).alias("period_start"),
            "value",
            line.value_at(-1).alias("expected"),
            F.sqrt(_residual_variance(residual_ss, size)).alias("residual_sd"),
        )
        .filter((residual_sd > 0) & (abs_error > num_stddevs * residual_sd))
    )


def _line_from_totals(end_age: Column, size: int, scale: float) -> Line:
    """Build a regression line from sum(y) and sum(y * age), which are independent of the offset."""
    total = F.col("_total")
    return Line(
        total,
        total * centered_weight(-end_age, size) - 2 * F.col("_aged_total"),
        size,
        scale,
    )


def _residual_variance(residual_ss: Column, size: int) -> Column:
    return F.try_divide(residual_ss, F.lit(size - 2))


def _period_start(spec: PanelSpec) -> Column:
    latest_period = dates.literal(first_day(spec.scoring_day, spec.mode))
    return dates.subtract_periods(latest_period, F.col(AGE), spec.mode)
