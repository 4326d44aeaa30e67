"""Velocity and acceleration features.

*Velocity* is the least-squares line through each sliding window of a zero-filled series, at
x = feature_range - age. *Acceleration* is the line through the window slopes, at x = 1 for the
oldest window up to the number of windows; with a single window it is undefined and null.
Both are returned as a slope (`_m`) and an intercept (`_b`).

Fitting never adds a shuffle. The spec determines the strategy, and all give the same values:

- up to a few dozen features are computed as sums in a single aggregation by entity;
- larger feature sets use a projection, if the history is short enough to store in lag arrays;
- otherwise windows and measures are fitted as rows, then pivoted to columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.columns import lookup
from slopewise.functions.numbers import (
    ScaledColumn,
    to_scaled_units,
    scale_of,
    units_sql,
)
from slopewise.operators import windows
from slopewise.operators.fitting import MeasurePosition, Label, fit_arrays, fit_rows
from slopewise.operators.resolve import resolve_spec
from slopewise.operators.series import (
    AGE,
    LAGS,
    can_use_lag_arrays,
    build_lag_arrays,
    build_lag_series,
    build_unaggregated_series,
)
from slopewise.plans.formulas import slope, build_trend_formulas, window_points
from slopewise.plans.names import (
    MEASURE,
    WINDOW_NO,
    Layout,
    acceleration_names,
    feature_names,
    lag_name,
    velocity_names,
)
from slopewise.plans.spec import PanelSpec, TrendSpec

# Well above this limit, an aggregation no longer compiles to one loop and runs ten times slower.
MAX_SUMS = 56
MAX_WINDOWS_PER_AGGREGATION = 8


def trend_features(
    records: DataFrame,
    spec: TrendSpec,
    layout: Layout | str = Layout.WIDE,
    scoring_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Compute the velocity and acceleration of every measure, per entity and scoring date.

    An entity gets rows for a scoring date if it has a record in that date's range. Missing
    periods, nulls and NaN are treated as 0, so every fit uses all the points of its window.
    `scoring_dates` overrides the spec's dates, and `scoring_day` then defaults to the latest one.
    """
    if scoring_dates:
        spec = spec.but(scoring_day=spec.scoring_day or max(scoring_dates))
    layout, spec = Layout(layout), resolve_spec(records, spec)
    scoring_dates = sorted(set(scoring_dates or spec.scoring_dates))
    use_single_agg = _can_use_single_aggregation(spec, layout)
    if use_single_agg and spec.aggregate == "sum" and len(scoring_dates) == 1:
        # A fit is itself a sum, so pre-aggregating by period would only add a shuffle.
        return fit_trends(
            build_unaggregated_series(records, spec, scoring_dates), spec, layout
        )
    if not use_single_agg and can_use_lag_arrays(spec, scoring_dates):
        lags = build_lag_arrays(
            records, spec, scoring_dates, _to_units_array(records, spec.measures)
        )
        return _fit_lag_arrays(
            lags, [scale_of(records, m) for m in spec.measures], spec, layout
        )
    return fit_trends(build_lag_series(records, spec, scoring_dates), spec, layout)


def panel_trend_features(
    panel: DataFrame, spec: TrendSpec, layout: Layout | str = Layout.WIDE
) -> DataFrame:
    """Compute trend features from a wide lag panel.

    Use this to try other window settings without rereading the source or shuffling. The panel must
    contain the spec's keys, the scoring date and `{measure}_tm{age}` columns. By default, all
    measures in the panel are used.
    """
    if spec.measures is None:
        suffix = lag_name("", 0)
        inferred = [
            name.removesuffix(suffix) for name in panel.columns if name.endswith(suffix)
        ]
        spec = spec.but(
            measures=[name for name in inferred if name not in spec.exclude]
        )
    cols_by_age = [
        [lag_name(m, age) for m in spec.measures] for age in range(spec.feature_range)
    ]
    if missing := [
        name for name in chain(spec.labels, *cols_by_age) if name not in panel.columns
    ]:
        raise ValueError(f"the panel lacks the columns {missing}")
    scales, *conflicts = {
        tuple(scale_of(panel, name) for name in names) for names in cols_by_age
    }
    if conflicts:
        raise TypeError(
            "all lags of a measure must have the same number of decimal places"
        )
    lags = F.array(*(_to_units_array(panel, names) for names in cols_by_age)).alias(
        LAGS
    )
    return _fit_lag_arrays(
        panel.select(*spec.labels, lags), scales, spec, Layout(layout)
    )


def compute_latest_velocity(records: DataFrame, spec: TrendSpec) -> DataFrame:
    """Return the latest window's slope per entity and scoring date, named after each measure."""
    spec = resolve_spec(records, spec)
    slopes = compute_latest_slopes(
        records, spec, [spec.window_size], spec.scoring_dates
    )
    return slopes.toDF(*spec.labels, *spec.measures)


def compute_latest_slopes(
    records: DataFrame,
    spec: PanelSpec,
    window_sizes: Sequence[int],
    scoring_dates: Sequence[date],
) -> DataFrame:
    """Return the latest slope for each measure and window size, per entity and scoring date."""
    formulas = {"velo_m": {size: slope(window_points(size)) for size in window_sizes}}
    series = build_lag_series(records, spec, scoring_dates)
    return fit_rows(series, spec.labels, _scale_measures(series, spec), formulas)


def fit_trends(
    series: DataFrame, spec: TrendSpec, layout: Layout = Layout.WIDE
) -> DataFrame:
    """Compute trend features from a series DataFrame in the requested layout."""
    measures = _scale_measures(series, spec)
    if not layout.measures_in_rows and _count_required_sums(spec) <= MAX_SUMS:
        return _fit_series(series, spec.labels, measures, spec, layout)

    # Group by measure index, then map the indexes back to names.
    values, scales = zip(*measures.values(), strict=True)
    long_df = series.select(
        *spec.labels, AGE, F.posexplode(F.array(*values)).alias(MEASURE, "_y")
    )
    row_measure = {None: ScaledColumn(F.col("_y"), lookup(scales, MEASURE))}
    by_measure = _fit_series(
        long_df, [*spec.labels, MEASURE], row_measure, spec, layout
    )
    if layout.measures_in_rows:
        return by_measure.withColumn(MEASURE, lookup(spec.measures, MEASURE))
    return _measures_to_columns(by_measure, spec, layout)


def fit_groups(
    aged: DataFrame, spec: TrendSpec, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return any `aggregates`, then the wide features, per group. Requires an `AGE` column."""
    return fit_rows(
        aged, by, _scale_measures(aged, spec), build_trend_formulas(spec), **aggregates
    )


def _scale_measures(series: DataFrame, spec: PanelSpec) -> windows.Measures:
    return {measure: to_scaled_units(series, measure) for measure in spec.measures}


def _to_units_array(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(units_sql(df, name) for name in columns)})")


def _fit_lag_arrays(
    lags: DataFrame, scales: Sequence[float], spec: TrendSpec, layout: Layout
) -> DataFrame:
    by = spec.labels
    if layout.measures_in_rows:
        lags = lags.select(
            "*", F.posexplode(F.lit(list(spec.measures))).alias("_index", MEASURE)
        )
        measures = {None: MeasurePosition("_index", lookup(scales, "_index"))}
        by = [*by, MEASURE]
    else:
        measures = {
            measure: MeasurePosition(i, scales[i])
            for i, measure in enumerate(spec.measures)
        }
    fitted = fit_arrays(lags, by, measures, build_trend_formulas(spec))
    return _apply_window_layout(fitted, by, list(measures), spec, layout)


def _fit_series(
    series: DataFrame,
    by: list[str],
    measures: windows.Measures,
    spec: TrendSpec,
    layout: Layout,
) -> DataFrame:
    if spec.window_count <= MAX_WINDOWS_PER_AGGREGATION:
        fitted = fit_rows(series, by, measures, build_trend_formulas(spec))
        return _apply_window_layout(fitted, by, list(measures), spec, layout)
    fitted = windows.fit_each_window(series, by, measures, windows.Windows.of(spec))
    if layout.windows_in_rows:
        return windows.windows_to_rows(
            fitted, by, measures, spec.window_count, spec.start_period
        )
    return windows.windows_to_columns(fitted, by, measures, spec.window_nos)


def _apply_window_layout(
    fitted: DataFrame,
    by: list[str],
    labels: list[Label],
    spec: TrendSpec,
    layout: Layout,
) -> DataFrame:
    """Unpivot the window columns into rows if the layout requires it."""
    if not layout.windows_in_rows:
        return fitted
    by_window = windows.unpivot_windows(velocity_names(labels, [None]), spec.window_nos)
    return fitted.select(*by, by_window, *acceleration_names(labels))


def _measures_to_columns(
    by_measure: DataFrame, spec: TrendSpec, layout: Layout
) -> DataFrame:
    by = [*spec.labels, WINDOW_NO] if layout.windows_in_rows else spec.labels
    window_nos = [None] if layout.windows_in_rows else spec.window_nos
    return (
        by_measure.groupBy(*by)
        .pivot(MEASURE, list(range(len(spec.measures))))
        .agg(*map(F.first, feature_names([None], window_nos)))
        .toDF(
            *by,
            *(name for m in spec.measures for name in feature_names([m], window_nos)),
        )
        .select(*by, *feature_names(spec.measures, window_nos))
    )


def _count_required_sums(spec: TrendSpec) -> int:
    """Count the sums that one aggregation needs for all measures: two per fitted line."""
    line_count = (
        spec.window_count + 1 if spec.window_count <= MAX_WINDOWS_PER_AGGREGATION else 1
    )
    return 2 * line_count * len(spec.measures)


def _can_use_single_aggregation(spec: TrendSpec, layout: Layout) -> bool:
    """Return whether a single aggregation by entity can compute all features."""
    within_limits = (
        spec.window_count <= MAX_WINDOWS_PER_AGGREGATION
        and _count_required_sums(spec) <= MAX_SUMS
    )
    return within_limits and not layout.measures_in_rows
