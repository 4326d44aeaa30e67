"""Compute the five sums of each linear regression, for users who derive their own statistics.

The sums include every point, observed or not, so the sums of x are the same in every row.
As in `fitting`, they are written as SQL because there are too many to build from `Column` objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.columns import sum_columns_sql
from slopewise.functions.numbers import to_scaled_units, scale_of
from slopewise.operators.resolve import resolve_spec
from slopewise.operators.series import AGE, build_lag_series
from slopewise.operators.trend import trend_features
from slopewise.operators.windows import unpivot_windows
from slopewise.plans.names import feature_name, window_name
from slopewise.plans.spec import TrendSpec

MOMENTS = ("xy", "x", "x2", "y", "y2")
WINDOW_TAG = "pm"


def velocity_moments(
    records: DataFrame, spec: TrendSpec, *, wide: bool = True
) -> DataFrame:
    """Sum x*y, x, x*x, y and y*y over each window, as `sumv_{moment}_window_{measure}`.

    The wide format adds the suffix `_pm{window_no}`; the long format has one row per window.
    """
    spec = resolve_spec(records, spec)
    series = build_lag_series(records, spec)
    point_columns = {m: to_scaled_units(series, m).value for m in spec.measures}
    point_columns["_x"] = spec.feature_range - F.col(AGE)
    max_xs = [spec.feature_range - start for start in spec.window_starts]
    x_ranges = [range(max_x - spec.window_size + 1, max_x + 1) for max_x in max_xs]

    names = {
        (moment, m): feature_name(f"sumv_{moment}", m)
        for moment, m in _moment_measure_pairs(spec)
    }
    sums = {
        window_name(name, window_no, WINDOW_TAG): _sums_over_rows(
            m, scale_of(series, m), xs
        )[moment]
        for (moment, m), name in names.items()
        for window_no, xs in zip(spec.window_nos, x_ranges, strict=True)
    }
    moments = (
        series.withColumns(point_columns)
        .groupBy(*spec.labels)
        .agg(*map(F.expr, sums.values()))
        .toDF(*spec.labels, *sums)
    )
    if wide:
        return moments
    by_window = unpivot_windows(list(names.values()), spec.window_nos, WINDOW_TAG)
    return moments.select(*spec.labels, by_window)


def acceleration_moments(records: DataFrame, spec: TrendSpec) -> DataFrame:
    """Compute the regression sums over the window slopes, as `suma_{moment}_window_{measure}`."""
    spec = resolve_spec(records, spec)
    xs = range(spec.window_count, 0, -1)
    slopes = {
        m: [feature_name("velo_m", m, n) for n in spec.window_nos]
        for m in spec.measures
    }
    sums = {
        feature_name(f"suma_{moment}", m): _sums_over_columns(slopes[m], xs)[moment]
        for moment, m in _moment_measure_pairs(spec)
    }
    moments = trend_features(records, spec).select(
        *spec.labels, *map(F.expr, sums.values())
    )
    return moments.toDF(*spec.labels, *sums)


def _moment_measure_pairs(spec: TrendSpec) -> list[tuple[str, str]]:
    return [(moment, measure) for moment in MOMENTS for measure in spec.measures]


def _sums_over_rows(measure: str, scale: float, xs: range) -> dict[str, str]:
    """Return the SQL aggregate for each moment, over the rows whose `_x` is in `xs`."""
    y = f"if(_x >= {min(xs)} AND _x <= {max(xs)}, `{measure}`, 0D)"
    return _sums_of_x(xs) | {
        "xy": f"sum({y} * _x) / {scale}D",
        "y": f"sum({y}) / {scale}D",
        "y2": f"sum({y} * `{measure}`) / {scale**2}D",
    }


def _sums_over_columns(y_columns: list[str], xs: range) -> dict[str, str]:
    return _sums_of_x(xs) | {
        "xy": sum_columns_sql(
            [f"`{y}` * {x}" for x, y in zip(xs, y_columns, strict=True)]
        ),
        "y": sum_columns_sql([f"`{y}`" for y in y_columns]),
        "y2": sum_columns_sql([f"`{y}` * `{y}`" for y in y_columns]),
    }


def _sums_of_x(xs: range) -> dict[str, str]:
    return {"x": str(sum(xs)), "x2": str(sum(x * x for x in xs))}
