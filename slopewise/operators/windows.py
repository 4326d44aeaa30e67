"""Fit each sliding window of a series, and pivot or unpivot the results.

With many windows, a single aggregation would update every sum for every period, although most are
unaffected. Here each period is exploded into only the windows that contain it, so neither the work
per period nor the query plan grows with the window count, and the settings may vary by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.columns import indexes, alias_columns
from slopewise.functions.numbers import ScaledColumn
from slopewise.functions.regression import Line, Number, Weights, slope_denominator
from slopewise.operators.fitting import Label
from slopewise.operators.series import AGE
from slopewise.plans.names import (
    WINDOW_NO,
    acceleration_names,
    velocity_names,
    window_name,
)
from slopewise.plans.spec import TrendSpec

# Maps each window index to the slopes, then intercepts, of all measures. Omits empty windows.
VELOCITIES = "_velocities"

Measures = Mapping[Label, ScaledColumn]


class Windows(NamedTuple):
    """Sliding window settings for a run. Each is a number, or a column if it varies by row."""

    feature_range: Number
    size: Number
    stride: Number
    count: Number

    @classmethod
    def of(cls, spec: TrendSpec) -> Windows:
        return cls(
            spec.feature_range,
            spec.window_size,
            spec.window_starts.step,
            spec.window_count,
        )

    def holding(self, age: Column) -> Column:
        """Return the indexes of the windows that contain `age`.

        An age outside every window is assigned to an adjacent one, where its weight is zero.
        """
        last = F.least(F.floor(age / self.stride), F.lit(self.count - 1))
        first = F.greatest(F.ceil((age - self.size + 1) / self.stride), F.lit(0))
        return F.sequence(F.least(first, last).cast("int"), last.cast("int"))


def fit_each_window(
    series: DataFrame, by: Sequence[str], measures: Measures, windows: Windows
) -> DataFrame:
    """Return one row per group with the `VELOCITIES` and acceleration columns.

    Settings and scales passed as columns must be functionally dependent on `by`.
    """
    age, window = F.col(AGE), F.col("_window")
    start = window * windows.stride
    velocity_weights = Weights.in_window(age - start, windows.size)
    lines = [Line.fit(y, velocity_weights, windows.size) for y in measures.values()]
    velocity = F.array(*_slopes_and_intercepts(lines, windows.feature_range - start))
    slope_numerators = {f"_tilt{i}": line.tilt for i, line in enumerate(lines)}
    per_window = (
        series.withColumn("_window", F.explode(windows.holding(age)))
        .groupBy(*by, window)
        .agg(velocity.alias("_velocity"), *alias_columns(slope_numerators))
    )

    # Use the slope numerator (`tilt`), which unlike the slope is still an integer.
    slopes = (
        ScaledColumn(F.col(name), y.scale * slope_denominator(windows.size))
        for name, y in zip(slope_numerators, measures.values(), strict=True)
    )
    accel_weights = Weights.in_window(window, windows.count)
    accel_lines = [Line.fit(slope, accel_weights, windows.count) for slope in slopes]
    is_defined = F.lit(windows.count > 1)
    accel_cols = (
        F.when(is_defined, c)
        for c in _slopes_and_intercepts(accel_lines, windows.count)
    )
    return (
        per_window.groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(window, "_velocity"))),
            *accel_cols,
        )
        .toDF(*by, VELOCITIES, *acceleration_names(measures))
    )


def windows_to_rows(
    fitted: DataFrame,
    by: Sequence[str],
    measures: Measures,
    window_count: Number,
    first_no: Number,
) -> DataFrame:
    """Explode the result of `fit_each_window` into one row for each of `window_count` windows."""
    names = velocity_names(measures, [None])
    velocity = {
        name: _get_velocity_element("_window", position)
        for position, name in enumerate(names)
    }
    window_no = (F.col("_window") + first_no).alias(WINDOW_NO)
    exploded = fitted.withColumn("_window", F.explode(indexes(window_count)))
    return exploded.select(
        *by, window_no, *alias_columns(velocity), *acceleration_names(measures)
    )


def windows_to_columns(
    fitted: DataFrame, by: Sequence[str], measures: Measures, window_nos: Sequence[int]
) -> DataFrame:
    """Flatten the result of `fit_each_window` into separate columns for each window."""
    velocity = {
        window_name(name, window_no): _get_velocity_element(window, position)
        for position, name in enumerate(velocity_names(measures, [None]))
        for window, window_no in enumerate(window_nos)
    }
    accel_cols = acceleration_names(measures)
    return fitted.select(*by, *velocity.values(), *accel_cols).toDF(
        *by, *velocity, *accel_cols
    )


def unpivot_windows(
    names: Sequence[str], window_nos: Sequence[int], tag: str = "wm"
) -> Column:
    """Build a `stack` expression that unpivots window-suffixed columns into one row per window."""
    rows = (
        [F.lit(no), *(window_name(name, no, tag) for name in names)]
        for no in window_nos
    )
    values = [value for row in rows for value in row]
    return F.stack(F.lit(len(window_nos)), *values).alias(WINDOW_NO, *names)


def _slopes_and_intercepts(lines: Sequence[Line], latest_x: Number) -> list[Column]:
    return [line.slope for line in lines] + [line.value_at(latest_x) for line in lines]


def _get_velocity_element(window: int | str, position: int) -> Column:
    return F.expr(f"coalesce(get({VELOCITIES}[{window}], {position}), 0D)")
