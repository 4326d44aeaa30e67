"""Output layouts and their column names."""

from __future__ import annotations

from collections.abc import Collection
from enum import StrEnum

SCORING_DATE = "month_id"
MEASURE = "measure"
WINDOW_NO = "window_no"

# Feature kinds: slope (m) and intercept (b) of the velocity and acceleration lines.
VELOCITY = ("velo_m", "velo_b")
ACCELERATION = ("accel_m", "accel_b")

# Use `[None]` when the layout stores measures or windows in rows.
Measures = Collection[str | None]
WindowNos = Collection[int | None]


class Layout(StrEnum):
    """Whether measures and windows are stored in columns or in rows."""

    WIDE = "wide"
    BY_WINDOW = "by_window"
    BY_MEASURE = "by_measure"
    LONG = "long"

    @property
    def windows_in_rows(self) -> bool:
        return self in (Layout.BY_WINDOW, Layout.LONG)

    @property
    def measures_in_rows(self) -> bool:
        return self in (Layout.BY_MEASURE, Layout.LONG)


def window_name(name: str, window_no: int | None, tag: str = "wm") -> str:
    """Append the window suffix to a column name, unless `window_no` is None."""
    return name if window_no is None else f"{name}_{tag}{window_no}"


def feature_name(
    kind: str, measure: str | None = None, window_no: int | None = None
) -> str:
    """Return `{kind}_window_{measure}_wm{window_no}`, omitting the parts stored in rows."""
    return window_name(
        kind if measure is None else f"{kind}_window_{measure}", window_no
    )


def velocity_names(measures: Measures, window_nos: WindowNos) -> list[str]:
    """List velocity columns in output order: slopes, then intercepts, by measure and window."""
    return [
        feature_name(kind, m, j)
        for kind in VELOCITY
        for m in measures
        for j in window_nos
    ]


def acceleration_names(measures: Measures) -> list[str]:
    """List acceleration columns in output order: slopes, then intercepts."""
    return [feature_name(kind, m) for kind in ACCELERATION for m in measures]


def feature_names(measures: Measures, window_nos: WindowNos) -> list[str]:
    """List all trend feature columns in output order."""
    return velocity_names(measures, window_nos) + acceleration_names(measures)


def lag_name(measure: str, age: int) -> str:
    """Return the panel column name for `measure` lagged by `age` periods."""
    return f"{measure}_tm{age}"
