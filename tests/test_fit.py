"""Test the numerical stability of fit statistics on inputs prone to rounding error."""

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from math import sqrt

import pytest

from slopewise import TrendSpec
from slopewise.analytics.fit import fit_quality, rolling_velocity, trend_breaks
from tests.brute_force import least_squares

TODAY, TOP = date(2019, 5, 31), 2**31 - 1
SPEC = TrendSpec(
    keys=["key"],
    date_column="day",
    measures=["y"],
    mode="daily",
    feature_range=28,
    window_size=28,
    num_month=1,
)
SERIES = {
    "flat": [TOP] * 28,
    "steep ramp": [70_000_000 * i for i in range(28)],
    "steep ramp with jitter": [70_000_000 * i + 50 * (i * i % 7) for i in range(28)],
    "ramp at the top": [TOP - i for i in range(28)],
    "jitter at the top": [TOP - (i * i) % 7 * 10 for i in range(28)],
    "spike among gaps": [TOP if i == 9 else 5 * (i % 3) for i in range(28)],
}


def compute_daily_trend(frame, series_by_key: dict[str, list], data_type: str = "int"):
    """Build daily records from newest-first series, omitting zeros except at the endpoints."""
    rows = [
        (key, TODAY - timedelta(lag), y)
        for key, values in series_by_key.items()
        for lag, y in enumerate(values)
        if y or lag in (0, len(values) - 1)
    ]
    return frame(f"key string, day date, y {data_type}", rows).repartition(3)


def compute_exact_fit(values: list) -> tuple[Fraction, Fraction, Fraction]:
    """Return the slope, intercept and residual sum of squares of a newest-first series."""
    xs = range(len(values), 0, -1)
    ys = list(map(Fraction, values))
    slope, intercept = least_squares(xs, ys)
    return (
        slope,
        intercept,
        sum((y - slope * x - intercept) ** 2 for x, y in zip(xs, ys)),
    )


def test_fit_quality_is_accurate_for_large_values(frame):
    actual = {
        row.key: row[-3:]
        for row in fit_quality(compute_daily_trend(frame, SERIES), SPEC).collect()
    }
    assert actual.keys() == SERIES.keys()
    assert actual.pop("flat") == (0, None, 0)
    ss_x = sum((x - Fraction(29, 2)) ** 2 for x in range(1, 29))
    for key, statistics in actual.items():
        slope, _, ss_res = compute_exact_fit(SERIES[key])
        ss_reg = slope**2 * ss_x
        expected = (slope, ss_reg / (ss_reg + ss_res), sqrt(ss_res / 26 / ss_x))
        assert statistics == pytest.approx(
            tuple(map(float, expected)), rel=1e-9, abs=1e-7
        ), key


@pytest.mark.parametrize("kind", ["double", "bigint"])
def test_slope_stderr_is_accurate_for_values_too_large_for_exact_sums(frame, kind):
    values = [3 * 10**17 * i + 10**16 * (i * i % 7) for i in range(28)]
    df = compute_daily_trend(
        frame, {"key": values if kind == "bigint" else list(map(float, values))}, kind
    )
    [row] = fit_quality(df, SPEC).collect()
    assert row.slope_stderr == pytest.approx(
        sqrt(compute_exact_fit(values)[2] / 26 / 1827), rel=1e-6
    )


def test_trend_breaks_require_nonzero_residual_variance(frame):
    series = {key: [-TOP, *values] for key, values in SERIES.items()}
    breaks = trend_breaks(
        compute_daily_trend(frame, series), SPEC, min_observed=19
    ).collect()
    latest_breaks = {row.key: row for row in breaks if row.period_start == TODAY}
    assert set(latest_breaks) == {
        "steep ramp with jitter",
        "jitter at the top",
        "spike among gaps",
    }
    for key, row in latest_breaks.items():
        slope, intercept, ss_res = compute_exact_fit(SERIES[key])
        expected = (float(slope * 29 + intercept), sqrt(ss_res / 26))
        assert row[-2:] == pytest.approx(expected, rel=1e-9, abs=1e-6), key


def test_rolling_velocity_ignores_expired_spike_and_skips_empty_windows(frame):
    values = (
        [Decimal("0.10")] * 6
        + [0] * 9
        + [Decimal("0.30"), Decimal("9999999999.99"), 0, 1]
    )
    df = compute_daily_trend(
        frame, {"key": list(map(Decimal, values))}, "decimal(12,2)"
    )
    rows = rolling_velocity(df, SPEC.but(feature_range=4, window_size=4)).collect()
    windows = {
        TODAY - timedelta(lag): values[lag : lag + 4] for lag in range(len(values) - 3)
    }
    assert {row.scoring_day: row[-3:] for row in rows} == {
        day: (sum(map(bool, ys)), *map(float, compute_exact_fit(ys)[:2]))
        for day, ys in windows.items()
        if any(ys)
    }


def test_rolling_velocity_of_doubles_retains_precision_after_spike(frame):
    values = [0.1] * 60 + [1e15] + [0.1] * 30
    rows = rolling_velocity(
        compute_daily_trend(frame, {"key": values}, "double"), SPEC
    ).collect()
    assert len(rows) == len(values) - 27
    for row in rows:
        window_values = values[(TODAY - row.scoring_day).days :][:28]
        expected = tuple(map(float, compute_exact_fit(window_values)[:2]))
        assert row[-2:] == pytest.approx(expected, abs=1e-12 * max(window_values))
