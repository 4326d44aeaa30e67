from datetime import date, datetime

import pytest

from slopewise import TrendSpec
from slopewise.plans.calendar import periods_before

SPEC = TrendSpec(keys=["key"], date_column="day")


def test_defaults_match_standard_monthly_run():
    settings = (
        SPEC.mode,
        SPEC.feature_range,
        SPEC.window_size,
        SPEC.stride_size,
        SPEC.num_month,
    )
    assert settings == ("monthly", 7, 3, 2, 4)


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"mode": "weekly"}, "mode"),
        ({"mode": "Monthly"}, "mode"),
        ({"feature_range": 1}, "feature_range"),
        ({"feature_range": 7.5}, "feature_range"),
        ({"stride_size": -1}, "stride_size"),
        ({"window_size": 1}, "window_size"),
        ({"window_size": None}, "window_size"),
        ({"window_size": 8}, "exceeds"),
        ({"num_month": 0}, "num_month"),
        ({"aggregate": "median"}, "aggregate"),
        ({"keys": []}, "keys"),
        ({"keys": ["a", "a"]}, "differ"),
        ({"keys": ["month_id"]}, "differ"),
        ({"measures": ["key"]}, "differ"),
        ({"measures": []}, "measures"),
        ({"measures": ["price.net"]}, "rename"),
        ({"scoring_day": "20.04.2019"}, "isoformat"),
    ],
)
def test_rejects_invalid_settings(changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        SPEC.but(**changes)


@pytest.mark.parametrize(
    ("feature_range", "size", "stride", "starts"),
    [
        (7, 3, 2, [0, 2, 4]),
        (7, 3, 1, [0, 1, 2, 3, 4]),
        (7, 3, 0, [0]),
        (8, 3, 2, [0, 2, 4]),
        (4, 4, 2, [0]),
        (18, 3, 12, [0, 12]),
    ],
)
def test_windows_fit_within_feature_range(feature_range, size, stride, starts):
    spec = SPEC.but(feature_range=feature_range, window_size=size, stride_size=stride)
    assert list(spec.window_starts) == starts


def test_scoring_dates_are_clamped_to_month_end_independently():
    expected = [
        date(2019, 3, 31),
        date(2019, 2, 28),
        date(2019, 1, 31),
        date(2018, 12, 31),
    ]
    assert SPEC.but(scoring_day=date(2019, 3, 31)).scoring_dates == expected


@pytest.mark.parametrize(
    "day", ["2019-04-20", datetime(2019, 4, 20, 23, 59), date(2019, 4, 20)]
)
def test_scoring_day_is_coerced_to_date(day):
    assert SPEC.but(scoring_day=day).scoring_day == date(2019, 4, 20)


def test_accepts_single_column_name_as_string():
    assert SPEC.but(keys="key", measures="amount") == SPEC.but(measures=["amount"])


def test_feature_names_are_ordered_by_kind_measure_and_window():
    spec = SPEC.but(measures=["a", "b"], feature_range=5, start_period=1)
    assert spec.feature_names == [
        *("velo_m_window_a_wm1", "velo_m_window_a_wm2"),
        *("velo_m_window_b_wm1", "velo_m_window_b_wm2"),
        *("velo_b_window_a_wm1", "velo_b_window_a_wm2"),
        *("velo_b_window_b_wm1", "velo_b_window_b_wm2"),
        *(
            "accel_m_window_a",
            "accel_m_window_b",
            "accel_b_window_a",
            "accel_b_window_b",
        ),
    ]


@pytest.mark.parametrize("mode", ["daily", "monthly"])
def test_periods_before_clamps_to_min_date(mode):
    assert periods_before(date(2019, 1, 1), 2**31 - 1, mode) == date.min
