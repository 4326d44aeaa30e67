"""Test date handling, trailing ranges, snapshots, lag panels and regression sums."""

from datetime import date, datetime
from decimal import Decimal
from math import isnan, nan

import pytest
from pyspark.sql import functions as F

from slopewise import (
    PanelSpec,
    TrendSpec,
    acceleration_moments,
    lag_panel,
    latest_date,
    snapshot,
    summarize_periods,
    trailing_range,
    velocity_moments,
    zero_filled,
)

SPEC = PanelSpec(
    keys=["key"], date_column="day", order_by=["load"], feature_range=3, num_month=1
)
SCHEMA = "key int, day date, load int, fee decimal(6,2), usage double"
RECORDS = [
    (1, date(2019, 5, 9), 1, None, nan),
    (1, date(2019, 5, 2), 2, Decimal("9.99"), 7.0),
    (1, date(2019, 3, 31), 1, Decimal("-1.50"), 2.0),
    (1, date(2019, 2, 28), 1, Decimal("4.00"), 4.0),
    (1, None, 0, Decimal("8.00"), 8.0),
]


def test_latest_date_ignores_malformed_date_strings(frame):
    # Synthetic examples of malformed dates.
    bad = ["N/A", "2019-13-31", "2019-06-31", "2020", "2019-7-1", "2019-08-01 ", None]
    assert latest_date(frame("day string", zip([*bad, "2019-04-30"])), "day") == date(
        2019, 4, 30
    )
    assert latest_date(frame("day string", zip(bad)), "day") is None


def test_latest_date_truncates_timestamp_to_date(frame):
    df = frame(
        "at timestamp_ntz", [(datetime(2019, 5, 31, 23, 59),), (datetime(2019, 5, 1),)]
    )
    assert latest_date(df, "at") == date(2019, 5, 31)


@pytest.mark.parametrize("kind", ["string", "date", "timestamp_ntz"])
@pytest.mark.parametrize(("mode", "periods"), [("monthly", 1), ("daily", 31)])
def test_trailing_range_excludes_start_and_includes_end(frame, kind, mode, periods):
    days = ["2019-02-28", "2019-03-01", "2019-03-31", "2019-03-31", "2019-04-01", None]
    df = frame("text string", zip(days)).withColumn("day", F.col("text").cast(kind))
    end_date = date(2019, 3, 31)
    filtered_df = trailing_range(
        df, "day", mode=mode, feature_range=periods, scoring_day=end_date
    )
    assert sorted(row.text for row in filtered_df.collect()) == days[1:4]


def test_trailing_range_rejects_unknown_mode(frame):
    with pytest.raises(ValueError, match="mode"):
        trailing_range(frame(SCHEMA, RECORDS), "day", mode="weekly")


@pytest.mark.parametrize(
    ("changes", "fee"),
    [
        ({}, None),
        ({"aggregate": "last"}, Decimal("9.99")),
        ({"order_by": ["-load"]}, Decimal("9.99")),
        ({"order_by": ["-day", "load"]}, None),
        ({"aggregate": "sum"}, Decimal("9.99")),
        ({"aggregate": "count"}, 1),
    ],
)
def test_snapshot_aggregates_each_period(frame, changes, fee):
    rows = (
        snapshot(frame(SCHEMA, RECORDS), SPEC.but(**changes)).orderBy("day").collect()
    )
    assert [(row.day.month, row.record_count) for row in rows] == [
        (2, 1),
        (3, 1),
        (5, 2),
    ]
    assert rows[-1].fee == fee


@pytest.mark.parametrize(
    ("kind", "lowest", "highest"),
    [
        ("long", -(2**63), 2**63 - 1),
        ("double", -0.5, 0.25),
        ("timestamp_ntz", datetime(1901, 1, 1), datetime(2019, 1, 1)),
    ],
)
def test_descending_order_handles_extreme_values(frame, kind, lowest, highest):
    rows = [(1, date(2019, 5, 1), lowest, 1), (1, date(2019, 5, 1), highest, 2)]
    df = frame(f"key int, day date, load {kind}, y int", rows)
    assert snapshot(df, SPEC.but(order_by=["-load"])).first().y == 2


def test_summarize_periods_applies_requested_aggregates(frame):
    spec = SPEC.but(measures=["usage"])
    summary = summarize_periods(frame(SCHEMA, RECORDS), spec, ["median", "count"])
    assert summary.orderBy(F.desc("day")).first().asDict() == {
        "key": 1,
        "day": date(2019, 5, 1),
        "usage_median": 7.0,
        "usage_count": 1,
    }


def test_lag_panel_preserves_values_and_exposes_metadata(frame):
    panel = lag_panel(frame(SCHEMA, RECORDS), SPEC)
    assert (panel.measures, panel.scoring_day) == (("fee", "usage"), date(2019, 5, 9))
    lag_columns = [
        "fee_tm2",
        "usage_tm2",
        "fee_tm1",
        "usage_tm1",
        "fee_tm0",
        "usage_tm0",
    ]
    assert panel.frame.columns == ["key", "month_id", *lag_columns]
    [row] = panel.frame.collect()
    assert row[:-1] == (1, date(2019, 5, 9), Decimal("-1.50"), 2.0, None, None, None)
    assert isnan(row.usage_tm0)


def test_lag_panel_has_no_scoring_day_for_empty_input(frame):
    panel = lag_panel(frame(SCHEMA, []), SPEC.but(measures=["fee"]))
    assert panel.scoring_day is None
    assert panel.frame.columns[2:] == ["fee_tm2", "fee_tm1", "fee_tm0"]


def test_zero_filled_distinguishes_missing_periods_from_missing_values(frame):
    filled_df = (
        zero_filled(frame(SCHEMA, RECORDS), SPEC).drop("key", "month_id").orderBy("age")
    )
    assert list(map(tuple, filled_df.collect())) == [
        (0, date(2019, 5, 1), 3, True, 0, 0),
        (1, date(2019, 4, 1), 2, False, 0, 0),
        (2, date(2019, 3, 1), 1, True, Decimal("-1.50"), 2.0),
    ]


def test_zero_filled_rejects_measure_with_reserved_column_name(frame):
    with pytest.raises(ValueError, match="rename"):
        zero_filled(frame(SCHEMA, RECORDS).withColumnRenamed("usage", "age"), SPEC)


def test_regression_moments_for_quadratic_series(frame):
    df = frame(
        "key int, day date, y int", [(1, date(2019, x, 1), x * x) for x in range(1, 8)]
    )
    spec = TrendSpec(keys=["key"], date_column="day", num_month=1, start_period=5)
    expected_sums = {"xy": (684, 216, 36), "x": (18, 12, 6), "x2": (110, 50, 14)}
    expected_sums |= {"y": (110, 50, 14), "y2": (4322, 962, 98)}
    actual = velocity_moments(df, spec).drop("key", "month_id").first().asDict()
    assert list(actual.items()) == [
        (f"sumv_{moment}_window_y_pm{window_number}", value)
        for moment, values in expected_sums.items()
        for window_number, value in enumerate(values, start=5)
    ]
    assert acceleration_moments(df, spec).first()[2:] == (56, 6, 14, 24, 224)
