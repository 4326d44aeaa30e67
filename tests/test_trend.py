from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from random import Random

import pytest
from dateutil.relativedelta import relativedelta
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slopewise import (
    Layout,
    TrendSpec,
    lag_panel,
    panel_trend_features,
    trend_features,
    trend_features_on_request,
)
from slopewise.operators.requests import fit_requested
from slopewise.plans.names import feature_names
from slopewise.plans.spec import SELECTION_AGGREGATES, SUMMARY_AGGREGATES
from tests import brute_force
from tests.compare import assert_same_rows

MAY = date(2019, 5, 1)
SCHEMA = "key int, day date, load int, y double"
SPEC = TrendSpec(keys=["key"], date_column="day", order_by=["load"], num_month=1)
SQUARES = [49, 36, 25, 16, 9, 4, 1]


def make_monthly_records(values_newest_first: list, key: int | None = 1) -> list[tuple]:
    """Build one record per month up to May, skipping months whose value is `...`."""
    months = (
        (MAY - relativedelta(months=lag), y)
        for lag, y in enumerate(values_newest_first)
    )
    return [(key, month, 0, y) for month, y in months if y is not ...]


def collect_features_by_label(features_df) -> dict[tuple, list]:
    rows = features_df.collect()
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: list(row[2:]) for row in rows}


@pytest.mark.parametrize(
    ("values", "size", "stride", "slopes", "intercepts", "acceleration"),
    [
        (SQUARES, 3, 2, [12, 8, 4], [-106 / 3, -46 / 3, -10 / 3], [4, 0]),
        (
            SQUARES,
            3,
            1,
            [12, 10, 8, 6, 4],
            [-106 / 3, -73 / 3, -46 / 3, -25 / 3, -10 / 3],
            [2, 2],
        ),
        (SQUARES, 3, 3, [12, 6], [-106 / 3, -25 / 3], [6, 0]),
        (SQUARES, 3, 0, [12], [-106 / 3], [None, None]),
        ([23, 20, 17, 14, 11, 8, 5], 3, 2, [3, 3, 3], [2, 2, 2], [0, 3]),
        ([30, ..., None, 12, nan, inf, 6], 3, 2, [15, 0, -3], [-80, 4, 8], [9, -14]),
        ([..., ..., ..., ..., ..., ..., 9], 3, 2, [0, 0, -4.5], [0, 0, 12], [2.25, -6]),
        ([5, 5, 5, 5], 2, 2, [0, 0], [5, 5], [0, 0]),
    ],
    ids=[
        "squares",
        "stride 1",
        "stride 3",
        "stride 0",
        "line",
        "gaps",
        "oldest only",
        "flat",
    ],
)
def test_features_match_known_values(
    frame, values, size, stride, slopes, intercepts, acceleration
):
    spec = SPEC.but(feature_range=len(values), window_size=size, stride_size=stride)
    features_df = trend_features(
        frame(SCHEMA, make_monthly_records(values)), spec.but(scoring_day=MAY)
    )
    assert collect_features_by_label(features_df) == {
        (1, MAY): [*slopes, *intercepts, *acceleration]
    }


@st.composite
def runs(draw) -> tuple[TrendSpec, list[tuple]]:
    mode = draw(st.sampled_from(["monthly", "daily"]))
    feature_range = draw(st.integers(2, 40))
    spec = SPEC.but(
        mode=mode,
        feature_range=feature_range,
        window_size=draw(st.integers(2, min(feature_range, 12))),
        stride_size=draw(st.integers(0, 6)),
        num_month=draw(st.integers(1, 4)),
        aggregate=draw(st.sampled_from(SELECTION_AGGREGATES + SUMMARY_AGGREGATES)),
        scoring_day=draw(st.sampled_from([None, date(2019, 3, 30), date(2019, 6, 15)])),
    )
    rng = Random(draw(st.integers()))
    history_days = 130 if mode == "daily" else 1300
    keys = [None, 0, 1, 1, 1, 1]
    values = [None, nan, -inf, 0.0, 1.0, -2.5, 40.0, 1e6]
    dates = [
        date(2019, 5, 31) - timedelta(rng.randrange(history_days)) for _ in range(150)
    ]
    indexed_dates = enumerate([*dates, None])
    return spec, [
        (rng.choice(keys), day, load, rng.choice(values)) for load, day in indexed_dates
    ]


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(runs())
def test_features_match_brute_force_on_random_inputs(frame, run):
    spec, records = run
    expected = brute_force.compute_expected_trends(records, spec)
    actual = collect_features_by_label(trend_features(frame(SCHEMA, records), spec))
    assert actual == {
        label: pytest.approx(row, abs=1e-6) for label, row in expected.items()
    }


@pytest.mark.parametrize(
    ("measure_count", "feature_range"),
    [(2, 7), (9, 7), (2, 21), (29, 21)],
    ids=["narrow", "many measures", "many windows", "many of both"],
)
def test_all_layouts_produce_same_values(frame, measure_count, feature_range):
    rng = Random(0)
    measures = [f"y{i}" for i in range(measure_count)]
    series = {
        m: [rng.randrange(-99, 99) for _ in range(feature_range)] for m in measures
    }
    rows = [
        (1, MAY - timedelta(lag), *ys) for lag, ys in enumerate(zip(*series.values()))
    ]
    source_df = frame(
        f"key int, day date, {', '.join(f'{m} int' for m in measures)}", rows
    )
    spec = SPEC.but(
        mode="daily", feature_range=feature_range, order_by=(), start_period=-1
    )

    for layout in Layout:
        features_by_name = {}
        for row in trend_features(source_df, spec, layout).collect():
            window_nos = [row.window_no] if layout.windows_in_rows else spec.window_nos
            names = feature_names(
                [row.measure] if layout.measures_in_rows else measures, window_nos
            )
            features_by_name |= dict(zip(names, row[-len(names) :], strict=True))
        for m in measures:
            values = [
                features_by_name[name] for name in feature_names([m], spec.window_nos)
            ]
            assert values == brute_force.features(series[m], 3, 2), (layout, m)


@pytest.mark.parametrize("aggregate", ["first", "last", "max"])
def test_by_measure_and_wide_layouts_select_same_records(frame, aggregate):
    rng = Random(0)
    values = [None, nan, 0.0, 1.5, -2.5]
    rows = [
        (
            rng.choice([None, 1, 2]),
            MAY - relativedelta(months=rng.randrange(12)),
            0,
            y,
            fee,
        )
        for y in values * 4
        for fee in (None, Decimal("-0.07"), Decimal("19.99"))
    ]
    source_df = frame(f"{SCHEMA}, fee decimal(12,2)", [*rows, (3, MAY, 0, inf, None)])
    spec = SPEC.but(num_month=3, aggregate=aggregate)
    measure_rows = trend_features(source_df, spec, Layout.BY_MEASURE).collect()
    wide_by_label = {row[:2]: row for row in trend_features(source_df, spec).collect()}
    assert len(measure_rows) == 2 * len(wide_by_label)
    for row in measure_rows:
        names = feature_names([row.measure], spec.window_nos)
        assert list(row[3:]) == [wide_by_label[row[:2]][name] for name in names]


@pytest.mark.parametrize("layout", [Layout.WIDE, Layout.LONG])
@pytest.mark.parametrize("stride", [0, 1])
def test_panel_features_match_source_features(frame, layout, stride):
    source_df = frame(
        SCHEMA,
        make_monthly_records([30.0, ..., None, 12.0, nan, inf, 6.0])
        + make_monthly_records([2.0], None),
    )
    panel_df = lag_panel(source_df, SPEC.but(num_month=2)).frame
    spec = SPEC.but(num_month=2, window_size=4, stride_size=stride)
    expected_df = trend_features(source_df, spec, layout)
    assert_same_rows(panel_trend_features(panel_df, spec, layout), expected_df)


def test_rejects_panel_with_missing_lags_or_mixed_decimal_scales(frame):
    panel_df = frame("key int, month_id date, y_tm1 decimal(9,2), y_tm0 int", [])
    with pytest.raises(ValueError, match="y_tm2"):
        panel_trend_features(panel_df, SPEC.but(feature_range=3))
    with pytest.raises(TypeError, match="decimal places"):
        panel_trend_features(panel_df, SPEC.but(feature_range=2, window_size=2))


def test_emits_rows_only_when_entity_has_records_in_range(frame):
    records = (
        make_monthly_records([1.0])
        + make_monthly_records([...] * 8 + [1.0], 2)
        + make_monthly_records([...] * 10 + [1.0], 3)
    )
    features = collect_features_by_label(
        trend_features(frame(SCHEMA, records), SPEC.but(num_month=4))
    )
    assert set(features) == {(1, MAY), (2, date(2019, 3, 1)), (2, date(2019, 2, 1))}


@pytest.mark.parametrize("layout", [Layout.WIDE, Layout.BY_MEASURE])
def test_explicit_scoring_dates_match_union_of_separate_runs(frame, layout):
    source_df = frame(
        "key int, day date, load int, y int", make_monthly_records(SQUARES)
    )
    march, july = date(2019, 3, 9), date(2019, 7, 1)
    march_df, july_df = (
        trend_features(source_df, SPEC.but(scoring_day=d), layout)
        for d in (march, july)
    )
    combined_df = trend_features(
        source_df, SPEC, layout, scoring_dates=[july, march, july]
    )
    assert_same_rows(combined_df, march_df.union(july_df))
    with pytest.raises(ValueError, match="after the scoring day"):
        trend_features(
            source_df, SPEC.but(scoring_day=MAY), layout, scoring_dates=[july]
        )


def test_null_key_is_distinct_from_zero_key(frame):
    source_df = frame(
        SCHEMA,
        make_monthly_records([2.0], key=None) + make_monthly_records([4.0], key=0),
    )
    slopes = {
        key: row[0]
        for (key, _), row in collect_features_by_label(
            trend_features(source_df, SPEC)
        ).items()
    }
    assert slopes == {None: 1.0, 0: 2.0}


def test_month_end_dates_cover_feature_range_exactly(frame):
    month_ends = [
        date(2019, 3, 1) - relativedelta(months=lag, days=1) for lag in range(8)
    ]
    rows = [
        (1, day.isoformat(), 0, y)
        for day, y in zip(month_ends, [*SQUARES, 999], strict=True)
    ]
    features_df = trend_features(
        frame("key int, day string, load int, y int", rows), SPEC
    )
    assert collect_features_by_label(features_df) == {
        (1, date(2019, 2, 28)): brute_force.features(SQUARES, 3, 2)
    }


def test_ignores_periods_outside_all_windows(frame):
    source_df = frame(
        SCHEMA,
        make_monthly_records([*SQUARES, 0])
        + make_monthly_records([*SQUARES, 1e9], key=2),
    )
    features = collect_features_by_label(
        trend_features(source_df, SPEC.but(feature_range=8))
    )
    assert features[1, MAY] == features[2, MAY]


@pytest.mark.parametrize(
    ("kind", "value"), [("int", 2**31 - 1), ("decimal(12,2)", Decimal("1234567.89"))]
)
def test_constant_series_of_large_values_has_exactly_zero_slope(frame, kind, value):
    rows = [(1, MAY - timedelta(lag), 0, value) for lag in range(90)]
    source_df = frame(f"key int, day date, load int, y {kind}", rows).repartition(4)
    spec = SPEC.but(mode="daily", feature_range=90, window_size=30, stride_size=15)
    assert collect_features_by_label(trend_features(source_df, spec))[1, MAY] == [
        0
    ] * 5 + [float(value)] * 5 + [0, 0]


def test_measures_default_to_numeric_columns_not_named_in_spec(frame):
    schema = "key int, day date, load int, line int, note string, `net (a,b)` float, velocity byte"
    source_df = frame(schema, [(1, MAY, 0, 7, "x", 1.5, 2)])
    features_df = trend_features(source_df, SPEC.but(exclude=["line"]))
    names = feature_names(["net (a,b)", "velocity"], range(3))
    assert features_df.columns == ["key", "month_id", *names]
    assert features_df.first()["velo_m_window_net (a,b)_wm0"] == 0.75


@pytest.mark.parametrize(
    ("changes", "error", "complaint"),
    [
        ({"measures": ["absent"]}, ValueError, "missing"),
        ({"keys": ["absent"]}, ValueError, "missing"),
        ({"measures": ["note"]}, TypeError, "not numeric"),
        ({"exclude": ["y"]}, ValueError, "no numeric column"),
        ({"date_column": "load"}, TypeError, "must hold dates"),
        ({"order_by": ["-note"]}, TypeError, "in reverse"),
    ],
)
def test_rejects_missing_columns_and_invalid_column_types(
    frame, changes, error, complaint
):
    with pytest.raises(error, match=complaint):
        trend_features(frame(f"{SCHEMA}, note string", []), SPEC.but(**changes))


def test_empty_input_returns_empty_output_with_full_schema(frame):
    features_df = trend_features(frame(SCHEMA, []), SPEC)
    assert (
        features_df.schema
        == trend_features(frame(SCHEMA, make_monthly_records([1.0])), SPEC).schema
    )
    assert features_df.isEmpty()


def test_tie_breaking_is_independent_of_input_order(frame):
    rows = [(1, MAY, 0, y) for y in (3.0, 1.0, 2.0)]
    forward_df, reversed_df = (
        trend_features(frame(SCHEMA, r), SPEC) for r in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, reversed_df)


def test_filters_by_date_column_and_aggregates_by_period_column(frame):
    rows = [
        (1, datetime(2019, 5, 20), MAY, 6),
        (1, datetime(2019, 4, 30), MAY, 4),
        (1, datetime(2019, 5, 21), MAY, 100),
        (1, datetime(2019, 2, 20), date(2019, 3, 1), 100),
        (1, datetime(2019, 2, 21), date(2019, 3, 1), 2),
    ]
    source_df = frame("key int, day timestamp_ntz, billed date, y int", rows)
    spec = SPEC.but(
        period_column="billed", aggregate="sum", order_by=(), feature_range=3
    )
    features = collect_features_by_label(
        trend_features(source_df, spec.but(scoring_day="2019-05-20", num_month=2))
    )
    assert features == {
        (1, date(2019, 5, 20)): brute_force.features([10, 0, 2], 3, 2),
        (1, date(2019, 4, 20)): brute_force.features([0, 102, 0], 3, 2),
    }


@pytest.mark.parametrize("mode", ["daily", "monthly"])
@pytest.mark.parametrize(
    "ages", [range(-8, 22), range(3, 5)], ids=["all days", "few days"]
)
def test_returns_features_as_of_each_request_date(frame, mode, ages):
    step = timedelta(1) if mode == "daily" else relativedelta(months=1)
    records = [
        (key, MAY - step * lag, 0, float(lag**2))
        for key in (None, 1)
        for lag in range(20)
    ]
    request_dates = [MAY - step * lag for lag in ages]
    request_rows = [
        (key, day) for key in (None, 1, 1, 2) for day in (*request_dates, None)
    ]
    requests_df = frame("key int, asked date", request_rows).withColumn(
        "note", F.lit("kept")
    )
    spec = SPEC.but(mode=mode)

    source_df = frame(SCHEMA, records)
    result_rows = trend_features_on_request(
        source_df, spec, requests_df, "asked"
    ).collect()
    assert sorted((row[:2] for row in result_rows), key=str) == sorted(
        request_rows, key=str
    )
    for row in result_rows:
        expected = row.asked and brute_force.compute_expected_trends(
            records, spec.but(scoring_day=row.asked)
        )
        assert list(row[2:]) == ["kept", *(expected or {}).get(row[:2], [None] * 8)]


def test_requests_for_same_entity_and_date_share_one_fit(frame):
    records = [(1, MAY - timedelta(lag), 0, float(lag**2)) for lag in range(20)]
    request_rows = [
        (request_id, 1, MAY - timedelta(request_id % 3)) for request_id in range(6_000)
    ]
    source_df = frame(SCHEMA, records)
    requests_df = frame("number int, key int, asked date", request_rows)
    spec = SPEC.but(mode="daily")

    fits = [
        tuple(row)
        for row in fit_requested(source_df, spec, requests_df, "asked").collect()
    ]
    result_rows = trend_features_on_request(
        source_df, spec, requests_df, "asked"
    ).collect()
    assert (len(fits), len(result_rows)) == (3, 6_000)
    assert {row[1:] for row in result_rows} == set(fits)
