"""Test runs configured from a settings table."""

from datetime import date
from itertools import product

from slopewise import TrendSpec
from slopewise.operators import runs
from tests.compare import assert_same_rows

BASE_SPEC = TrendSpec(keys=["key"], date_column="day", measures=["y"])
SCHEMA = """
    run_id long, period_mode string, feature_range int, window_size int, stride_size int,
    num_month int, start_period int, scoring_day date"""


def test_settings_table_validation_matches_spec_validation(frame):
    configs = product(["daily", "Daily", None], *[[None, -1, 0, 1, 2, 5]] * 4)
    rows = [(run_id, *config, None, None) for run_id, config in enumerate(configs)]
    results = {
        row.run_id: row for row in runs.validate_settings(frame(SCHEMA, rows)).collect()
    }
    for run_id, mode, *values, _, _ in rows:
        try:
            spec = BASE_SPEC.but(
                mode=mode, **dict(zip(runs.WINDOW_SETTINGS, values, strict=True))
            )
        except ValueError:
            assert results[run_id].failed_check is not None
        else:
            assert results[run_id][1:3] == (None, spec.window_count)


def test_load_runs_logs_skipped_runs_and_returns_valid_runs(frame, caplog):
    rows = [
        (1, "monthly", 7, 9, 2, 1, None, None),
        (2, "daily", 7, 3, 2, 1, None, None),
        (3, "monthly", 12, 6, 3, 2, None, None),
    ]
    specs = runs.load_runs(frame(SCHEMA, rows), BASE_SPEC)
    assert specs == {
        3: BASE_SPEC.but(feature_range=12, window_size=6, stride_size=3, num_month=2)
    }
    assert caplog.messages == [
        "Skipping run 1: it fails the window_over_range check",
        "Skipping run 2: it is daily, not monthly",
    ]


def test_all_runs_are_computed_when_count_exceeds_runs_per_scan(frame):
    run_rows = [(i, "monthly", 4 + i, 3, i, 2, None, None) for i in range(5)]
    monthly_rows = [(1, date(2019, month, 1), month**2) for month in range(1, 10)]
    df = frame("key int, day date, y int", monthly_rows)
    settings_df = frame(SCHEMA, run_rows)
    batched = runs.compute_run_trends(
        df, BASE_SPEC, settings_df, runs_per_scan=2
    ).toArrow()
    assert set(batched["run_id"].to_pylist()) == set(range(5))
    assert_same_rows(batched, runs.compute_run_trends(df, BASE_SPEC, settings_df))
