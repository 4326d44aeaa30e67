"""Check that sketch-based approximations stay within their documented error bounds."""

import numpy as np
import pytest

from slopewise.jobs import quality, quality_sql, reports
from tests.compare import run_sql

DATA_DIR_FIXTURES = ["large_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("tables_in", ["sample_dir", "awkward_dir", "empty_dir"])
def test_entity_estimates_are_within_five_percent(spark, request, tables_in):
    data_dir = request.getfixturevalue(tables_in)
    exact = run_sql(quality_sql.ENTITIES_IN_RANGE, data_dir).to_pylist()
    expected = {
        (row["scoring_day"], row["feature_range"]): row["entity_count"] for row in exact
    }
    estimates = quality.approx_entities_in_range(spark, data_dir).collect()
    actual = {row[:2]: row.entity_estimate for row in estimates}
    assert actual == pytest.approx(expected, rel=0.05, abs=3)


@pytest.mark.parametrize("tables_in", DATA_DIR_FIXTURES)
def test_velocity_percentiles_are_within_rank_error_bound(spark, request, tables_in):
    data_dir = request.getfixturevalue(tables_in)
    exact = run_sql(quality_sql.REVENUE_VELOCITIES, data_dir).to_pandas()
    groups = {
        key: np.sort(group.velo_m)
        for key, group in exact.groupby(["month_id", "measure"])
    }
    percentiles = quality.approx_velocity_quantiles(spark, data_dir).collect()

    assert len({row[:3] for row in percentiles}) == len(percentiles) == 7 * len(groups)
    for row in percentiles:
        velocities = groups[row.month_id, row.measure]
        ranks = 1 + np.flatnonzero(
            np.isclose(velocities, row.velo_m, rtol=0, atol=1e-6)
        )
        count = len(velocities)
        assert row.entity_count == count
        assert np.abs(ranks - count * row.pct / 100).min() <= 0.001 * count + 1


@pytest.mark.parametrize("tables_in", DATA_DIR_FIXTURES)
def test_deciles_are_ordered_and_approximately_equal_in_size(spark, request, tables_in):
    data_dir = request.getfixturevalue(tables_in)
    latest_month_sql = f"""
        FROM ({quality_sql.REVENUE_VELOCITIES}) WHERE measure = 'data_rev'
        QUALIFY month_id = max(month_id) OVER ()"""
    exact = np.sort(run_sql(latest_month_sql, data_dir)["velo_m"])
    result = (
        reports.approx_velocity_deciles(spark, data_dir).toArrow().sort_by("velo_m")
    )
    velocities = np.array(result["velo_m"])
    deciles = np.array(result["decile"])
    count = len(exact)

    np.testing.assert_allclose(velocities, exact, atol=1e-6)
    assert (np.diff(deciles) >= 0).all() and not np.diff(deciles)[
        np.diff(velocities) == 0
    ].any()
    rank_tolerance = 0.005 * count + 1
    lower_ranks, upper_ranks = (
        velocities.searchsorted(velocities, side) for side in ("left", "right")
    )
    assert (lower_ranks <= deciles * count / 10 + rank_tolerance).all()
    assert (upper_ranks >= (deciles - 1) * count / 10 - rank_tolerance).all()
