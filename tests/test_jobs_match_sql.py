"""Every job with an exact result equals its SQL statement, on sample, awkward and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from slopewise.jobs import (
    features,
    features_sql,
    models,
    models_sql,
    panels,
    panels_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
)
from slopewise.plans.names import feature_names
from tests.compare import assert_matches_sql, run_sql

SQL_BY_JOB = {
    features.trend_features_multi_anchor: features_sql.FOUR_MONTHS_OF_TRENDS,
    features.trend_features_single_anchor: features_sql.NEWEST_MONTH_TRENDS,
    features.trend_features_scoring_day: features_sql.PAST_DAY_TRENDS,
    features.trend_features_stride0: features_sql.SINGLE_WINDOW_TRENDS,
    features.trend_features_stride1: features_sql.WEEKLY_MOMENTUM,
    features.trend_features_stride3: features_sql.QUARTERLY_TRENDS,
    features.trend_features_year_over_year: features_sql.YEAR_OVER_YEAR_TRENDS,
    features.trend_features_as_known: features_sql.POINT_IN_TIME_TRENDS,
    features.trend_features_daily: features_sql.DAILY_TRENDS_BY_WINDOW,
    features.trend_features_daily_wide: features_sql.DAILY_TRENDS,
    features.trend_features_daily_multi_anchor: features_sql.FOUR_MONTHS_OF_DAILY_TRENDS,
    features.trend_features_per_request: features_sql.REQUESTED_TRENDS,
    features.trend_features_billing_month: features_sql.BILLING_MONTH_TRENDS,
    features.trend_features_wide_source: features_sql.INDICATOR_TRENDS_BY_MEASURE,
    features.trend_features_long: features_sql.LONG_INDICATOR_TRENDS,
    features.trend_features_by_service: features_sql.SERVICE_TRENDS,
    features.trend_features_multi_source: features_sql.REVENUE_AND_TRAFFIC_TRENDS,
    features.trend_features_other_source: features_sql.SHIPMENT_TRENDS,
    features.trend_features_sparse_zero_fill: features_sql.ORDER_TRENDS,
    features.velocity: features_sql.REVENUE_VELOCITY,
    features.acceleration: features_sql.REVENUE_ACCELERATION,
    features.velocity_moments: features_sql.VELOCITY_MOMENTS,
    features.velocity_moments_wide: features_sql.WIDE_VELOCITY_MOMENTS,
    features.acceleration_moments: features_sql.ACCELERATION_MOMENTS,
    features.run_config_check: features_sql.VALIDATED_SETTINGS,
    features.trend_runs_from_config: features_sql.CONFIGURED_MONTHLY_RUNS,
    features.daily_runs_from_config: features_sql.CONFIGURED_DAILY_RUNS,
    panels.latest_period: panels_sql.LATEST_DATES,
    panels.trailing_range_monthly: panels_sql.SEVEN_MONTHS_OF_REVENUE,
    panels.trailing_range_daily: panels_sql.NINETY_DAYS_OF_USAGE,
    panels.snapshot_first: panels_sql.FIRST_DAILY_RECORDS,
    panels.snapshot_aggs: panels_sql.MONTHLY_USAGE_SUMMARY,
    panels.lag_panel_monthly: panels_sql.MONTHLY_PANEL,
    panels.lag_panel_multi_anchor: panels_sql.FOUR_MONTHLY_PANELS,
    panels.lag_panel_daily: panels_sql.DAILY_PANEL,
    panels.lag_panel_daily_wide: panels_sql.WIDE_DAILY_PANEL,
    panels.lag_panel_daily_multi_anchor: panels_sql.FOUR_DAILY_PANELS,
    panels.zero_filled_series: panels_sql.ZERO_FILLED_REVENUE,
    tables.revenue_feed_ingest: tables_sql.PARSED_BILLING_LINES,
    tables.service_charge_pivot: tables_sql.MONTHLY_AMOUNTS_BY_GROUP,
    tables.revenue_restatement_merge: tables_sql.CURRENT_REVENUE,
    tables.trend_features_from_panel: tables_sql.FOUR_MONTH_WINDOW_TRENDS,
    tables.feature_table_backfill: tables_sql.TRENDS_OF_EVERY_MONTH,
    tables.feature_table_daily_advance: tables_sql.NEWEST_TRAFFIC_TRENDS,
    tables.feature_table_late_upsert: tables_sql.REPAIRED_TRENDS,
    tables.feature_table_month_rebuild: tables_sql.REVISED_HISTORY,
    tables.lag_panel_refresh: tables_sql.REFRESHED_PANEL,
    tables.monthly_close_run: tables_sql.CLOSED_MONTH_TRENDS,
    quality.source_grain_audit: quality_sql.REVENUE_GRAIN,
    quality.period_coverage_audit: quality_sql.DAILY_COVERAGE,
    quality.late_load_audit: quality_sql.LATE_LOAD_EFFECTS,
    quality.feature_profile: quality_sql.INDICATOR_FEATURE_PROFILE,
    quality.feature_correlation: quality_sql.INDICATOR_CORRELATIONS,
    quality.feature_drift: quality_sql.VELOCITY_DRIFT,
    quality.trend_fit_quality: quality_sql.TRAFFIC_FIT_QUALITY,
    quality.gap_aware_velocity: quality_sql.TRAFFIC_VELOCITY_WITHOUT_GAPS,
    quality.trend_backtest: quality_sql.BACKTEST_ERRORS,
    reports.top_decliners: reports_sql.STEEPEST_DECLINES,
    reports.trend_state_transitions: reports_sql.STATE_TRANSITIONS,
    reports.decline_streaks: reports_sql.DECLINE_STREAKS,
    reports.peer_velocity_rank: reports_sql.PEER_RANKS,
    reports.segment_trend_rollup: reports_sql.SEGMENT_TRENDS,
    reports.chain_trend_features: reports_sql.CHAIN_TRENDS,
    reports.early_life_cohort_trend: reports_sql.COHORT_TRENDS,
    reports.trend_projection: reports_sql.REVENUE_PROJECTION,
    reports.rolling_daily_velocity: reports_sql.ROLLING_TRAFFIC_VELOCITY,
    reports.usage_trend_breaks: reports_sql.TRAFFIC_BREAKS,
    streams.stream_daily_snapshot: streams_sql.DAILY_CHARGE_SNAPSHOT,
    streams.stream_service_velocity: streams_sql.SERVICE_GROUP_VELOCITY,
    streams.stream_trend_features: features_sql.NEWEST_MONTH_TRENDS,
    streams.stream_latest_usage_trend: streams_sql.LAST_ACTIVE_DAY_TRENDS,
    streams.stream_decline_alerts: streams_sql.WEEKLY_DECLINE_ALERTS,
    models.feature_scaling: models_sql.SCALED_INDICATOR_TRENDS,
    models.churn_signal_by_window: models_sql.CHURN_SIGNAL,
}

# Indicators reach hundreds of billions, where the last digit of a double is above 1e-6.
COARSE_JOBS = (features.trend_features_wide_source, features.trend_features_long)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, job, sample_dir, awkward_dir, empty_dir):
    tolerance = 1e-3 if job in COARSE_JOBS else 1e-6

    def check(data_dir: str) -> None:
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir, tolerance)

    # Such small jobs mostly wait for planning, so the three run side by side.
    with ThreadPoolExecutor() as pool:
        folders = (sample_dir, awkward_dir, empty_dir)
        sample, awkward, empty = (pool.submit(check, folder) for folder in folders)
    sample.result()
    awkward.result()
    empty.result()


@pytest.mark.parametrize(
    "job",
    [
        quality.feature_profile,
        quality.feature_correlation,
        quality.feature_drift,
        quality.trend_fit_quality,
        reports.peer_velocity_rank,
        models.feature_scaling,
    ],
    ids=lambda job: job.__name__,
)
def test_statistics_do_not_depend_on_partitions(spark, settings, scattered_dir, job):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_matches_sql(job(spark, scattered_dir), SQL_BY_JOB[job], scattered_dir)


def test_the_wide_indicator_row_matches_the_rows_per_measure(spark, awkward_dir):
    wide = (
        features.trend_features_wide_source_wide(spark, awkward_dir)
        .toArrow()
        .to_pylist()
    )
    by_label = {tuple(row.values())[:3]: row for row in wide}
    expected = run_sql(
        features_sql.INDICATOR_TRENDS_BY_MEASURE, awkward_dir
    ).to_pylist()
    assert (len(wide[0]), 40 * len(wide)) == (3 + 320, len(expected))
    for row in expected:
        values, names = tuple(row.values()), feature_names([row["measure"]], range(3))
        assert [by_label[values[:3]][name] for name in names] == pytest.approx(
            values[4:], abs=1e-3
        )
