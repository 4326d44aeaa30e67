"""Data quality jobs that audit source tables before a run and features after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.analytics import audits, correlation, fit, forecast, monitoring
from slopewise.jobs.catalog import (
    BILLED_MEASURES,
    CLOSING_DAY,
    DATA_REVENUE,
    DATA_TRAFFIC,
    FOUR_MONTHS,
    LOAD_DATE,
    NEWEST_MONTH,
    NINETY_DAYS,
    RESTATED_DATA_REVENUE,
    THIRTY_DAY_WINDOWS,
)
from slopewise.sources.tables import read_table


def source_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, grain violations, null keys, missing values and late rows per month."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return audits.audit_grain(revenue_df, NEWEST_MONTH, LOAD_DATE, CLOSING_DAY)


def period_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the last 90 days for missing or sparse days, which cause false trends if zero-filled."""
    coverage_df = audits.audit_coverage(
        read_table(spark, data_dir, "usage_daily"), NINETY_DAYS
    )
    return coverage_df.withColumnsRenamed(
        {"period_start": "day_id", "period_missing": "day_missing"}
    )


def late_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving rows changed data revenue velocities in the last 4 monthly runs."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return audits.audit_late_loads(
        revenue_df, RESTATED_DATA_REVENUE, LOAD_DATE, CLOSING_DAY
    )


def approx_entities_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct subscriber count over the trailing 7, 28 and 90 days for each day."""
    usage_df = read_table(spark, data_dir, "usage_daily")
    return audits.estimate_entities(usage_df, NINETY_DAYS, day_ranges=(7, 28, 90))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per KPI feature to detect constant features and extreme values."""
    return monitoring.profile_features(
        read_table(spark, data_dir, "kpi_monthly"), NEWEST_MONTH
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between KPI velocities to find redundant features."""
    kpi_df = read_table(spark, data_dir, "kpi_monthly")
    return correlation.velocity_correlations(kpi_df, NEWEST_MONTH)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue velocity drift in the last three months against the month before them."""
    spec = FOUR_MONTHS.but(measures=BILLED_MEASURES)
    return monitoring.velocity_drift(
        read_table(spark, data_dir, "revenue_monthly"), spec
    )


def approx_velocity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue velocity percentiles per scoring month for thresholds and outlier bounds."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return monitoring.velocity_percentiles(
        revenue_df, FOUR_MONTHS, (1, 5, 25, 50, 75, 95, 99)
    )


def trend_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goodness of fit for each 30-day data traffic window to separate trends from noise."""
    spec = THIRTY_DAY_WINDOWS.but(measures=["data_kb"])
    return fit.fit_quality(read_table(spark, data_dir, "usage_daily"), spec)


def gap_aware_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 28-day traffic velocities with and without zero-filling missing days.

    Comparing the two distinguishes less frequent usage from lower usage per active day.
    """
    velocities_df = fit.gap_aware_velocity(
        read_table(spark, data_dir, "usage_daily"), DATA_TRAFFIC
    )
    return velocities_df.withColumnRenamed("usable_periods", "usable_days")


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest data revenue forecasts over the last year for windows of two to seven months."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    errors_df = forecast.backtest(
        revenue_df, DATA_REVENUE.but(num_month=12), window_sizes=range(2, 8)
    )
    return errors_df.withColumnRenamed("target_period", "target_month")
