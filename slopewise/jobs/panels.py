"""Standalone jobs for the preprocessing steps: dates, ranges, snapshots and lag panels."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.dates import calendar_date
from slopewise.jobs.catalog import (
    FOUR_MONTHS,
    NEWEST_MONTH,
    NINETY_DAYS,
    RERUN_DAY,
    get_latest_usage,
)
from slopewise.operators.panel import lag_panel, zero_filled
from slopewise.operators.ranges import trailing_range
from slopewise.operators.snapshot import snapshot, summarize_periods
from slopewise.plans.calendar import DAILY, MONTHLY
from slopewise.plans.names import SCORING_DATE
from slopewise.sources.tables import read_table

DATE_COLUMNS = {
    "revenue_monthly": "month_id",
    "usage_daily": "day_id",
    "kpi_monthly": "month_id",
    "charges": "charged_at",
}


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in each source table, which is its default scoring day."""
    latest_dfs = []
    for table_name, date_col in DATE_COLUMNS.items():
        df = read_table(spark, data_dir, table_name)
        max_date = F.max(calendar_date(df, date_col))
        latest_dfs.append(
            df.select(
                F.lit(table_name).alias("source_table"), max_date.alias("latest_date")
            )
        )
    return reduce(DataFrame.unionByName, latest_dfs)


def trailing_range_monthly(
    spark: SparkSession, data_dir: str, scoring_day: date = RERUN_DAY
) -> DataFrame:
    """Filter revenue records to the seven months ending on `scoring_day`."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return trailing_range(
        revenue_df, "month_id", mode=MONTHLY, feature_range=7, scoring_day=scoring_day
    )


def trailing_range_daily(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Filter usage records to the trailing 90 days."""
    usage_df = read_table(spark, data_dir, "usage_daily")
    return trailing_range(
        usage_df, "day_id", mode=DAILY, feature_range=90, scoring_day=scoring_day
    )


def snapshot_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate usage to the first record per subscriber and day, with a source record count."""
    return snapshot(read_table(spark, data_dir, "usage_daily"), NINETY_DAYS)


def snapshot_aggs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each usage measure by subscriber and usage month: sum, mean, min, max and count."""
    usage_df = get_latest_usage(read_table(spark, data_dir, "usage_daily"))
    monthly_df = summarize_periods(usage_df, NINETY_DAYS.but(mode=MONTHLY))
    return monthly_df.withColumnRenamed("day_id", "month_id")


def lag_panel_monthly(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Build one row per subscriber with each revenue measure for each of the last seven months."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return lag_panel(revenue_df, NEWEST_MONTH.on(scoring_day)).frame


def lag_panel_multi_anchor(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Build seven-month revenue lag panels for four scoring months in one table."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return lag_panel(revenue_df, FOUR_MONTHS.on(scoring_day)).frame


def lag_panel_daily(
    spark: SparkSession,
    data_dir: str,
    wide: bool = False,
    scoring_day: date | None = None,
) -> DataFrame:
    """Build each subscriber's 90-day usage lag panel, with one row per day unless `wide` is set."""
    usage_df = read_table(spark, data_dir, "usage_daily")
    return lag_panel(usage_df, NINETY_DAYS.on(scoring_day), wide=wide).frame


def lag_panel_daily_wide(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Build the 90-day usage lag panel as one row per subscriber with 270 lag columns."""
    return lag_panel_daily(spark, data_dir, wide=True, scoring_day=scoring_day)


def lag_panel_daily_multi_anchor(
    spark: SparkSession,
    data_dir: str,
    wide: bool = False,
    scoring_day: date | None = None,
) -> DataFrame:
    """Build 90-day usage lag panels for four scoring dates a month apart in one table."""
    usage_df = read_table(spark, data_dir, "usage_daily")
    return lag_panel(
        usage_df, NINETY_DAYS.but(num_month=4).on(scoring_day), wide=wide
    ).frame


def zero_filled_series(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Return the zero-filled monthly revenue series used as regression input."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return zero_filled(revenue_df, NEWEST_MONTH.on(scoring_day)).drop(SCORING_DATE)
