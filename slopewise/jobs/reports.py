"""Reports for retention, campaign and planning teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.analytics import declines, fit, forecast, monitoring, segments
from slopewise.functions.columns import sum_columns, lookup
from slopewise.jobs.catalog import (
    BILLED_MEASURES,
    DATA_REVENUE,
    DATA_REVENUE_BY_LINE,
    DATA_TRAFFIC,
)
from slopewise.sources.tables import read_table


def top_decliners(
    spark: SparkSession, data_dir: str, per_region: int = 100
) -> DataFrame:
    """Build a call list of each region's still-billed lines with the steepest revenue decline."""
    billed_revenue = sum_columns(
        [F.coalesce(measure, F.lit(0)) for measure in BILLED_MEASURES]
    )
    ranked_df = declines.rank_decliners(
        read_table(spark, data_dir, "revenue_monthly").withColumn(
            "billed_rev", billed_revenue
        ),
        DATA_REVENUE_BY_LINE.but(measures=["billed_rev"]),
        read_table(spark, data_dir, "subscriptions"),
        "region_code",
        per_region,
    )
    return ranked_df.withColumnRenamed("current_value", "current_rev")


def trend_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between rising, flat and falling data revenue in the last three months."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return declines.state_transitions(revenue_df, DATA_REVENUE.but(num_month=3))


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subscriber's streaks of three or more months of declining data revenue."""
    streaks_df = declines.find_streaks(
        read_table(spark, data_dir, "revenue_monthly"), DATA_REVENUE
    )
    return streaks_df.withColumnsRenamed(
        {
            "first_period": "start_month",
            "last_period": "end_month",
            "period_count": "month_count",
        }
    )


def approx_velocity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each subscriber an approximate data revenue velocity decile for campaign targeting."""
    deciles_df = monitoring.velocity_bands(
        read_table(spark, data_dir, "revenue_monthly"), DATA_REVENUE
    )
    return deciles_df.withColumnRenamed("band", "decile")


def peer_velocity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each line's velocity within its price plan to control for plan-wide trends."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    subscriptions_df = read_table(spark, data_dir, "subscriptions")
    return segments.rank_among_peers(
        revenue_df, DATA_REVENUE_BY_LINE, subscriptions_df, "plan_code"
    )


def segment_trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up data revenue features by region and price plan, by region, and to a grand total."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    subscriptions_df = read_table(spark, data_dir, "subscriptions")
    rollup_cols = ("region_code", "plan_code")
    return segments.rollup_trends(
        revenue_df, DATA_REVENUE_BY_LINE, subscriptions_df, rollup_cols
    ).select(
        lookup(("total", "region", "plan"), "depth").alias("grain"),
        *rollup_cols,
        F.col("entity_count").alias("line_count"),
        *DATA_REVENUE_BY_LINE.feature_names,
    )


def chain_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data revenue features per replacement chain so new lines do not appear as growth."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    subscriptions_df = read_table(spark, data_dir, "subscriptions")
    chains_df = segments.chain_trends(
        revenue_df, DATA_REVENUE_BY_LINE, subscriptions_df, "previous_subscription_id"
    )
    return chains_df.withColumnRenamed("entity_count", "line_count")


def early_life_cohort_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare registration cohorts by data revenue trend over their first seven full months."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    cohorts_df = segments.cohort_trends(revenue_df, DATA_REVENUE, "register_date")
    return cohorts_df.withColumnRenamed("cohort", "cohort_month")


def trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each subscriber's data revenue for three months, with and without acceleration."""
    forecasts_df = forecast.project(
        read_table(spark, data_dir, "revenue_monthly"), DATA_REVENUE
    )
    return forecasts_df.withColumnRenamed("target_period", "target_month")


def rolling_daily_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's rolling 28-day data traffic velocity for every day of history."""
    rolling_df = fit.rolling_velocity(
        read_table(spark, data_dir, "usage_daily"), DATA_TRAFFIC
    )
    return rolling_df.withColumnRenamed("observed_periods", "observed_days")


def usage_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a subscriber's data traffic deviates from the preceding four-week trend."""
    usage_df = read_table(spark, data_dir, "usage_daily")
    return fit.trend_breaks(usage_df, DATA_TRAFFIC, min_observed=14).withColumnsRenamed(
        {"period_start": "day_id", "value": "data_kb", "expected": "expected_kb"}
    )
