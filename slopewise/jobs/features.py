"""Feature jobs: velocity and acceleration for different sources, calendars and layouts.

`scoring_day` defaults to the source's latest date, which requires a scan of its date column.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slopewise.jobs.catalog import (
    CLOSING_DAY,
    DATA_REVENUE,
    DATA_TRAFFIC,
    FOUR_MONTHS,
    LOAD_DATE,
    NEWEST_MONTH,
    NINETY_DAYS,
    RERUN_DAY,
    RESTATED_DATA_REVENUE,
    SUBSCRIBER,
    THIRTY_DAY_WINDOWS,
    get_latest_usage,
)
from slopewise.operators import moments
from slopewise.operators.joins import full_outer_join_all
from slopewise.operators.requests import trend_features_on_request
from slopewise.operators.resolve import resolve_spec
from slopewise.operators.runs import validate_settings, compute_run_trends
from slopewise.operators.series import (
    truncate_scoring_date_to_month,
    build_point_in_time_series,
)
from slopewise.operators.trend import fit_trends, trend_features
from slopewise.plans.names import (
    Layout,
    acceleration_names,
    feature_names,
    velocity_names,
)
from slopewise.plans.spec import TrendSpec
from slopewise.sources.charges import deduplicate_charges, normalize_service_code
from slopewise.sources.tables import read_table


def trend_features_multi_anchor(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute all revenue features per subscriber for four scoring months (the main job)."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return trend_features(revenue_df, FOUR_MONTHS.on(scoring_day))


def trend_features_single_anchor(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute revenue features for scoring the latest month only."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return trend_features(revenue_df, NEWEST_MONTH.on(scoring_day))


def trend_features_scoring_day(
    spark: SparkSession,
    data_dir: str,
    scoring_day: date = RERUN_DAY,
    start_period: int = 1,
) -> DataFrame:
    """Rerun the monthly job for a past day, numbering the windows from `start_period`."""
    spec = NEWEST_MONTH.but(scoring_day=scoring_day, start_period=start_period)
    return trend_features(read_table(spark, data_dir, "revenue_monthly"), spec)


def trend_features_stride0(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute revenue features for the latest window only, leaving acceleration null."""
    spec = FOUR_MONTHS.but(stride_size=0)
    return trend_features(
        read_table(spark, data_dir, "revenue_monthly"), spec.on(scoring_day)
    )


def trend_features_stride3(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute revenue features over one year in four non-overlapping quarterly windows."""
    spec = NEWEST_MONTH.but(feature_range=12, stride_size=3)
    return trend_features(
        read_table(spark, data_dir, "revenue_monthly"), spec.on(scoring_day)
    )


def trend_features_year_over_year(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compare revenue velocity over the last three months with the same months a year earlier."""
    spec = NEWEST_MONTH.but(feature_range=18, stride_size=12)
    return trend_features(
        read_table(spark, data_dir, "revenue_monthly"), spec.on(scoring_day)
    )


def trend_features_as_known(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute four months of point-in-time data revenue features, each as of its load cutoff."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    spec = RESTATED_DATA_REVENUE.on(scoring_day)
    return truncate_scoring_date_to_month(
        fit_trends(
            build_point_in_time_series(revenue_df, spec, LOAD_DATE, CLOSING_DAY), spec
        )
    )


def trend_features_daily(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = Layout.BY_WINDOW,
    scoring_day: date | None = None,
) -> DataFrame:
    """Compute usage features over the last 90 days, one row for each of 44 three-day windows."""
    usage_df = read_table(spark, data_dir, "usage_daily")
    return trend_features(usage_df, NINETY_DAYS.on(scoring_day), layout)


def trend_features_daily_wide(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute 90-day usage features in wide format, one row of 270 features per subscriber."""
    return trend_features_daily(spark, data_dir, Layout.WIDE, scoring_day)


def trend_features_daily_multi_anchor(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute 30-day usage velocities and acceleration for four scoring dates a month apart."""
    spec = THIRTY_DAY_WINDOWS.but(num_month=4)
    return trend_features(
        read_table(spark, data_dir, "usage_daily"), spec.on(scoring_day)
    )


def trend_features_stride1(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute a rolling seven-day usage velocity for each of the last eight days."""
    spec = NINETY_DAYS.but(feature_range=14, window_size=7, stride_size=1)
    return trend_features(
        read_table(spark, data_dir, "usage_daily"), spec.on(scoring_day)
    )


def trend_features_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four-week data traffic features for each request, as of its scoring day."""
    requests_df = read_table(spark, data_dir, "scoring_requests")
    return trend_features_on_request(
        read_table(spark, data_dir, "usage_daily"),
        DATA_TRAFFIC,
        requests_df.select("request_id", *SUBSCRIBER, "scoring_day"),
        "scoring_day",
    )


def trend_features_billing_month(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute monthly features from daily usage, filtered by day and summed by billing month."""
    usage_df = read_table(spark, data_dir, "usage_daily")
    spec = NEWEST_MONTH.but(
        date_column="day_id", period_column="month_id", aggregate="sum"
    )
    return trend_features(
        get_latest_usage(usage_df), resolve_spec(usage_df, spec.on(scoring_day))
    )


def trend_features_wide_source(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = Layout.BY_MEASURE,
    scoring_day: date | None = None,
) -> DataFrame:
    """Run the main job on the KPI table, with one row per measure inferred from its schema."""
    kpi_df = read_table(spark, data_dir, "kpi_monthly")
    return trend_features(kpi_df, FOUR_MONTHS.on(scoring_day), layout)


def trend_features_wide_source_wide(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute the 320 KPI features in wide format, one row per subscriber and month."""
    return trend_features_wide_source(spark, data_dir, Layout.WIDE, scoring_day)


def trend_features_long(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute KPI features by measure and window, so new measures do not change the schema."""
    kpi_df = read_table(spark, data_dir, "kpi_monthly")
    return trend_features(kpi_df, NEWEST_MONTH.on(scoring_day), Layout.LONG)


def trend_features_by_service(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute monthly charge amount features per subscriber and service."""
    charges_df = read_table(spark, data_dir, "charges")
    spec = TrendSpec(
        keys=(*SUBSCRIBER, "service_code"),
        date_column="charged_at",
        measures=["amount"],
        aggregate="sum",
        num_month=1,
    )
    deduplicated_df = deduplicate_charges(
        charges_df, [*spec.keys, "charged_at", "amount"]
    )
    return trend_features(
        normalize_service_code(deduplicated_df),
        resolve_spec(charges_df, spec.on(scoring_day)),
    )


def trend_features_multi_source(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Join monthly data revenue and daily data traffic features as of the latest usage date."""
    usage_df = read_table(spark, data_dir, "usage_daily")
    daily_spec = resolve_spec(usage_df, DATA_TRAFFIC.on(scoring_day))
    monthly_spec = DATA_REVENUE.but(scoring_day=daily_spec.scoring_day)
    feature_dfs = [
        trend_features(read_table(spark, data_dir, "revenue_monthly"), monthly_spec),
        trend_features(usage_df, daily_spec),
    ]
    feature_columns = feature_names(
        [monthly_spec.measure, daily_spec.measure], daily_spec.window_nos
    )
    return full_outer_join_all(feature_dfs, daily_spec.labels).select(
        *daily_spec.labels, *feature_columns
    )


def trend_features_other_source(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Run the main job on `lineitem` for monthly shipment trends per supplier and return flag."""
    spec = TrendSpec(
        keys=("l_suppkey", "l_returnflag"),
        date_column="l_shipdate",
        measures=("l_quantity", "l_extendedprice"),
        aggregate="sum",
    )
    return trend_features(read_table(spark, data_dir, "lineitem"), spec.on(scoring_day))


def trend_features_sparse_zero_fill(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute monthly order value trends per customer from a sparse, mostly zero-filled series."""
    spec = TrendSpec(
        keys=["o_custkey"],
        date_column="o_orderdate",
        measures=["o_totalprice"],
        aggregate="sum",
    )
    return trend_features(read_table(spark, data_dir, "orders"), spec.on(scoring_day))


def velocity(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute the latest month's revenue velocity, one row per subscriber and measure."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    features_df = trend_features(
        revenue_df, NEWEST_MONTH.on(scoring_day), Layout.BY_MEASURE
    )
    return features_df.drop(*acceleration_names([None]))


def acceleration(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute the latest month's revenue acceleration, one row per subscriber and measure."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    features_df = trend_features(
        revenue_df, NEWEST_MONTH.on(scoring_day), Layout.BY_MEASURE
    )
    return features_df.drop(*velocity_names([None], NEWEST_MONTH.window_nos))


def velocity_moments(
    spark: SparkSession,
    data_dir: str,
    wide: bool = False,
    scoring_day: date | None = None,
) -> DataFrame:
    """Compute the regression sums for each revenue velocity, one row per window unless `wide`."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return moments.velocity_moments(revenue_df, NEWEST_MONTH.on(scoring_day), wide=wide)


def velocity_moments_wide(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute regression sums for all revenue windows, one row of 60 columns per subscriber."""
    return velocity_moments(spark, data_dir, wide=True, scoring_day=scoring_day)


def acceleration_moments(
    spark: SparkSession, data_dir: str, scoring_day: date | None = None
) -> DataFrame:
    """Compute the regression sums for each revenue acceleration."""
    revenue_df = read_table(spark, data_dir, "revenue_monthly")
    return moments.acceleration_moments(revenue_df, NEWEST_MONTH.on(scoring_day))


def run_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored run config, reporting its first failed check or its window count."""
    return validate_settings(read_table(spark, data_dir, "run_configs"))


def trend_runs_from_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data revenue features for each valid monthly run config and log invalid configs."""
    configs_df = read_table(spark, data_dir, "run_configs")
    return compute_run_trends(
        read_table(spark, data_dir, "revenue_monthly"), DATA_REVENUE, configs_df
    )


def daily_runs_from_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data traffic features for each valid daily run config and log invalid configs."""
    configs_df = read_table(spark, data_dir, "run_configs")
    return compute_run_trends(
        read_table(spark, data_dir, "usage_daily"), DATA_TRAFFIC, configs_df
    )
