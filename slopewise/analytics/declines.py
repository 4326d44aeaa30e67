"""Rank declining entities, find decline streaks and count trend state transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.functions.columns import indexes, alias_columns
from slopewise.operators.resolve import resolve_history
from slopewise.operators.series import (
    AGE,
    any_observed,
    truncate_scoring_date_to_month,
    build_lag_series,
    reduce_by_age,
    value_at,
    weighted_sum,
    with_age,
)
from slopewise.plans.calendar import MONTHLY, first_day
from slopewise.plans.formulas import slope, window_points
from slopewise.plans.names import SCORING_DATE
from slopewise.plans.spec import TrendSpec


def rank_decliners(
    records: DataFrame,
    spec: TrendSpec,
    groups: DataFrame,
    group_column: str,
    limit: int = 100,
) -> DataFrame:
    """Return the `limit` active entities with the most negative latest velocity in each group.

    `groups` has one row per entity; unmatched entities go to the null group. For limits below
    `spark.sql.optimizer.windowGroupLimitThreshold` (1000), each task keeps only its local top rows
    before the shuffle, which avoids sorting a large group in a single task.
    """
    series = build_lag_series(
        records, spec.but(feature_range=spec.window_size, num_month=1)
    )
    decliners = (
        series.groupBy(*spec.keys)
        .agg(
            any_observed(0, 1).alias("_is_active"),
            value_at(series, spec.measure, 0).alias("current_value"),
            weighted_sum(
                series, spec.measure, slope(window_points(spec.window_size))
            ).alias("velo_m"),
        )
        .filter(F.col("_is_active") & (F.col("velo_m") < 0))
    )
    rank_window = Window.partitionBy(group_column).orderBy("velo_m", *spec.keys)
    return (
        decliners.join(groups.select(*spec.keys, group_column), list(spec.keys), "left")
        .withColumn("decline_rank", F.row_number().over(rank_window))
        .filter(F.col("decline_rank") <= limit)
        .select(group_column, "decline_rank", *spec.keys, "current_value", "velo_m")
    )


def state_transitions(records: DataFrame, spec: TrendSpec) -> DataFrame:
    """Count entities by month-over-month state transition for each scoring month.

    A state consists of the signs of the latest velocity and the acceleration; it is null for an
    entity with no records in range. Both states are computed from one series extended by a month,
    which avoids a self-join.
    """
    if spec.mode != MONTHLY or spec.window_count < 2:
        raise ValueError("states need a monthly spec with at least two windows")
    series = build_lag_series(records, spec.but(feature_range=spec.feature_range + 1))
    states = _state(series, spec, "from", months_back=1) | _state(
        series, spec, "to", months_back=0
    )
    return truncate_scoring_date_to_month(
        series.groupBy(*spec.labels)
        .agg(*alias_columns(states))
        .groupBy(SCORING_DATE, *states)
        .agg(F.count("*").alias("entity_count"))
    )


def find_streaks(records: DataFrame, spec: TrendSpec, min_length: int = 3) -> DataFrame:
    """Find runs of consecutive periods with negative velocity across the full history."""
    spec, recorded_periods = resolve_history(records, spec)
    size, end_age = spec.window_size, F.col("_ended")
    periods = reduce_by_age(with_age(records, spec), spec)
    # Explode each period into all windows containing it, keyed by the age of their last period.
    declining_windows = (
        periods.withColumnRenamed(AGE, "_period_age")
        .withColumn(AGE, F.explode(indexes(size)))
        .withColumn("_ended", F.col("_period_age") - F.col(AGE))
        .filter(end_age.between(0, recorded_periods - size))
        .groupBy(*spec.keys, end_age)
        .agg(
            weighted_sum(periods, spec.measure, slope(window_points(size))).alias(
                "_slope"
            )
        )
        .filter(F.col("_slope") < 0)
    )
    # Gaps and islands: age minus row number is constant within a streak, so it serves as its id.
    streak_id = end_age - F.row_number().over(
        Window.partitionBy(*spec.keys).orderBy(end_age)
    )
    latest_period = dates.literal(first_day(spec.scoring_day, spec.mode))
    return (
        declining_windows.withColumn("_streak", streak_id)
        .groupBy(*spec.keys, "_streak")
        .agg(
            dates.subtract_periods(latest_period, F.max(end_age), spec.mode).alias(
                "first_period"
            ),
            dates.subtract_periods(latest_period, F.min(end_age), spec.mode).alias(
                "last_period"
            ),
            F.count("*").cast("int").alias("period_count"),
            F.min("_slope").alias("steepest_velocity"),
            (F.min(end_age) == 0).alias("ongoing"),
        )
        .filter(F.col("period_count") >= min_length)
        .drop("_streak")
    )


def _state(
    series: DataFrame, spec: TrendSpec, prefix: str, months_back: int
) -> dict[str, Column]:
    """Return the velocity and acceleration signs `months_back` months before the scoring month."""
    slopes = [
        slope(window_points(spec.window_size, months_back + start))
        for start in spec.window_starts
    ]
    has_state = any_observed(months_back, spec.feature_range)
    formulas = {
        f"{prefix}_velocity": slopes[0],
        f"{prefix}_acceleration": slope(slopes),
    }
    return {
        name: F.when(
            has_state, F.sign(weighted_sum(series, spec.measure, formula))
        ).cast("int")
        for name, formula in formulas.items()
    }
