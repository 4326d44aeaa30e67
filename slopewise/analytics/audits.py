"""Pre-run data quality checks for gaps and duplicates that zero filling and deduplication mask."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.functions.columns import sum_columns, indexes, stack_rows
from slopewise.functions.numbers import finite_or_null
from slopewise.operators.joins import full_outer_join_all
from slopewise.operators.resolve import resolve_spec, resolve_measures
from slopewise.operators.series import (
    AGE,
    build_lag_series,
    build_point_in_time_series,
    weighted_sum,
    with_age,
)
from slopewise.plans.formulas import slope, window_points
from slopewise.plans.names import SCORING_DATE
from slopewise.plans.spec import PanelSpec, TrendSpec

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def audit_grain(
    records: DataFrame, spec: PanelSpec, load_column: str, closing_day: int
) -> DataFrame:
    """Report monthly violations of the expected grain: one complete, on-time record per entity.

    `row_count` counts all rows and `repeated_rows` counts exact duplicates; the other metrics
    use distinct rows. A row is late if it was loaded after day `closing_day` of the following
    month. Rows with a null date are reported under a null month.
    """
    spec = resolve_measures(records, spec)
    record_date = dates.calendar_date(records, spec.date_column)
    missing_count = sum_columns(
        [finite_or_null(records, m).isNull().cast("int") for m in spec.measures]
    )
    is_late = dates.calendar_date(records, load_column) > dates.closing_date(
        record_date, closing_day
    )
    has_null_key = reduce(or_, map(F.isnull, spec.keys))
    distinct_count = F.col("_distinct")
    per_entity = (
        records.groupBy(records.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*spec.keys, F.trunc(record_date, "MM").alias("month_id"))
        .agg(
            F.sum("_copies").alias("_rows"),
            F.count("*").alias("_distinct"),
            F.sum(missing_count).alias("_missing"),
            F.count_if(is_late).alias("_late"),
        )
    )
    return per_entity.groupBy("month_id").agg(
        F.sum("_rows").alias("row_count"),
        F.sum(F.col("_rows") - distinct_count).alias("repeated_rows"),
        F.count("*").alias("entity_count"),
        F.count_if(distinct_count > 1).alias("crowded_entities"),
        F.max(distinct_count).alias("max_entity_rows"),
        F.sum(F.when(has_null_key, distinct_count).otherwise(0)).alias("null_key_rows"),
        F.sum("_missing").alias("missing_values"),
        F.sum("_late").alias("late_rows"),
    )


def audit_coverage(records: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count records, present entities and absent entities per period of the latest feature range.

    Periods with no records are included. The result is empty if the entire range has no records.
    """
    spec = resolve_spec(records, spec)
    # The grouping set without age counts each entity once, giving the total for the whole range.
    per_age = (
        with_age(records, spec, spec.feature_range)
        .groupingSets([[*spec.keys, AGE], spec.keys], *spec.keys, AGE)
        .agg(F.count("*").alias("_records"))
        .groupBy(AGE)
        .agg(F.sum("_records").alias("records"), F.count("*").alias("entities"))
    )
    map_entry = F.when(F.isnotnull(AGE), F.struct(AGE, F.struct("records", "entities")))
    summary = per_age.select(
        F.map_from_entries(F.collect_list(map_entry)).alias("_by_age"),
        F.max("entities").alias("_entities_in_range"),
    )
    age = F.col("age")
    latest_period = dates.period_start(dates.literal(spec.scoring_day), spec.mode)
    period_counts = F.try_element_at("_by_age", age)
    record_count, entity_count = (
        F.coalesce(period_counts[n], F.lit(0)) for n in ("records", "entities")
    )
    return (
        summary.filter(F.isnotnull("_entities_in_range"))
        .withColumn("age", F.explode(indexes(spec.feature_range)))
        .select(
            dates.subtract_periods(latest_period, age, spec.mode).alias("period_start"),
            age,
            record_count.alias("record_count"),
            entity_count.alias("entity_count"),
            (F.col("_entities_in_range") - entity_count).alias("absent_entities"),
            F.isnull(period_counts).alias("period_missing"),
        )
    )


def audit_late_loads(
    records: DataFrame, spec: TrendSpec, load_column: str, closing_day: int
) -> DataFrame:
    """Compare each scoring date's latest point-in-time velocities with those from current data.

    This measures the training-serving skew of a model trained on backfilled features. Entities
    absent from the point-in-time data count as `missed_entities` and are excluded from the
    change metrics.
    """
    spec = resolve_spec(records, spec)
    formula = slope(window_points(spec.window_size))
    original = F.col("_then")
    current = F.col("_now")
    versions = {
        "_then": build_point_in_time_series(records, spec, load_column, closing_day),
        "_now": build_lag_series(records, spec),
    }
    velocities = [
        series.groupBy(*spec.labels).agg(
            weighted_sum(series, spec.measure, formula).alias(name)
        )
        for name, series in versions.items()
    ]
    return (
        full_outer_join_all(velocities, spec.labels)
        .groupBy(SCORING_DATE)
        .agg(
            F.count("*").alias("entity_count"),
            F.count_if(F.isnull(original)).alias("missed_entities"),
            F.count_if(original != current).alias("changed_entities"),
            F.count_if(F.sign(original) != F.sign(current)).alias("changed_direction"),
            F.avg(F.abs(current - original)).alias("mean_abs_change"),
        )
    )


def estimate_entities(
    records: DataFrame, spec: PanelSpec, day_ranges: Sequence[int]
) -> DataFrame:
    """Estimate the distinct entity count for each date with data and each lookback range in days.

    Each task aggregates its records into one HyperLogLog sketch per day, which avoids shuffling
    entity keys. Each range is then estimated from the union of its daily sketches.
    """
    record_date = dates.calendar_date(records, spec.date_column)
    age = F.col(AGE)
    # xxhash64 skips nulls, so add null flags to distinguish (null, x) from (x, null).
    entity_hash = F.xxhash64(*spec.keys, *map(F.isnull, spec.keys))
    daily_sketches = (
        records.filter(record_date.isNotNull())
        .groupBy(record_date.alias("_day"))
        .agg(F.hll_sketch_agg(entity_hash, SKETCH_PRECISION).alias("_sketch"))
    )
    range_sketches = [
        F.hll_union_agg(F.when(age < days, F.col("_sketch"))) for days in day_ranges
    ]
    range_estimates = stack_rows(
        {"feature_range": days, "entity_estimate": F.col("_estimates")[i]}
        for i, days in enumerate(day_ranges)
    )
    return (
        daily_sketches.withColumn(AGE, F.explode(indexes(max(day_ranges))))
        .groupBy(F.date_add("_day", age).alias("scoring_day"))
        .agg(
            F.array(*map(F.hll_sketch_estimate, range_sketches)).alias("_estimates"),
            F.bool_or(age == 0).alias("_is_recorded"),
        )
        .filter(F.col("_is_recorded"))
        .select("scoring_day", range_estimates)
    )
