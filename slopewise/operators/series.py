"""Aggregate a table of any size into short per-entity time series indexed by age.

A *series frame* has the keys, the scoring date, `AGE` and the measures, with one row for each
period in range that has a record. Missing periods have no row. Lag panels, trend features and most
analyses are a single grouped aggregation of such a frame. A short series can also be stored as one
row, with its periods in the `LAGS` array.

Records are first reduced to one per entity and period, using map-side partial aggregation. Only
then are an entity's rows shuffled to one task, so their size depends on the range and not on the
entity's record count. The frame stays partitioned by entity, so neither additional scoring dates
nor grouping by entity require another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.functions.columns import indexes
from slopewise.functions.numbers import to_scaled_units, coalesce_zero, finite_or_null
from slopewise.operators.ranges import filter_date_range
from slopewise.operators.resolve import resolve_spec
from slopewise.operators.snapshot import (
    select_ranked_payload,
    ranking_struct,
    reduce_records,
)
from slopewise.plans.calendar import first_day, periods_before
from slopewise.plans.formulas import Formula
from slopewise.plans.names import SCORING_DATE
from slopewise.plans.spec import SELECTION_AGGREGATES, PanelSpec

AGE = "_age"
LAGS = "_lags"
OBSERVED = "_observed"
# Temporary name for the scoring date, to avoid colliding with a source column of the same name.
SCORED_ON = "_scored_on"

# Up to this many periods, one shuffle of pivoted rows is faster than two shuffles of narrow rows.
MAX_PIVOT_SPAN = 18


def build_lag_series(
    records: DataFrame, spec: PanelSpec, scoring_dates: Sequence[date] | None = None
) -> DataFrame:
    """Build a series for each entity and scoring date with at least one record in range.

    The source is read once, however many scoring dates there are. `scoring_dates` overrides those
    of the spec; records after the spec's scoring day are ignored either way.
    """
    spec = resolve_spec(records, spec)
    scoring_dates = scoring_dates or spec.scoring_dates
    if spec.period_source != spec.date_column:
        return _reduce_per_scoring_date(
            _records_in_range(records, spec, scoring_dates), spec
        )
    span = spec.span_of(scoring_dates)
    periods = reduce_by_age(with_age(records, spec, span), spec, span)
    return _select_series_columns(
        _expand_by_scoring_date(periods, spec, scoring_dates), spec
    )


def can_use_lag_arrays(spec: PanelSpec, scoring_dates: Sequence[date]) -> bool:
    """Return whether the spec selects one record per period, over few enough periods to pivot."""
    return spec.period_source == spec.date_column and _can_pivot(
        spec, spec.span_of(scoring_dates)
    )


def build_lag_arrays(
    records: DataFrame, spec: PanelSpec, scoring_dates: Sequence[date], payload: Column
) -> DataFrame:
    """Build one lag array per entity and scoring date. Requires `can_use_lag_arrays`.

    `LAGS` holds the `payload` of each age's selected record, newest first, with nulls for gaps.
    """
    span = spec.span_of(scoring_dates)
    lags_in_range = F.slice(LAGS, F.col("_offset") + 1, spec.feature_range)
    return (
        pivot_selected_records(
            with_age(records, spec, span), spec, span, spec.keys, payload
        )
        .select("*", _explode_scoring_dates(spec, scoring_dates))
        .select(
            *spec.keys, F.col(SCORED_ON).alias(SCORING_DATE), lags_in_range.alias(LAGS)
        )
        .filter(F.isnotnull(F.array_max(LAGS)))
    )


def build_point_in_time_series(
    records: DataFrame, spec: PanelSpec, load_column: str, closing_day: int
) -> DataFrame:
    """Like `build_lag_series`, but use only the records loaded by each scoring date's cutoff.

    The cutoff is day `closing_day` of the next month. This prevents data leakage from
    late-arriving records and restatements when training on these series.
    """
    spec = resolve_spec(records, spec)
    loaded_by_cutoff = dates.calendar_date(records, load_column) <= dates.closing_date(
        SCORED_ON, closing_day
    )
    filtered = _records_in_range(records, spec, spec.scoring_dates)
    return _reduce_per_scoring_date(filtered.filter(loaded_by_cutoff), spec)


def build_unaggregated_series(
    records: DataFrame, spec: PanelSpec, scoring_dates: Sequence[date]
) -> DataFrame:
    """Like `build_lag_series`, but keep every record of each period. Requires no shuffle."""
    return _select_series_columns(_records_in_range(records, spec, scoring_dates), spec)


def with_age(records: DataFrame, spec: PanelSpec, span: int | None = None) -> DataFrame:
    """Filter to the last `span` periods up to the scoring day (default: all) and add `AGE`."""
    if spec.period_source != spec.date_column:
        raise ValueError("a separate period_column works only with fixed scoring dates")
    return _filter_and_add_age(records, spec, span)


def reduce_by_age(
    records: DataFrame,
    spec: PanelSpec,
    span: int | None = None,
    *,
    per: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Reduce records with an `AGE` to one row per entity and age, partitioned by entity.

    Args:
        span: If known, the ages are those from 0 to `span - 1`.
        per: Further columns to group by, next to the spec's keys.
        carry: Further columns to take from a picked record.
    """
    group_keys = [*spec.keys, *per]
    if not _can_pivot(spec, span):
        return reduce_records(records, spec, [*group_keys, AGE], carry).repartition(
            *group_keys
        )
    pivoted = pivot_selected_records(
        records, spec, span, group_keys, F.struct(*spec.measures, *carry)
    )
    periods = F.posexplode_outer(LAGS).alias(AGE, "_record")
    return (
        pivoted.select(*group_keys, periods)
        .filter(F.isnotnull("_record"))
        .select(*group_keys, AGE, "_record.*")
    )


def pivot_selected_records(
    records: DataFrame,
    spec: PanelSpec,
    span: int,
    group_keys: Sequence[str],
    payload: Column,
) -> DataFrame:
    """Pivot on `AGE` to one row per group, with each selected record's `payload` in `LAGS`."""
    pivoted = (
        records.select(
            *group_keys,
            AGE,
            ranking_struct(records, spec.order_by, payload).alias("_ranking"),
        )
        .groupBy(*group_keys)
        .pivot(AGE, list(range(span)))
        .agg(select_ranked_payload("_ranking", spec.aggregate))
    )
    return pivoted.select(*group_keys, F.array(*map(str, range(span))).alias(LAGS))


def fill_missing_periods(series: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add a row for each missing age of a series frame, with null measures and `OBSERVED` false."""
    by_age = F.map_from_entries(F.collect_list(F.struct(AGE, F.struct(*spec.measures))))
    return (
        series.groupBy(*spec.labels)
        .agg(by_age.alias("_records"))
        .withColumn(AGE, F.explode(indexes(spec.feature_range)))
        .withColumn("_record", F.try_element_at("_records", AGE))
        .select(*spec.labels, AGE, F.isnotnull("_record").alias(OBSERVED), "_record.*")
    )


def truncate_scoring_date_to_month(df: DataFrame) -> DataFrame:
    """Truncate each scoring date to the first day of its month."""
    return df.withColumn(SCORING_DATE, F.trunc(SCORING_DATE, "MM"))


def weighted_sum(series: DataFrame, measure: str, formula: Formula) -> Column:
    """Return an aggregate that applies `formula` to a series' zero-filled values."""
    y = to_scaled_units(series, measure)
    return F.sum(y.value * weight_at_age(formula)) / (formula.divisor * y.scale)


def weight_at_age(formula: Formula) -> Column:
    """Return the formula's weight for a row's `AGE`."""
    weights = (
        f"{formula.weights.get(age, 0)}D" for age in range(max(formula.weights) + 1)
    )
    return F.expr(f"coalesce(get(array({', '.join(weights)}), {AGE}), 0D)")


def value_at(series: DataFrame, measure: str, age: int) -> Column:
    """Return an aggregate for the zero-filled value at `age`, preserving the measure's type."""
    return coalesce_zero(
        F.max(F.when(F.col(AGE) == age, finite_or_null(series, measure))),
        series,
        measure,
    )


def values_by_age(series: DataFrame, measure: str, count: int) -> Column:
    """Return an aggregate that collects the latest `count` zero-filled values into an array."""
    return F.array(*(value_at(series, measure, age) for age in range(count)))


def any_observed(start: int, count: int) -> Column:
    """Return an aggregate that is true if any of the `count` ages from `start` has a record."""
    return F.bool_or(F.col(AGE).between(start, start + count - 1))


def _filter_and_add_age(
    records: DataFrame, spec: PanelSpec, span: int | None
) -> DataFrame:
    earliest = (
        date.min
        if span is None
        else periods_before(spec.scoring_day, span - 1, spec.mode)
    )
    start = first_day(earliest, spec.mode)
    period = dates.calendar_date(records, spec.period_source)
    return filter_date_range(
        records, spec.date_column, start, spec.scoring_day
    ).withColumn(AGE, dates.age(period, dates.literal(spec.scoring_day), spec.mode))


def _can_pivot(spec: PanelSpec, span: int | None) -> bool:
    return (
        spec.aggregate in SELECTION_AGGREGATES
        and span is not None
        and span <= MAX_PIVOT_SPAN
    )


def _explode_scoring_dates(spec: PanelSpec, scoring_dates: Sequence[date]) -> Column:
    """Return a generator column of each scoring date and its age relative to the scoring day."""
    offsets = F.lit([spec.age_of(day) for day in scoring_dates])
    dates_with_offsets = F.arrays_zip(dates.date_array_literal(scoring_dates), offsets)
    return F.inline(dates_with_offsets).alias(SCORED_ON, "_offset")


def _expand_by_scoring_date(
    records: DataFrame, spec: PanelSpec, scoring_dates: Sequence[date]
) -> DataFrame:
    """Repeat each row per scoring date whose range includes it, with `AGE` as of that date."""
    return (
        records.select("*", _explode_scoring_dates(spec, scoring_dates))
        .withColumn(AGE, F.col(AGE) - F.col("_offset"))
        .filter(F.col(AGE).between(0, spec.feature_range - 1))
    )


def _records_in_range(
    records: DataFrame, spec: PanelSpec, scoring_dates: Sequence[date]
) -> DataFrame:
    span = spec.span_of(scoring_dates)
    if spec.period_source == spec.date_column:
        return _expand_by_scoring_date(
            _filter_and_add_age(records, spec, span), spec, scoring_dates
        )
    # The date filter has day precision, so the range extends into one more calendar month.
    day = dates.calendar_date(records, spec.date_column)
    range_start = dates.subtract_periods(SCORED_ON, spec.feature_range, spec.mode)
    expanded = _expand_by_scoring_date(
        _filter_and_add_age(records, spec, span + 1), spec, scoring_dates
    )
    return expanded.filter((day > range_start) & (day <= F.col(SCORED_ON)))


def _reduce_per_scoring_date(records: DataFrame, spec: PanelSpec) -> DataFrame:
    """Aggregate periods separately per scoring date, for dates that use different records."""
    return _select_series_columns(
        reduce_by_age(records, spec, spec.feature_range, per=[SCORED_ON]), spec
    )


def _select_series_columns(df: DataFrame, spec: PanelSpec) -> DataFrame:
    return df.select(
        *spec.keys, F.col(SCORED_ON).alias(SCORING_DATE), AGE, *spec.measures
    )
