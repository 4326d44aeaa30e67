"""Deduplicate or aggregate records to one row per group.

These functions use aggregations instead of ranking windows. With map-side partial aggregation,
even a heavily skewed key sends only one row per task into the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from slopewise.functions import dates
from slopewise.functions.columns import alias_columns
from slopewise.functions.numbers import finite_or_null
from slopewise.operators.resolve import resolve_measures
from slopewise.plans.spec import SELECTION_AGGREGATES, SUMMARY_AGGREGATES, PanelSpec

PERIOD = "_period"


def snapshot(records: DataFrame, spec: PanelSpec) -> DataFrame:
    """Reduce the whole table to one row per entity and period using `spec.aggregate`.

    The period column holds the period's first day; `record_count` is the number of source records.
    """
    spec = resolve_measures(records, spec)
    grain = [*spec.keys, PERIOD]
    aggregated = reduce_records(
        with_period(records, spec), spec, grain, record_count=F.count("*")
    )
    return aggregated.withColumnRenamed(PERIOD, spec.period_source)


def summarize_periods(
    records: DataFrame, spec: PanelSpec, functions: Sequence[str] = SUMMARY_AGGREGATES
) -> DataFrame:
    """Aggregate by entity and period, with a `{measure}_{function}` column for each combination.

    `functions` may name any one-argument Spark aggregate.
    """
    spec = resolve_measures(records, spec)
    summaries = {
        f"{measure}_{function}": F.call_function(
            function, finite_or_null(records, measure)
        )
        for measure in spec.measures
        for function in functions
    }
    aggregated = (
        with_period(records, spec)
        .groupBy(*spec.keys, PERIOD)
        .agg(*alias_columns(summaries))
    )
    return aggregated.withColumnRenamed(PERIOD, spec.period_source)


def with_period(records: DataFrame, spec: PanelSpec) -> DataFrame:
    """Drop records without a valid date and add `PERIOD`, the first day of each one's period."""
    day = dates.calendar_date(records, spec.period_source)
    return records.filter(day.isNotNull()).withColumn(
        PERIOD, dates.period_start(day, spec.mode)
    )


def reduce_records(
    records: DataFrame,
    spec: PanelSpec,
    group_keys: Sequence[str],
    carry: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Reduce each group's measures to one row using `spec.aggregate`.

    `carry` names additional columns to keep from the selected record.
    """
    if spec.aggregate in SELECTION_AGGREGATES:
        columns = [*spec.measures, *carry]
        return select_record_per_group(
            records, group_keys, spec.order_by, spec.aggregate, columns, **aggregates
        )
    summaries = {
        m: F.call_function(spec.aggregate, finite_or_null(records, m))
        for m in spec.measures
    }
    return records.groupBy(*group_keys).agg(*alias_columns(summaries | aggregates))


def select_record_per_group(
    records: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    keep: str = "first",
    columns: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return `columns` (default: all) of each group's first or last record, preserving nulls.

    `aggregates` are computed over all of a group's records, and replace columns of the same name.
    """
    if columns is None:
        columns = [
            name for name in records.columns if name not in (*group_keys, *aggregates)
        ]
    record = select_ranked_payload(
        ranking_struct(records, order_by, F.struct(*columns)), keep
    )
    return (
        records.groupBy(*group_keys)
        .agg(record.alias("_record"), *alias_columns(aggregates))
        .select(*group_keys, "_record.*", *aggregates)
    )


def ranking_struct(
    records: DataFrame, order_by: Sequence[str], payload: Column
) -> Column:
    """Build a struct that sorts by `order_by`, with its `payload` as the tiebreaker."""
    sort_keys = {
        f"key{i}": _sort_key(records, sort_field)
        for i, sort_field in enumerate(order_by)
    }
    return F.struct(*alias_columns(sort_keys), payload.alias("payload"))


def select_ranked_payload(ranking: Column | str, keep: str) -> Column:
    """Return an aggregate that selects the payload of the first or last `ranking_struct` value."""
    return (F.min(ranking) if keep == "first" else F.max(ranking))["payload"]


def _sort_key(records: DataFrame, sort_field: str) -> Column:
    """Build an ascending sort key for an `order_by` entry; a leading `-` reverses the order."""
    name = sort_field.removeprefix("-")
    column = F.col(name)
    data_type = records.schema[name].dataType
    if name == sort_field:
        return column
    if isinstance(data_type, DateType):
        return -F.unix_date(column)
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return F.lit("1970-01-01").cast(data_type) - column
    if isinstance(data_type, NumericType):
        # Bitwise NOT reverses integer order without overflowing at the minimum value.
        return F.bitwise_not(column) if isinstance(data_type, IntegralType) else -column
    raise TypeError(
        f"only dates, timestamps and numbers can be ordered in reverse, not {name!r}"
    )
