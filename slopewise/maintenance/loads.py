"""Detect the incremental source loads that a stored table has not processed yet.

The table's metadata stores the record count of each load date at read time. Unlike a high-water
mark, this also detects a second load on the same date and late-arriving loads with an earlier date.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame

from slopewise.functions import dates
from slopewise.operators.ranges import filter_date_range


def filter_loaded_as_of(
    records: DataFrame, load_column: str, as_of: date | None
) -> DataFrame:
    """Return the records loaded on or before `as_of`, or all records if it is None."""
    return (
        records
        if as_of is None
        else filter_date_range(records, load_column, date.min, as_of)
    )


def count_records_by_load(records: DataFrame, load_column: str) -> dict[str, int]:
    """Count records per load date. Collects at most 366 entries per year to the driver."""
    counts = records.groupBy(
        dates.calendar_date(records, load_column).alias("day")
    ).count()
    return {day.isoformat(): count for day, count in counts.dropna().collect()}


def is_unprocessed_load(
    records: DataFrame,
    load_column: str,
    counts: Mapping[str, int],
    processed_counts: Mapping[str, int],
) -> Column:
    """Build a predicate for load dates whose record count differs from `processed_counts`."""
    changed_days = (
        date.fromisoformat(day)
        for day, count in counts.items()
        if processed_counts.get(day) != count
    )
    return dates.calendar_date(records, load_column).isin(
        list(map(dates.literal, changed_days))
    )
