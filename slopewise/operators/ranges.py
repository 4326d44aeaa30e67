"""Find a table's date range and filter records by date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from slopewise.functions import dates
from slopewise.plans.calendar import DAILY, MODES, periods_before


def latest_date(records: DataFrame, date_column: str) -> date | None:
    """Return the latest date in a date, timestamp or string column, or None if none is valid."""
    return records.select(F.max(dates.calendar_date(records, date_column))).first()[0]


def get_date_bounds(records: DataFrame, date_column: str) -> tuple[date, date] | None:
    """Return a column's earliest and latest dates in one scan, or None if no date is valid."""
    day = dates.calendar_date(records, date_column)
    min_date, max_date = records.select(F.min(day), F.max(day)).first()
    return None if max_date is None else (min_date, max_date)


def get_distinct_months(records: DataFrame, date_column: str) -> list[date]:
    """Collect the first day of each month with a record, ascending (at most twelve per year)."""
    month = F.trunc(dates.calendar_date(records, date_column), "MM")
    return sorted(records.select(F.collect_set(month)).first()[0])


def filter_date_range(
    records: DataFrame, date_column: str, start: date, end: date
) -> DataFrame:
    """Keep records dated from `start` to `end` inclusive, allowing predicate pushdown."""
    day = dates.calendar_date(records, date_column)
    if isinstance(records.schema[date_column].dataType, StringType):
        # Valid ISO dates sort lexicographically, and only a raw string filter is pushed down.
        in_range = F.col(date_column).between(start.isoformat(), end.isoformat())
        return records.filter(in_range & day.isNotNull())
    return records.filter(day.between(dates.literal(start), dates.literal(end)))


def trailing_range(
    records: DataFrame,
    date_column: str,
    *,
    mode: str = DAILY,
    feature_range: int = 90,
    scoring_day: date | None = None,
) -> DataFrame:
    """Keep records dated after `scoring_day` minus `feature_range` periods, through `scoring_day`.

    The bounds have day precision in either mode. `scoring_day` defaults to the table's latest date.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if feature_range < 1:
        raise ValueError(f"feature_range must be at least 1, not {feature_range}")
    end = scoring_day or latest_date(records, date_column)
    if end is None:
        return records.limit(0)
    start = periods_before(periods_before(end, feature_range, mode), -1, DAILY)
    return filter_date_range(records, date_column, start, end)
