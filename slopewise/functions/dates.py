"""Date and period expressions. `plans.calendar` applies the same rules to run settings."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from slopewise.plans.calendar import DAILY

# Strict yyyy-MM-dd in ASCII digits. A cast alone would also accept "2019", "2019-4-1" or padding.
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def literal(day: date) -> Column:
    """Return a date literal, passed as a string to avoid time zone shifts and calendar rebasing."""
    return F.lit(day.isoformat()).cast("date")


def date_array_literal(days: Iterable[date]) -> Column:
    """Return an array literal of dates."""
    return F.lit([day.isoformat() for day in days]).cast("array<date>")


def calendar_date(df: DataFrame, column: str) -> Column:
    """Cast a date, timestamp or string column to a date. Invalid date strings become null."""
    dtype = df.schema[column].dataType
    value = F.col(column)
    if isinstance(dtype, StringType):
        return F.when(value.rlike(ISO_DATE), value.try_cast("date"))
    if isinstance(dtype, DateType | TimestampType | TimestampNTZType):
        return value.cast("date")
    raise TypeError(
        f"{column!r} must hold dates, timestamps or text, not {dtype.simpleString()}"
    )


def age(day: Column | str, scoring_day: Column | str, mode: str) -> Column:
    """Count the days, or calendar months ignoring day of month, from `day` to `scoring_day`."""
    if mode == DAILY:
        return F.datediff(scoring_day, day)
    return (
        (F.year(scoring_day) - F.year(day)) * 12 + F.month(scoring_day) - F.month(day)
    )


def subtract_periods(day: Column | str, periods: Column | int, mode: str) -> Column:
    """Subtract days or months from `day`. Month subtraction clamps to the end of the month."""
    return F.date_sub(day, periods) if mode == DAILY else F.add_months(day, -periods)


def period_start(day: Column, mode: str) -> Column:
    """Return the first day of the period containing `day`."""
    return day if mode == DAILY else F.trunc(day, "MM")


def closing_date(day: Column | str, closing_day: int) -> Column:
    """Return the load cutoff for the month of `day`: day `closing_day` of the next month."""
    return F.date_add(F.last_day(day), closing_day)
