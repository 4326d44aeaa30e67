"""Date arithmetic for run settings. See `functions.dates` for the Column equivalents."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

MONTHLY = "monthly"
DAILY = "daily"
MODES = (MONTHLY, DAILY)


def periods_between(start_date: date, end_date: date, mode: str) -> int:
    """Count the days or calendar months between two dates. Monthly mode ignores the day."""
    if mode == DAILY:
        return (end_date - start_date).days
    return (end_date.year - start_date.year) * 12 + end_date.month - start_date.month


def periods_before(day: date, count: int, mode: str) -> date:
    """Subtract `count` days or months, clamping to the end of the month and to `date.min`."""
    if count > periods_between(date.min, day, mode):
        return date.min
    if mode == DAILY:
        return date.fromordinal(day.toordinal() - count)
    year, month = divmod(day.year * 12 + day.month - 1 - count, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def first_day(day: date, mode: str) -> date:
    """Return the first day of the period that contains `day`."""
    return day if mode == DAILY else day.replace(day=1)


def month_end(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])
