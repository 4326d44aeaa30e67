"""Update a daily feature table incrementally, one day at a time.

A nightly run reads only the stored table and that day's records, never the source history.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.maintenance.carried import explode_counted_records, fit_with_records
from slopewise.operators.resolve import resolve_spec
from slopewise.operators.series import AGE, reduce_by_age, with_age
from slopewise.plans.calendar import DAILY
from slopewise.plans.names import SCORING_DATE
from slopewise.plans.spec import TrendSpec
from slopewise.sources.stored import StoredTable

DAY = "_day"


def initialize(records: DataFrame, spec: TrendSpec, table: StoredTable) -> None:
    """Write the initial state as of the spec's scoring day, unless the table already exists."""
    if spec.mode != DAILY:
        raise ValueError("a table that advances by days needs a daily spec")
    if not table.exists():
        spec = resolve_spec(records, spec)
        _write_state(_get_recent_days(records, spec, spec.feature_range), spec, table)


def advance_one_day(
    records: DataFrame, spec: TrendSpec, table: StoredTable, day: date
) -> bool:
    """Ingest the records for `day`: slide each window, add new entities and drop expired ones.

    Returns False without changing the table if the day has already been processed.
    """
    as_of = get_as_of_date(table)
    if day <= as_of:
        return False
    if day != as_of + timedelta(days=1):
        raise ValueError(f"the table is as of {as_of}; it cannot skip ahead to {day}")
    spec = resolve_spec(records, spec.but(scoring_day=day))
    stored_records = explode_counted_records(table.read(), spec.keys)
    _write_state(
        stored_records.unionByName(_get_recent_days(records, spec, 1)), spec, table
    )
    return True


def catch_up(
    records: DataFrame, spec: TrendSpec, table: StoredTable, until: date
) -> None:
    """Advance the table one day at a time from its as-of date through `until`."""
    as_of = get_as_of_date(table)
    for offset in range(1, (until - as_of).days + 1):
        advance_one_day(records, spec, table, as_of + timedelta(days=offset))


def get_as_of_date(table: StoredTable) -> date:
    return date.fromisoformat(table.notes()["as_of"])


def _get_recent_days(records: DataFrame, spec: TrendSpec, n_days: int) -> DataFrame:
    day = F.date_sub(dates.literal(spec.scoring_day), AGE)
    periods = reduce_by_age(with_age(records, spec, n_days), spec, n_days)
    return periods.select(*spec.keys, day.alias(DAY), *spec.measures)


def _write_state(daily_records: DataFrame, spec: TrendSpec, table: StoredTable) -> None:
    as_of = dates.literal(spec.scoring_day)
    records_with_age = daily_records.withColumns(
        {SCORING_DATE: as_of, AGE: F.datediff(as_of, DAY)}
    )
    in_range = records_with_age.filter(F.col(AGE) < spec.feature_range)
    features = fit_with_records(
        in_range, spec, spec.labels, [DAY], last_seen=F.max(DAY)
    )
    table.overwrite(features, as_of=spec.scoring_day.isoformat())
