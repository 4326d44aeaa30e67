"""Backfill monthly features for the full history in resumable batches.

The table is partitioned by scoring month. The months in a batch share a scan and a shuffle and are
committed together, so an interruption loses at most one batch.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators.ranges import get_distinct_months
from slopewise.operators.resolve import FALLBACK_SCORING_DAY
from slopewise.operators.trend import trend_features
from slopewise.plans.calendar import (
    MONTHLY,
    first_day,
    month_end,
    periods_before,
    periods_between,
)
from slopewise.plans.names import SCORING_DATE
from slopewise.plans.spec import TrendSpec
from slopewise.sources.stored import StoredTable

log = logging.getLogger(__name__)

MONTHS_PER_STEP = 12


class Coverage(NamedTuple):
    """The months a run covers, `first` through `last`, each with a full lookback window.

    `filled` lists only those with a record in their window, so an outlier date far in the past adds
    little work.
    """

    first: date
    last: date
    filled: Sequence[date] = ()

    @classmethod
    def of(cls, records: DataFrame, spec: TrendSpec) -> Coverage:
        source_months = get_distinct_months(records, spec.date_column)
        last = first_day(
            spec.scoring_day or max(source_months, default=FALLBACK_SCORING_DAY),
            MONTHLY,
        )
        ages = [periods_between(month, last, MONTHLY) for month in source_months]
        covered_ages = range(max(ages, default=0) - spec.feature_range + 1, -1, -1)
        if not covered_ages:
            return cls(periods_before(last, -1, MONTHLY), last)
        ages_with_data = {
            age - offset for age in ages for offset in range(spec.feature_range)
        }
        filled = [
            periods_before(last, age, MONTHLY)
            for age in covered_ages
            if age in ages_with_data
        ]
        return cls(filled[0], last, filled)

    def covers(self, day: date) -> bool:
        return self.first <= first_day(day, MONTHLY) <= self.last


def backfill(
    records: DataFrame,
    spec: TrendSpec,
    table: StoredTable,
    months_per_step: int = MONTHS_PER_STEP,
    rebuild: Iterable[date] = (),
) -> list[date]:
    """Build and return the covered months that are pending or listed in `rebuild`."""
    coverage = Coverage.of(records, spec)
    months_to_build = [
        *_get_pending_months(coverage, table),
        *filter(coverage.covers, rebuild),
    ]
    return rebuild_months(records, spec, table, months_to_build, months_per_step)


def publish(records: DataFrame, spec: TrendSpec, table: StoredTable) -> None:
    """Backfill the baseline for `revise_history`, with `month_state` set to `kept`.

    Does nothing if the table is already published.
    """
    if "published" not in table.notes():
        coverage = Coverage.of(records, spec)
        months_to_build = _get_pending_months(coverage, table)
        rebuild_months(records, spec, table, months_to_build, month_state=F.lit("kept"))
        table.note(published=[coverage.first.isoformat(), coverage.last.isoformat()])


def revise_history(
    records: DataFrame, spec: TrendSpec, table: StoredTable, rebuild: Iterable[date]
) -> list[date]:
    """Add missing months to a published history, and overwrite those listed in `rebuild`.

    `month_state` is `rebuilt` for previously published months and `added` otherwise. All other
    months are unchanged, even those that were published empty. Returns the months written.
    """
    published = Coverage(*map(date.fromisoformat, table.notes()["published"]))
    coverage = Coverage.of(records, spec)
    new_months = [
        month
        for month in _get_pending_months(coverage, table)
        if not published.covers(month)
    ]
    was_published = F.col(SCORING_DATE).between(*map(dates.literal, published[:2]))
    state = F.when(was_published, "rebuilt").otherwise("added")
    months_to_build = [*new_months, *filter(coverage.covers, rebuild)]
    return rebuild_months(records, spec, table, months_to_build, month_state=state)


def rebuild_months(
    records: DataFrame,
    spec: TrendSpec,
    table: StoredTable,
    months: Iterable[date],
    months_per_step: int = MONTHS_PER_STEP,
    **labels: Column,
) -> list[date]:
    """Overwrite only the partitions of the given scoring months, adding any `labels` as columns."""
    months = sorted({first_day(month, MONTHLY) for month in months})

    def get_batch_index(month: date) -> int:
        return periods_between(months[0], month, MONTHLY) // months_per_step

    for batch in (list(group) for _, group in groupby(months, get_batch_index)):
        log.info(
            "Building %d scoring months from %s to %s", len(batch), batch[0], batch[-1]
        )
        finished = sorted(
            {*table.notes().get("finished_months", ()), *map(date.isoformat, batch)}
        )
        features = _compute_features(records, spec, batch, labels)
        table.replace_partitions(features, emptied=batch, finished_months=finished)
    if not table.exists():
        table.overwrite(
            _compute_features(records.limit(0), spec, [FALLBACK_SCORING_DAY], labels)
        )
    return months


def _get_pending_months(coverage: Coverage, table: StoredTable) -> list[date]:
    finished = set(table.notes().get("finished_months", ()))
    return [month for month in coverage.filled if month.isoformat() not in finished]


def _compute_features(
    records: DataFrame,
    spec: TrendSpec,
    months: Sequence[date],
    labels: dict[str, Column],
) -> DataFrame:
    if spec.mode != MONTHLY:
        raise ValueError("a backfill by scoring month needs a monthly spec")
    last_day = min(month_end(months[-1]), spec.scoring_day or date.max)
    features = trend_features(
        records, spec.but(scoring_day=last_day), scoring_dates=months
    )
    feature_columns = features.columns[len(spec.labels) :]
    return features.withColumns(labels).select(*spec.labels, *labels, *feature_columns)
