"""Alert on steep weekly declines in a stream of daily records.

Each entity's weekly total is stored with the record selected for each day of the week. Totals
and alerts are partitioned by week, so a batch reads and evaluates only the weeks it can affect.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopewise.functions import dates
from slopewise.functions.columns import sum_columns, indexes, alias_columns
from slopewise.functions.numbers import finite_or_null
from slopewise.maintenance.carried import COUNTED_RECORDS
from slopewise.maintenance.picks import (
    get_retained_columns,
    prepare,
    upsert_affected_rows,
)
from slopewise.maintenance.upserts import KeyedTable
from slopewise.operators.series import (
    AGE,
    LAGS,
    pivot_selected_records,
    value_at,
    weighted_sum,
)
from slopewise.plans.formulas import slope, window_points
from slopewise.plans.names import lag_name
from slopewise.plans.spec import PanelSpec
from slopewise.sources.stored import StoredTable
from slopewise.streaming.runner import StreamRunner

WEEK_END = "week_end"
WEEKS_COMPARED = 3


def maintain_decline_alerts(
    records: DataFrame,
    spec: PanelSpec,
    totals: StoredTable,
    alerts: StoredTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Maintain an alert per entity and week whose total fell twice in a row, to half or less.

    Weeks run from Monday to Sunday and are evaluated once event time reaches their Sunday. A week
    without records counts as 0, so inactivity can also raise an alert. Late records update or
    retract alerts. Both tables must be partitioned by `WEEK_END`.
    """
    records, spec = prepare(records, spec)
    event_date = dates.calendar_date(records, spec.date_column)
    keyed_totals = KeyedTable(totals, [*spec.keys, WEEK_END])

    def process_batch(batch_df: DataFrame) -> None:
        batch_weeks, batch_max_date = batch_df.select(
            F.collect_set(WEEK_END), F.max(event_date)
        ).first()
        upsert_affected_rows(
            batch_df, keyed_totals, partial(_compute_weekly_totals, spec=spec)
        )

        evaluated_through = date.fromisoformat(
            alerts.notes().get("judged_through", str(date.min))
        )
        max_date = max(evaluated_through, batch_max_date or date.min)
        stored_weeks = map(date.fromisoformat, totals.partitions())
        pending_weeks = {
            week
            for week in _get_comparison_weeks(stored_weeks, 1)
            if week > evaluated_through
        }
        due_weeks = {
            week
            for week in _get_comparison_weeks(batch_weeks, 1) | pending_weeks
            if week <= max_date
        }
        alerts_df = _detect_declines(
            keyed_totals.read(_get_comparison_weeks(due_weeks, -1)), spec, due_weeks
        )
        alerts.replace_partitions(
            alerts_df, emptied=due_weeks, judged_through=max_date.isoformat()
        )

    records_with_week = records.withColumn(
        WEEK_END, F.date_add(event_date, 6 - F.weekday(event_date))
    )
    return runner.for_each_batch(records_with_week, "decline_alerts", process_batch)


def _compute_weekly_totals(records: DataFrame, spec: PanelSpec) -> DataFrame:
    group_keys = [*spec.keys, WEEK_END]
    payload = F.struct(spec.measure, *get_retained_columns(spec))
    age = F.datediff(WEEK_END, dates.calendar_date(records, spec.date_column))
    day_columns = {f"_day{i}": F.get(LAGS, i)[spec.measure] for i in range(7)}
    weekly_df = pivot_selected_records(
        records.withColumn(AGE, age), spec, 7, group_keys, payload
    ).withColumns(day_columns)
    total = sum_columns(
        [
            F.coalesce(finite_or_null(weekly_df, name), F.lit(0).cast("long"))
            for name in day_columns
        ]
    )
    return weekly_df.select(
        *group_keys, total.alias("total"), F.col(LAGS).alias(COUNTED_RECORDS)
    )


def _get_comparison_weeks(weeks: Iterable[date], direction: int) -> set[date]:
    """Return `weeks` plus the later (1) or earlier (-1) weeks they are compared with."""
    offsets = [timedelta(weeks=direction * age) for age in range(WEEKS_COMPARED)]
    return {week + offset for week in weeks for offset in offsets}


def _detect_declines(
    totals: DataFrame, spec: PanelSpec, weeks: Collection[date]
) -> DataFrame:
    ages = reversed(range(WEEKS_COMPARED))
    lags = {lag_name("total", age): value_at(totals, "total", age) for age in ages}
    first, second, last = map(F.col, lags)
    velocity = weighted_sum(totals, "total", slope(window_points(WEEKS_COMPARED)))
    # Repartition before exploding so each total is shuffled once, not once per comparison week.
    return (
        totals.repartition(*spec.keys)
        .withColumn(AGE, F.explode(indexes(WEEKS_COMPARED)))
        .withColumn(WEEK_END, F.date_add(WEEK_END, 7 * F.col(AGE)))
        .filter(F.array_contains(dates.date_array_literal(weeks), F.col(WEEK_END)))
        .groupBy(*spec.keys, WEEK_END)
        .agg(*alias_columns(lags), velocity.alias("velo_m"))
        .filter((first > second) & (second > last) & (2 * last <= first))
    )
