"""Compute features for runs configured in a settings table, one run per row.

A settings table has the columns `run_id`, `period_mode`, `feature_range`, `window_size`,
`stride_size`, `start_period`, `num_month` and `scoring_day`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.functions.columns import indexes, lookup, stack_rows
from slopewise.functions.numbers import to_scaled_units
from slopewise.operators.resolve import resolve_spec
from slopewise.operators.series import AGE, reduce_by_age, with_age
from slopewise.operators.windows import Windows, fit_each_window, windows_to_rows
from slopewise.plans.calendar import MODES, MONTHLY
from slopewise.plans.names import SCORING_DATE
from slopewise.plans.spec import TrendSpec

log = logging.getLogger(__name__)

WINDOW_SETTINGS = ("feature_range", "window_size", "stride_size", "num_month")

# Settings are embedded in the query plan as literals, so limit how many runs share a scan.
RUNS_PER_SCAN = 500


def failed_check() -> Column:
    """Return the name of the first check that a settings row fails. Null settings fail theirs."""
    feature_range, size, stride, months = map(F.col, WINDOW_SETTINGS)
    rules = {
        "mode": F.col("period_mode").isin(*MODES),
        "feature_range": feature_range >= 2,
        "stride_size": stride >= 0,
        "window_size": size >= 2,
        "window_over_range": size <= feature_range,
        "num_month": months >= 1,
    }
    return F.coalesce(
        *(F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )


def validate_settings(settings: DataFrame) -> DataFrame:
    """Return each run's first failed check or, if valid, its window and unused period counts."""
    feature_range, size, stride, _ = map(F.col, WINDOW_SETTINGS)
    extra_windows = F.when(stride == 0, 0).otherwise(
        F.floor((feature_range - size) / stride)
    )
    covered_periods = size + extra_windows * F.least(stride, size)
    is_valid = F.isnull("failed_check")
    return settings.withColumn("failed_check", failed_check()).select(
        "run_id",
        "failed_check",
        F.when(is_valid, extra_windows + 1).cast("int").alias("num_iterate"),
        F.when(is_valid, feature_range - covered_periods)
        .cast("int")
        .alias("unused_periods"),
    )


def load_runs(settings: DataFrame, base_spec: TrendSpec) -> dict[int, TrendSpec]:
    """Derive a spec from `base_spec` for each valid run of the same mode. Log skipped runs."""
    runs = {}
    for row in settings.withColumn("failed_check", failed_check()).toLocalIterator():
        if row.failed_check:
            log.warning(
                "Skipping run %s: it fails the %s check", row.run_id, row.failed_check
            )
        elif row.period_mode != base_spec.mode:
            log.warning(
                "Skipping run %s: it is %s, not %s",
                row.run_id,
                row.period_mode,
                base_spec.mode,
            )
        else:
            runs[row.run_id] = base_spec.but(
                **{name: row[name] for name in WINDOW_SETTINGS},
                start_period=row.start_period or 0,
                scoring_day=row.scoring_day,
            )
    return runs


def compute_run_trends(
    records: DataFrame,
    base_spec: TrendSpec,
    settings: DataFrame,
    runs_per_scan: int = RUNS_PER_SCAN,
) -> DataFrame:
    """Compute trend features of the spec's single measure for each valid run, one row per window.

    Each batch of up to `runs_per_scan` runs shares one scan. Runs with the same scoring day use
    the same records, which are aggregated once for all such runs in the batch.
    """
    runs_by_id = load_runs(settings, base_spec)
    base_spec = resolve_spec(records, base_spec)
    if not runs_by_id:
        records, runs_by_id = records.limit(0), {0: base_spec}
    batches = map(dict, batched(runs_by_id.items(), runs_per_scan))
    return reduce(
        DataFrame.unionByName,
        (_compute_run_batch(records, base_spec, b) for b in batches),
    )


def _compute_run_batch(
    records: DataFrame, base_spec: TrendSpec, runs_by_id: dict[int, TrendSpec]
) -> DataFrame:
    runs = [
        run.but(scoring_day=run.scoring_day or base_spec.scoring_day)
        for run in runs_by_id.values()
    ]

    series = _series_per_run(
        _periods_per_scoring_day(records, base_spec, runs), base_spec, runs
    )
    windows = Windows(
        *map(_lookup_run_setting, zip(*map(Windows.of, runs), strict=True))
    )
    measures = {None: to_scaled_units(series, base_spec.measure)}
    fitted = fit_each_window(
        series, [*base_spec.labels, "_scoring_day", "_run"], measures, windows
    )
    return windows_to_rows(
        fitted.withColumn("run_id", _lookup_run_setting(list(runs_by_id))),
        ["run_id", *base_spec.labels],
        measures,
        windows.count,
        first_no=_lookup_run_setting([run.start_period for run in runs]),
    )


def _lookup_run_setting(setting: Sequence[int]) -> Column:
    """Look up a setting's value by the row's `_run` index."""
    return lookup(setting, "_run").cast("long")


def _periods_per_scoring_day(
    records: DataFrame, base_spec: TrendSpec, runs: Sequence[TrendSpec]
) -> DataFrame:
    spans: dict[date, int] = {}
    for run in runs:
        spans[run.scoring_day] = max(
            spans.get(run.scoring_day, 0), run.span_of(run.scoring_dates)
        )
    latest_spec = base_spec.but(scoring_day=max(spans))
    scoring_days = stack_rows(
        {
            "_scoring_day": dates.literal(day),
            "_offset": latest_spec.age_of(day),
            "_span": span,
        }
        for day, span in spans.items()
    )
    is_visible = dates.calendar_date(records, base_spec.date_column) <= F.col(
        "_scoring_day"
    )
    records_with_age = (
        with_age(
            records,
            latest_spec,
            max(latest_spec.age_of(day) + span for day, span in spans.items()),
        )
        .select("*", scoring_days)
        .withColumn(AGE, F.col(AGE) - F.col("_offset"))
        .filter(is_visible & (F.col(AGE) < F.col("_span")))
    )
    return reduce_by_age(
        records_with_age, base_spec, max(spans.values()), per=["_scoring_day"]
    )


def _series_per_run(
    periods: DataFrame, base_spec: TrendSpec, runs: Sequence[TrendSpec]
) -> DataFrame:
    """Explode each period into one row per run and scoring date whose range includes it."""
    scoring_day = F.col("_scoring_day")
    age = F.col(AGE)
    days = sorted({run.scoring_day for run in runs})
    run_indexes = [
        [i for i, run in enumerate(runs) if run.scoring_day == day] for day in days
    ]
    matching_runs = F.map_from_arrays(
        dates.date_array_literal(days), F.lit(run_indexes)
    )[scoring_day]
    months_back = indexes(_lookup_run_setting([len(run.scoring_dates) for run in runs]))
    return (
        periods.withColumn("_run", F.explode(matching_runs))
        .withColumn("_back", F.explode(months_back))
        .withColumn(
            SCORING_DATE, dates.subtract_periods(scoring_day, F.col("_back"), MONTHLY)
        )
        .withColumn(AGE, age - dates.age(SCORING_DATE, scoring_day, base_spec.mode))
        .filter(
            (age >= 0)
            & (age < _lookup_run_setting([run.feature_range for run in runs]))
        )
    )
