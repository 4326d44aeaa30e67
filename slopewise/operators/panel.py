"""Build lag panels of each entity's recent values, in wide or long format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.functions.columns import alias_columns
from slopewise.functions.numbers import coalesce_zero, finite_or_null
from slopewise.operators.ranges import latest_date
from slopewise.operators.resolve import (
    FALLBACK_SCORING_DAY,
    resolve_spec,
    resolve_measures,
)
from slopewise.operators.series import (
    AGE,
    LAGS,
    OBSERVED,
    can_use_lag_arrays,
    build_lag_arrays,
    build_lag_series,
    fill_missing_periods,
)
from slopewise.plans.names import SCORING_DATE, lag_name
from slopewise.plans.spec import PanelSpec


class LagPanel(NamedTuple):
    """A panel with its resolved measures and scoring day (None if no day was given or found)."""

    frame: DataFrame
    measures: Sequence[str]
    scoring_day: date | None


def lag_panel(records: DataFrame, spec: PanelSpec, *, wide: bool = True) -> LagPanel:
    """Return the raw value of every measure at every age in range; missing periods are null.

    The wide format has one row per entity and scoring date with `{measure}_tm{age}` columns,
    oldest age first. The long format has one row per `age`.
    """
    spec = resolve_measures(records, spec)
    scoring_day = spec.scoring_day or latest_date(records, spec.date_column)
    spec = spec.but(scoring_day=scoring_day or FALLBACK_SCORING_DAY)
    if wide:
        panel = _pivot_lags(records, spec)
    else:
        series = fill_missing_periods(build_lag_series(records, spec), spec)
        extra_columns = {"age": F.col(AGE)}
        panel = series.select(
            *spec.labels, *_alias_extra_columns(extra_columns, spec), *spec.measures
        )
    return LagPanel(panel, spec.measures, scoring_day)


def zero_filled(records: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the zero-filled regression inputs, one row per entity, scoring date and age.

    `x` is the point's position, and `observed` is false for periods that had no record.
    """
    spec = resolve_spec(records, spec)
    series = fill_missing_periods(build_lag_series(records, spec), spec)
    age = F.col(AGE)
    latest_period = dates.period_start(F.col(SCORING_DATE), spec.mode)
    extra_columns = {
        "age": age,
        "period_start": dates.subtract_periods(latest_period, age, spec.mode),
        "x": spec.feature_range - age,
        "observed": F.col(OBSERVED),
    }
    values = {
        m: coalesce_zero(finite_or_null(series, m), series, m) for m in spec.measures
    }
    return series.select(
        *spec.labels, *_alias_extra_columns(extra_columns, spec), *alias_columns(values)
    )


def _pivot_lags(records: DataFrame, spec: PanelSpec) -> DataFrame:
    ages = list(reversed(range(spec.feature_range)))
    if can_use_lag_arrays(spec, spec.scoring_dates):
        lags = build_lag_arrays(
            records, spec, spec.scoring_dates, F.struct(*spec.measures)
        )
        by_age = {f"_age{age}": F.get(LAGS, age) for age in ages}
        panel = lags.withColumns(by_age).select(
            *spec.labels, *(f"{name}.*" for name in by_age)
        )
    else:
        series = build_lag_series(records, spec)
        panel = (
            series.groupBy(*spec.labels)
            .pivot(AGE, ages)
            .agg(*map(F.first, spec.measures))
        )
    return panel.toDF(
        *spec.labels, *(lag_name(m, age) for age in ages for m in spec.measures)
    )


def _alias_extra_columns(
    columns: Mapping[str, Column], spec: PanelSpec
) -> list[Column]:
    if conflicts := [name for name in [*spec.keys, *spec.measures] if name in columns]:
        raise ValueError(
            f"rename {conflicts}: this layout has columns of the same name"
        )
    return alias_columns(columns)
