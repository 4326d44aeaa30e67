"""Validated, immutable run settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Self

from slopewise.plans.calendar import MODES, MONTHLY, periods_before, periods_between
from slopewise.plans.names import SCORING_DATE, feature_names, velocity_names

# Aggregations per entity and period: select a single record, or summarize all of them.
SELECTION_AGGREGATES = ("first", "last")
SUMMARY_AGGREGATES = ("sum", "avg", "min", "max", "count")


@dataclass(frozen=True, kw_only=True)
class PanelSpec:
    """Settings for building one time series per entity and scoring date from a table.

    Attributes:
        keys: Columns that identify an entity. Null is a valid key value.
        date_column: The record date: a date, timestamp or `yyyy-MM-dd` string column. Records
            without a valid date are ignored.
        mode: Whether a period is a calendar month (`monthly`) or a day (`daily`).
        feature_range: Number of lookback periods, including the scoring date's period.
        num_month: Number of scoring dates, spaced one month apart in either mode.
        scoring_day: The latest scoring date; later records are ignored. Defaults to the latest date
            in the table. In monthly mode, earlier scoring dates include their entire month.
        measures: Numeric columns to analyze. Defaults to all that this spec does not otherwise use.
        exclude: Columns to skip when inferring the default measures.
        period_column: Column that assigns records to periods instead of `date_column`. If set,
            `date_column` only filters records to each scoring date's range, at day granularity.
        aggregate: How to aggregate the records of an entity and period. `first` and `last` take all
            measures from one record; the others summarize each measure's valid values.
        order_by: Sort columns for `first` and `last`; prefix with `-` for descending. Remaining
            ties are broken by the measures, so the result never depends on row order.
    """

    keys: Sequence[str]
    date_column: str
    mode: str = MONTHLY
    feature_range: int = 7
    num_month: int = 4
    scoring_day: date | None = None
    measures: Sequence[str] | None = None
    exclude: Sequence[str] = ()
    period_column: str | None = None
    aggregate: str = "first"
    order_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        for field in ("keys", "measures", "exclude", "order_by"):
            object.__setattr__(self, field, _as_names(getattr(self, field)))
        object.__setattr__(self, "scoring_day", _as_date(self.scoring_day))

        _require(self.mode in MODES, f"mode must be one of {MODES}, not {self.mode!r}")
        _require_at_least("feature_range", self.feature_range, 2)
        _require_at_least("num_month", self.num_month, 1)
        _require(
            self.aggregate in SELECTION_AGGREGATES + SUMMARY_AGGREGATES,
            f"aggregate must be one of {SELECTION_AGGREGATES + SUMMARY_AGGREGATES}, not {self.aggregate!r}",
        )
        _require(bool(self.keys), "keys must name at least one column")
        _require(
            self.measures != (), "measures must name at least one column, or be None"
        )
        names = [*self.keys, *(self.measures or ()), SCORING_DATE]
        _require(
            len(set(names)) == len(names),
            f"keys and measures must differ from each other and from {SCORING_DATE!r}",
        )
        ambiguous = [name for name in self.columns if "." in name or "`" in name]
        _require(
            not ambiguous,
            f"rename {ambiguous}: Spark reads dots and backticks as syntax",
        )

    def but(self, **overrides) -> Self:
        """Return a validated copy with the given settings overridden."""
        return replace(self, **overrides)

    def on(self, scoring_day: date | None) -> Self:
        """Return a copy with the given scoring day; None means the latest date in the table."""
        return self.but(scoring_day=scoring_day)

    @property
    def measure(self) -> str:
        """The measure name, for analyses that require exactly one measure."""
        _require(
            len(self.measures or ()) == 1,
            "this analysis needs exactly one named measure",
        )
        return self.measures[0]

    @property
    def order_columns(self) -> list[str]:
        return [name.removeprefix("-") for name in self.order_by]

    @property
    def period_source(self) -> str:
        """The column that assigns records to periods."""
        return self.period_column or self.date_column

    @property
    def columns(self) -> list[str]:
        """All input columns used by this spec, deduplicated."""
        names = [*self.keys, self.date_column, self.period_source, *self.order_columns]
        return list(dict.fromkeys([*names, *(self.measures or ())]))

    @property
    def labels(self) -> list[str]:
        """The columns that identify a series: the keys and the scoring date."""
        return [*self.keys, SCORING_DATE]

    @property
    def scoring_dates(self) -> list[date]:
        """All scoring dates, latest first, each offset directly from `scoring_day`."""
        _require(self.scoring_day is not None, "scoring_day is not known yet")
        count = min(
            self.num_month, periods_between(date.min, self.scoring_day, MONTHLY) + 1
        )
        return [
            periods_before(self.scoring_day, offset, MONTHLY) for offset in range(count)
        ]

    def span_of(self, scoring_dates: Sequence[date]) -> int:
        """Count periods from the start of the earliest scoring date's range to the scoring day."""
        _require(
            self.age_of(max(scoring_dates)) >= 0,
            "scoring dates lie after the scoring day",
        )
        return self.age_of(min(scoring_dates)) + self.feature_range

    def age_of(self, day: date) -> int:
        """Count periods from `day` to the scoring day."""
        return periods_between(day, self.scoring_day, self.mode)


@dataclass(frozen=True, kw_only=True)
class TrendSpec(PanelSpec):
    """Panel settings plus the sliding windows used to fit trend lines.

    Window `j` covers `window_size` ages starting at `j * stride_size`. Windows that would extend
    beyond the range are skipped, so the oldest periods may be unused.

    Attributes:
        window_size: Periods per window.
        stride_size: Periods between consecutive window starts; 0 gives only the latest window.
        start_period: The number assigned to the latest window. It affects names, never values.
    """

    window_size: int = 3
    stride_size: int = 2
    start_period: int = 0

    def __post_init__(self) -> None:
        super().__post_init__()
        _require_at_least("stride_size", self.stride_size, 0)
        _require_at_least("window_size", self.window_size, 2)
        _require(
            self.window_size <= self.feature_range,
            f"window_size {self.window_size} exceeds feature_range {self.feature_range}",
        )

    @property
    def window_starts(self) -> range:
        """The age of each window's latest period, latest window first."""
        if self.stride_size == 0:
            return range(1)
        return range(0, self.feature_range - self.window_size + 1, self.stride_size)

    @property
    def window_count(self) -> int:
        return len(self.window_starts)

    @property
    def window_nos(self) -> range:
        return range(self.start_period, self.start_period + self.window_count)

    @property
    def feature_names(self) -> list[str]:
        """The feature columns of the wide layout, in order."""
        _require(self.measures is not None, "measures are not known yet")
        return feature_names(self.measures, self.window_nos)

    @property
    def defined_features(self) -> list[str]:
        """The features that are never null. Excludes acceleration if there is only one window."""
        if self.window_count > 1:
            return self.feature_names
        return velocity_names(self.measures, self.window_nos)


def _as_names(names: str | Sequence[str] | None) -> tuple[str, ...] | None:
    if names is None:
        return None
    return (names,) if isinstance(names, str) else tuple(names)


def _as_date(day: date | str | None) -> date | None:
    if isinstance(day, str):
        return date.fromisoformat(day)
    return day.date() if isinstance(day, datetime) else day


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _require_at_least(name: str, value: int, minimum: int) -> None:
    _require(
        isinstance(value, int) and value >= minimum,
        f"{name} must be an integer of at least {minimum}, not {value!r}",
    )
