"""Reference implementation of trend features in exact fractions, used to verify the Spark code."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from fractions import Fraction
from math import isfinite

from dateutil.relativedelta import relativedelta

from slopewise import TrendSpec

REDUCERS = {
    "sum": sum,
    "avg": lambda values: sum(values) / len(values),
    "min": min,
    "max": max,
    "count": len,
}


def least_squares(
    xs: Sequence[int], ys: Sequence[Fraction]
) -> tuple[Fraction, Fraction]:
    """Return the slope and intercept of the least-squares fit."""
    mean_x = Fraction(sum(xs), len(xs))
    mean_y = Fraction(sum(ys), len(ys))
    covariation = sum((x - mean_x) * (y - mean_y) for x, y in zip(xs, ys, strict=True))
    slope = covariation / sum((x - mean_x) ** 2 for x in xs)
    return slope, mean_y - slope * mean_x


def features(
    values_by_age: Sequence[Fraction], window_size: int, stride: int
) -> list[float | None]:
    """Return the window slopes, the window intercepts, and the linear fit of the slopes."""
    count = len(values_by_age)
    starts = range(0, count - window_size + 1, stride or count)
    windows = [range(start, start + window_size) for start in starts]
    fits = [
        least_squares([count - age for age in w], [values_by_age[age] for age in w])
        for w in windows
    ]
    slopes, intercepts = zip(*fits, strict=True)
    acceleration_fit = (
        least_squares(range(len(slopes), 0, -1), slopes)
        if len(slopes) > 1
        else (None, None)
    )
    return [
        None if value is None else float(value)
        for value in (*slopes, *intercepts, *acceleration_fit)
    ]


def compute_expected_trends(
    records: Iterable[tuple], spec: TrendSpec
) -> dict[tuple, list[float | None]]:
    """Compute features by key and scoring date from (key, day, load number, value) records."""
    sorted_records = sorted(
        (r for r in records if r[1] is not None), key=lambda record: record[2]
    )
    scoring_day = spec.scoring_day or max(
        (day for _, day, _, _ in sorted_records), default=date.today()
    )
    period_values = defaultdict(lambda: [[] for _ in range(spec.feature_range)])
    for scoring_date in (
        scoring_day - relativedelta(months=n) for n in range(spec.num_month)
    ):
        for key, day, _, value in sorted_records:
            age = _age(day, scoring_date, spec.mode)
            if day <= scoring_day and 0 <= age < spec.feature_range:
                period_values[key, scoring_date][age].append(value)
    series = {
        group: [_reduce(p, spec.aggregate) for p in period_values[group]]
        for group in period_values
    }
    return {
        group: features(ys, spec.window_size, spec.stride_size)
        for group, ys in series.items()
    }


def _age(day: date, scoring_date: date, mode: str) -> int:
    if mode == "daily":
        return (scoring_date - day).days
    delta = relativedelta(scoring_date.replace(day=1), day.replace(day=1))
    return 12 * delta.years + delta.months


def _reduce(values: list, aggregate: str) -> Fraction:
    selected_values = {"first": values[:1], "last": values[-1:]}.get(aggregate, values)
    finite_values = [
        Fraction(value)
        for value in selected_values
        if value is not None and isfinite(value)
    ]
    return Fraction(REDUCERS.get(aggregate, sum)(finite_values) if finite_values else 0)
