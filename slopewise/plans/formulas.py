"""Least-squares coefficients expressed as fixed weights on the ages of a series.

The points of a window are equally spaced, so its slope and intercept are weighted sums of their
values, as is any line fitted to those slopes. The weights depend only on the settings. They are
precomputed here as exact fractions, so Spark only has to multiply and add:

>>> slope(window_points(3))
Formula(weights={0: 1, 2: -1}, divisor=2)

Zeros do not contribute to a weighted sum, so missing periods do not need to be filled in.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from math import lcm
from typing import NamedTuple

from slopewise.plans.spec import TrendSpec


class Formula(NamedTuple):
    """A weighted sum of the values at each age, divided by `divisor`.

    Integer weights and a single division keep the result exact for integer inputs.
    """

    weights: Mapping[int, int]
    divisor: int = 1


# Formulas keyed by feature kind, then by window number. A None key means the feature has no
# window; a None value means it is undefined.
Features = Mapping[str, Mapping[int | None, Formula | None]]


def window_points(size: int, start: int = 0) -> list[Formula]:
    """Return the points for `size` consecutive ages beginning at `start`, latest first."""
    return [Formula({age: 1}) for age in range(start, start + size)]


def slope(points: Sequence[Formula]) -> Formula:
    """Return the least-squares slope per step. It is positive if values increase over time."""
    n = len(points)
    return _linear_combination(
        (Fraction(6 * (n - 1 - 2 * i), n**3 - n), p) for i, p in enumerate(points)
    )


def line_at(points: Sequence[Formula], steps_back: int) -> Formula:
    """Evaluate the line `steps_back` steps before its latest point, or after it if negative."""
    mean = _linear_combination((Fraction(1, len(points)), point) for point in points)
    midpoint_offset = Fraction(len(points) - 1, 2) - steps_back
    return _linear_combination([(1, mean), (midpoint_offset, slope(points))])


def build_trend_formulas(spec: TrendSpec) -> Features:
    """Build the velocity and acceleration formulas.

    Intercepts are evaluated one step before the oldest possible point.
    """
    slopes, intercepts = {}, {}
    for window_no, start in zip(spec.window_nos, spec.window_starts, strict=True):
        points = window_points(spec.window_size, start)
        slopes[window_no] = slope(points)
        intercepts[window_no] = line_at(points, spec.feature_range - start)
    velocities = list(slopes.values())
    has_acceleration = spec.window_count > 1
    return {
        "velo_m": slopes,
        "velo_b": intercepts,
        "accel_m": {None: slope(velocities) if has_acceleration else None},
        "accel_b": {
            None: line_at(velocities, spec.window_count) if has_acceleration else None
        },
    }


def _linear_combination(terms: Iterable[tuple[Fraction | int, Formula]]) -> Formula:
    """Multiply each formula by its coefficient and sum the results."""
    weights = defaultdict(Fraction)
    for coefficient, formula in terms:
        for age, weight in formula.weights.items():
            weights[age] += coefficient * Fraction(weight, formula.divisor)
    divisor = lcm(*(w.denominator for w in weights.values()))
    return Formula({age: int(w * divisor) for age, w in weights.items() if w}, divisor)
