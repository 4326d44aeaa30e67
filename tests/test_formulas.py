"""Check fixed-weight formulas against least squares for all small ranges, windows and strides."""

from fractions import Fraction
from itertools import product
from random import Random

import pytest

from slopewise import TrendSpec
from slopewise.plans.formulas import (
    Formula,
    line_at,
    slope,
    build_trend_formulas,
    window_points,
)
from tests import brute_force


def apply_formula(formula: Formula, values_by_lag: list[int]) -> float:
    total = sum(weight * values_by_lag[lag] for lag, weight in formula.weights.items())
    return float(Fraction(total, formula.divisor))


def test_three_point_slope_ignores_middle_point():
    assert slope(window_points(3, start=2)) == Formula({2: 1, 4: -1}, divisor=2)


def test_line_at_extrapolates_from_two_points():
    assert line_at(window_points(2), -1) == Formula({0: 2, 1: -1})


@pytest.mark.parametrize("feature_range", range(2, 13))
def test_every_window_and_stride_matches_brute_force(feature_range):
    values = Random(feature_range).choices(range(-999, 999), k=feature_range)
    spec = TrendSpec(
        keys=["key"], date_column="day", feature_range=feature_range, window_size=2
    )
    for size, stride in product(range(2, feature_range + 1), range(feature_range + 1)):
        formula_groups = build_trend_formulas(
            spec.but(window_size=size, stride_size=stride)
        ).values()
        actual = [
            formula and apply_formula(formula, values)
            for group in formula_groups
            for formula in group.values()
        ]
        assert actual == brute_force.features(values, size, stride), (size, stride)
