"""Least-squares regression over windows that vary by row. See `plans.formulas` for fixed windows.

A point's *position* is the number of steps back from the latest point in the window. Because the
positions are fixed, a plain sum and a centered weighted sum determine the fit through `n` points:

    total = sum of y
    tilt  = sum of y * (n - 1 - 2 * position)

A point with y = 0 contributes to neither sum. Aggregating only the observed periods therefore
fits the zero-filled series without generating rows for missing periods. The weights are integers
and each result uses a single division, so a constant series has a slope of exactly 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from slopewise.functions.numbers import ScaledColumn

# Up to this sum of squares, a line's `total` and `tilt` are exact as doubles.
MAX_EXACT_SQUARES = 2.0**80

Number = int | float | Column


class Weights(NamedTuple):
    """A row's weights in the `total` and `tilt` regression sums."""

    total: Column
    tilt: Column

    @classmethod
    def in_window(cls, position: Column, size: Number) -> Weights:
        """Return weights for positions 0 to `size - 1`. Other rows get zero weight."""
        window_mask = position.between(0, size - 1).cast("double")
        return cls(window_mask, window_mask * centered_weight(position, size))


@dataclass(frozen=True)
class Line:
    """A fitted regression line. A positive slope means the value increases over time.

    `total` and `tilt` are the sums of the original values multiplied by `scale`.
    """

    total: Column
    tilt: Column
    size: Number
    scale: Number = 1.0

    @classmethod
    def fit(cls, y: ScaledColumn, weights: Weights, size: Number) -> Line:
        """Fit a line to the rows of a group. The resulting columns are aggregate expressions."""
        return cls(
            F.sum(y.value * weights.total), F.sum(y.value * weights.tilt), size, y.scale
        )

    @property
    def slope(self) -> Column:
        """The change in the fitted value per step."""
        return self.tilt / (self.scale * slope_denominator(self.size))

    def value_at(self, position: Number) -> Column:
        """Evaluate the line `position` steps before its latest point; negative steps forecast."""
        size_factor = self.size * self.size - 1.0
        numerator = self.total * size_factor + self.tilt * (
            3.0 * centered_weight(position, self.size)
        )
        return numerator / (self.scale * self.size * size_factor)

    def variation(
        self, sum_squares: Column, num_observed: Column, variance: Column
    ) -> Variation:
        """Compute the total (TSS) and residual (RSS) sums of squares.

        `sum_squares` is the sum of squared scaled values as an integer-valued decimal. Subtraction
        uses exact integer arithmetic, so tiny residuals are preserved even on steep slopes and a
        perfect fit has an RSS of exactly 0. If `sum_squares` is null or too large, the count and
        scaled variance of the observed points are used instead.
        """
        stats = (self.total, self.tilt, self.size)
        total, weighted_sum, size = (
            F.lit(stat).try_cast("decimal(18,0)") for stat in stats
        )
        size_factor = size * size - 1
        tss_numerator = size * sum_squares - total * total
        rss_numerator = tss_numerator * size_factor - 3 * weighted_sum * weighted_sum

        mean = F.try_divide(self.total, num_observed)
        num_missing = self.size - num_observed
        approx_tss = F.coalesce(
            num_observed * (variance + mean * mean * num_missing / self.size),
            F.lit(0.0),
        )
        explained_ss = (self.slope * self.scale) ** 2 * x_variation(self.size)

        is_exact = sum_squares <= MAX_EXACT_SQUARES
        tss = F.when(is_exact, tss_numerator.cast("double") / self.size).otherwise(
            approx_tss
        )
        rss = F.when(
            is_exact, rss_numerator.cast("double") / (6 * slope_denominator(self.size))
        )
        rss = rss.otherwise(F.greatest(approx_tss - explained_ss, F.lit(0.0)))
        return Variation(tss / self.scale**2, rss / self.scale**2)


class Variation(NamedTuple):
    """The total (`overall`) and residual sums of squares of a fitted line."""

    overall: Column
    residual: Column


def centered_weight(position: Number, size: Number) -> Number:
    """Return a point's `tilt` weight: twice its offset from the midpoint, positive if later."""
    return size - 1.0 - 2.0 * position


def slope_denominator(size: Number) -> Number:
    """Return the slope's denominator, equal to the `tilt` sum of `size` points with slope 1."""
    return (size * size - 1.0) * size / 6


def x_variation(size: Number) -> Number:
    """Return the sum of squared deviations of `size` positions from their mean."""
    return slope_denominator(size) / 2
