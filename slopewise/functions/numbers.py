"""Handle null and non-finite measure values, and scale measures for exact summation.

Doubles sum integers up to 2^53 exactly and in any order, much faster than decimals and without
overflow. Measures are therefore summed as doubles, with decimals scaled to integer units such as
cents. This makes signs and ties reliable for integer and decimal measures.
"""

from __future__ import annotations

from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType


class ScaledColumn(NamedTuple):
    """A double column holding the original value multiplied by `scale`."""

    value: Column
    scale: float | Column = 1.0


def finite_or_null(df: DataFrame, measure: str) -> Column:
    """Replace NaN and infinite values with null, preserving the measure's data type."""
    value = F.col(measure)
    if isinstance(df.schema[measure].dataType, DoubleType | FloatType):
        # Spark sorts NaN above infinity, so one comparison rules out both.
        return F.when(F.abs(value) < inf, value)
    return value


def coalesce_zero(value: Column, df: DataFrame, measure: str) -> Column:
    """Replace nulls in `value` with a zero of the measure's data type."""
    return F.coalesce(value, F.lit(0).cast(df.schema[measure].dataType))


def to_scaled_units(df: DataFrame, measure: str) -> ScaledColumn:
    """Convert the measure to a zero-filled double, scaled to its smallest unit."""
    return ScaledColumn(
        F.expr(zero_filled_sql(units_sql(df, measure))), scale_of(df, measure)
    )


def exact_square(df: DataFrame, measure: str) -> Column:
    """Return the square of `to_scaled_units` as a decimal, or null for floating-point measures."""
    if isinstance(df.schema[measure].dataType, DoubleType | FloatType):
        return F.lit(None).cast("decimal(38,0)")
    scaled_value = to_scaled_units(df, measure).value
    # Clamp to 2^53; a clamped value is still large enough to flag the sums as inexact.
    magnitude = (
        F.least(F.abs(scaled_value), F.lit(2.0**53)).cast("long").cast("decimal(16,0)")
    )
    return magnitude * magnitude


def scale_of(df: DataFrame, measure: str) -> float:
    """Return the measure's scale factor: 10^scale for decimals, otherwise 1."""
    dtype = df.schema[measure].dataType
    return 10.0 ** dtype.scale if isinstance(dtype, DecimalType) else 1.0


def units_sql(df: DataFrame, measure: str) -> str:
    """Build SQL for the measure as a scaled double. Nulls stay null; non-finite values give NaN."""
    dtype = df.schema[measure].dataType
    value_sql = f"double(`{measure}`)"
    if isinstance(dtype, DecimalType):
        return f"rint({value_sql} * {scale_of(df, measure)}D)"
    if isinstance(dtype, DoubleType | FloatType):
        # The difference is 0 for finite values and NaN for infinite ones.
        return f"{value_sql} + ({value_sql} - {value_sql})"
    return value_sql


def zero_filled_sql(value_sql: str) -> str:
    """Build SQL that replaces null and NaN in a `units_sql` expression with 0."""
    return f"nanvl(coalesce({value_sql}, 0D), 0D)"
