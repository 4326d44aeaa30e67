"""Apply feature formulas to series stored as lag arrays or as one row per period.

A run can have thousands of terms. Building each from `Column` objects takes several JVM calls and
adds seconds to a job, so the sums are written as SQL over generated column names.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.columns import sum_columns_sql
from slopewise.functions.numbers import ScaledColumn, zero_filled_sql
from slopewise.operators.series import LAGS, weight_at_age
from slopewise.plans.formulas import Features, Formula
from slopewise.plans.names import feature_name

# The label that identifies a measure in feature column names, or None to omit it.
Label = str | None


class MeasurePosition(NamedTuple):
    """A measure's index in each period's value array (a literal or column name), and its scale."""

    index: int | str
    scale: float | Column


def fit_arrays(
    lags: DataFrame,
    group_keys: Sequence[str],
    measures: Mapping[Label, MeasurePosition],
    features: Features,
) -> DataFrame:
    """Compute the features from `LAGS`, which holds an array of doubles for each age."""
    ages = sorted(
        {age for formula in _iter_defined_formulas(features) for age in formula.weights}
    )
    period_exprs = [
        f"coalesce(get({LAGS}, {age}), array()) AS _period{age}" for age in ages
    ]
    value_exprs = [
        zero_filled_sql(f"get(_period{age}, {measure.index})") + f" AS _y{i}_{age}"
        for i, measure in enumerate(measures.values())
        for age in ages
    ]

    def weighted_sum_sql(i: int, formula: Formula) -> str:
        return sum_columns_sql(
            [f"{weight}D * _y{i}_{age}" for age, weight in formula.weights.items()]
        )

    feature_sql = _build_feature_sql(measures, features, weighted_sum_sql)
    return (
        lags.withColumns(_scale_columns(measures.values()))
        .selectExpr("*", *period_exprs)
        .selectExpr("*", *value_exprs)
        .select(*group_keys, *map(F.expr, feature_sql.values()))
        .toDF(*group_keys, *feature_sql)
    )


def fit_rows(
    series: DataFrame,
    group_keys: Sequence[str],
    measures: Mapping[Label, ScaledColumn],
    features: Features,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Compute each group's features from rows with an `AGE`. Extra `aggregates` precede them."""
    formulas = list(_iter_defined_formulas(features))
    scales = _scale_columns(measures.values())
    values = {f"_y{i}": y.value for i, y in enumerate(measures.values())}
    weights = {
        f"_weight{n}": weight_at_age(formula) for n, formula in enumerate(formulas)
    }

    def weighted_sum_sql(i: int, formula: Formula) -> str:
        return f"sum(_y{i} * _weight{formulas.index(formula)})"

    feature_sql = _build_feature_sql(measures, features, weighted_sum_sql)
    return (
        series.withColumns(values | weights | scales)
        .groupBy(*group_keys, *scales)
        .agg(*aggregates.values(), *map(F.expr, feature_sql.values()))
        .drop(*scales)
        .toDF(*group_keys, *aggregates, *feature_sql)
    )


def _iter_defined_formulas(features: Features) -> Iterator[Formula]:
    return (
        formula
        for by_window in features.values()
        for formula in by_window.values()
        if formula
    )


def _scale_columns(
    measures: Collection[MeasurePosition | ScaledColumn],
) -> dict[str, Column]:
    return {f"_scale{i}": F.lit(measure.scale) for i, measure in enumerate(measures)}


def _build_feature_sql(
    labels: Collection[Label],
    features: Features,
    weighted_sum_sql: Callable[[int, Formula], str],
) -> dict[str, str]:
    """Map feature names to SQL, in output order. `weighted_sum_sql` gets each measure's index."""
    return {
        feature_name(kind, label, window_no): (
            f"({weighted_sum_sql(i, formula)}) / ({formula.divisor}D * _scale{i})"
            if formula
            else "double(NULL)"
        )
        for kind, by_window in features.items()
        for i, label in enumerate(labels)
        for window_no, formula in by_window.items()
    }
