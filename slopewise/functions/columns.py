"""Helpers for building multi-column and array expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal in a mapping with its key."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def stack_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that explodes each input row into the given rows."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def lookup(constants: Sequence[object], index: Column | str) -> Column:
    """Look up a constant by each row's zero-based index."""
    return F.get(F.lit(list(constants)), index)


def sum_columns(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return sum_columns(terms[:middle]) + sum_columns(terms[middle:])


def sum_columns_sql(terms: Sequence[str]) -> str:
    """Build a pairwise sum of SQL expressions, like `sum_columns`."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({sum_columns_sql(terms[:middle])} + {sum_columns_sql(terms[middle:])})"


def dot(values: Column | str, weights: Iterable[float]) -> Column:
    """Return the dot product of an array column and constant weights."""
    products = F.zip_with(
        values, F.lit([float(w) for w in weights]), lambda x, w: x * w
    )
    return array_sum(products)


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def ascending_sequence(start: Column, stop: Column) -> Column:
    """Return the integers from `start` to `stop` inclusive, or null if `start > stop`."""
    return F.when(start <= stop, F.sequence(start, stop))


def indexes(count: int | Column) -> Column:
    """Return the integers from 0 to `count - 1`. `count` must be at least 1."""
    return F.sequence(F.lit(0), F.lit(count - 1).cast("int"))
