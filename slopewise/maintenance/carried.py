"""Feature rows that embed their input records, at most one per period of the lookback window.

A table of these rows can ingest new records and advance to a later scoring date without rescanning
the source history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.operators.trend import fit_groups
from slopewise.plans.spec import TrendSpec

COUNTED_RECORDS = "counted_records"


def fit_with_records(
    periods: DataFrame,
    spec: TrendSpec,
    group_columns: Sequence[str],
    record_columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Run `fit_groups`, also collecting `record_columns` and the measures in `COUNTED_RECORDS`."""
    aggregates[COUNTED_RECORDS] = F.sort_array(
        F.collect_list(F.struct(*record_columns, *spec.measures))
    )
    return fit_groups(periods, spec, group_columns, **aggregates)


def explode_counted_records(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode `COUNTED_RECORDS` into one row per non-null record, with the key columns."""
    records = features.select(*keys, F.explode(COUNTED_RECORDS).alias("_record"))
    return records.filter(F.isnotnull("_record")).select(*keys, "_record.*")
