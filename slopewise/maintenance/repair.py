"""Repair a monthly feature table after late-arriving and restated records.

Each row stores its zero-filled series alongside its features, plus the series from the initial
loads. Comparing them identifies exactly which rows changed, so consumers can rescore only those.
The table is keyed by entity and scoring month, and partitioned by scoring month. Features cover
the full scoring month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.maintenance.loads import (
    is_unprocessed_load,
    count_records_by_load,
    filter_loaded_as_of,
)
from slopewise.maintenance.upserts import KeyedTable
from slopewise.operators.joins import null_safe_join, salted_join
from slopewise.operators.series import AGE, build_lag_series, values_by_age, with_age
from slopewise.operators.trend import fit_groups
from slopewise.plans.calendar import first_day, month_end
from slopewise.plans.spec import TrendSpec
from slopewise.sources.workspace import stage_to_parquet

SERIES = "series"
FIRST_SERIES = "first_series"


def sync_scoring_months(
    records: DataFrame,
    spec: TrendSpec,
    table: KeyedTable,
    load_column: str,
    first_loads: date,
) -> None:
    """Backfill a resolved spec's missing scoring months, and drop months no longer in the spec.

    Missing months are built from loads up to `first_loads`, a cutoff that is persisted on the
    table's first run. `repair` must then process all later loads for those months.
    """
    metadata = table.stored.notes()
    stored_months = set(map(date.fromisoformat, metadata.get("months", ())))
    if not (missing_months := sorted(set(_get_scoring_months(spec)) - stored_months)):
        return
    load_cutoff = metadata.get("first_loads", first_loads.isoformat())
    initial_df = filter_loaded_as_of(
        records, load_column, date.fromisoformat(load_cutoff)
    )
    processed_counts = (
        metadata["load_sizes"]
        if stored_months
        else count_records_by_load(initial_df, load_column)
    )
    table.upsert(
        _compute_features(initial_df, spec, missing_months).withColumn(
            FIRST_SERIES, F.col(SERIES)
        ),
        emptied=stored_months.difference(_get_scoring_months(spec)),
        months=list(map(str, _get_scoring_months(spec))),
        first_loads=load_cutoff,
        load_sizes={
            day: count for day, count in processed_counts.items() if day <= load_cutoff
        },
    )


def repair(
    records: DataFrame,
    spec: TrendSpec,
    table: KeyedTable,
    load_column: str,
    spread_by: Sequence[str],
) -> bool:
    """Recompute entities affected by unprocessed loads, and upsert the rows whose series changed.

    `spread_by` lists the columns used to salt the join. They should vary within a skewed entity,
    such as its lines. Returns False without writing if there are no unprocessed loads.
    """
    load_counts = count_records_by_load(records, load_column)
    processed_counts = table.stored.notes()["load_sizes"]
    if load_counts.items() <= processed_counts.items():
        return False
    in_range_df = with_age(
        records, _align_to_month_end(spec), spec.span_of(spec.scoring_dates)
    ).drop(AGE)
    affected_keys_df = in_range_df.filter(
        is_unprocessed_load(records, load_column, load_counts, processed_counts)
    ).select(*spec.keys)
    affected_df = salted_join(
        in_range_df, affected_keys_df.distinct(), spec.keys, spread_by, "left_semi"
    )
    recomputed_df = stage_to_parquet(
        _compute_features(affected_df, spec, _get_scoring_months(spec)), "recomputed"
    )

    existing_df = table.rows_of(recomputed_df).select(
        *spec.labels, SERIES, FIRST_SERIES
    )
    joined_df = null_safe_join(
        recomputed_df,
        existing_df.withColumnRenamed(SERIES, "_before"),
        spec.labels,
        "left",
    )
    table.upsert(
        joined_df.filter(~F.equal_null(SERIES, "_before")).drop("_before"),
        load_sizes=load_counts,
    )
    return True


def with_change_type(rows: DataFrame) -> DataFrame:
    """Mark rows `inserted`, `updated` or `unchanged` since the initial loads, and drop the series."""
    change_kind = (
        F.when(F.isnull(FIRST_SERIES), "inserted")
        .when(F.col(FIRST_SERIES) == F.col(SERIES), "unchanged")
        .otherwise("updated")
    )
    return rows.withColumn("change_kind", change_kind).drop(SERIES, FIRST_SERIES)


def _get_scoring_months(spec: TrendSpec) -> list[date]:
    return [first_day(day, spec.mode) for day in spec.scoring_dates]


def _align_to_month_end(spec: TrendSpec) -> TrendSpec:
    return spec.on(month_end(spec.scoring_day))


def _compute_features(
    records: DataFrame, spec: TrendSpec, months: Sequence[date]
) -> DataFrame:
    series = build_lag_series(records, _align_to_month_end(spec), months)
    values = (
        values_by_age(series, m, spec.feature_range).alias(m) for m in spec.measures
    )
    return fit_groups(series, spec, spec.labels, **{SERIES: F.struct(*values)})
