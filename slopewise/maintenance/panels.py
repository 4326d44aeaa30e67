"""Incrementally update a stored lag panel from its existing rows and unprocessed records."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.maintenance.carried import COUNTED_RECORDS
from slopewise.maintenance.loads import (
    is_unprocessed_load,
    count_records_by_load,
    filter_loaded_as_of,
)
from slopewise.maintenance.picks import (
    get_retained_columns,
    prepare,
    get_stored_scoring_day,
    merge_batch,
)
from slopewise.maintenance.upserts import KeyedTable
from slopewise.operators.series import LAGS, pivot_selected_records, with_age
from slopewise.plans.names import SCORING_DATE, lag_name
from slopewise.plans.spec import PanelSpec


def initialize_panel(
    records: DataFrame,
    spec: PanelSpec,
    table: KeyedTable,
    load_column: str,
    load_cutoff: date,
) -> None:
    """Create the panel for the spec's scoring day from loads up to `load_cutoff`, if it is missing."""
    if not table.stored.exists():
        initial_df, spec = prepare(
            filter_loaded_as_of(records, load_column, load_cutoff), spec
        )
        cutoffs = {
            spec.date_column: str(spec.scoring_day),
            load_column: str(load_cutoff),
        }
        metadata = {
            "start": cutoffs,
            "load_sizes": count_records_by_load(initial_df, load_column),
        }
        merge_batch(
            initial_df, spec, table, partial(_build_panel, start=cutoffs), **metadata
        )


def refresh_panel(
    records: DataFrame, spec: PanelSpec, table: KeyedTable, load_column: str
) -> bool:
    """Merge unprocessed loads and later periods, and advance to the scoring day (default: latest).

    `load_column` must be one of the spec's ordering columns. `fresh_periods` counts a row's periods
    whose record was loaded or dated after the panel's initial cutoffs. Returns False without
    writing if there is nothing to merge and the scoring day is unchanged.
    """
    (records, spec), metadata = prepare(records, spec), table.stored.notes()
    load_counts = count_records_by_load(records, load_column)
    as_of = get_stored_scoring_day(table)
    is_later = dates.calendar_date(records, spec.date_column) > dates.literal(as_of)
    day_changed = (
        spec.scoring_day != as_of
        if spec.scoring_day
        else not records.filter(is_later).isEmpty()
    )
    if not day_changed and load_counts.items() <= metadata["load_sizes"].items():
        return False
    batch_df = records.filter(
        is_later
        | is_unprocessed_load(records, load_column, load_counts, metadata["load_sizes"])
    )
    merge_batch(
        batch_df,
        spec,
        table,
        partial(_build_panel, start=metadata["start"]),
        load_sizes=load_counts,
    )
    return True


def _build_panel(
    records: DataFrame, spec: PanelSpec, start: dict[str, str]
) -> DataFrame:
    """Build the wide panel with each row's source records. `start` maps columns to initial cutoffs."""
    is_after_cutoff = (
        dates.calendar_date(records, c) > F.to_date(F.lit(d)) for c, d in start.items()
    )
    record = F.struct(*spec.measures, *get_retained_columns(spec)).alias("record")
    payload = F.struct(record, F.greatest(*is_after_cutoff).alias("fresh"))
    num_lags = spec.feature_range
    lag_records = F.col(LAGS)["record"]
    return pivot_selected_records(
        with_age(records, spec, num_lags), spec, num_lags, spec.keys, payload
    ).select(
        *spec.keys,
        dates.literal(spec.scoring_day).alias(SCORING_DATE),
        F.size(F.filter(LAGS, lambda lag: lag.fresh)).alias("fresh_periods"),
        *(
            lag_records[t][m].alias(lag_name(m, t))
            for t in reversed(range(num_lags))
            for m in spec.measures
        ),
        lag_records.alias(COUNTED_RECORDS),
    )
