"""Merge batches into tables whose rows embed the source records they were computed from.

A merge reruns record selection over the stored and new records. Selection is order-independent and
idempotent, so late, duplicate and replayed records all give the same result as a full batch job.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from slopewise.functions import dates
from slopewise.maintenance.carried import explode_counted_records
from slopewise.maintenance.upserts import KeyedTable
from slopewise.operators.ranges import latest_date
from slopewise.operators.resolve import FALLBACK_SCORING_DAY, resolve_measures
from slopewise.plans.spec import SELECTION_AGGREGATES, PanelSpec


def prepare[Spec: PanelSpec](records: DataFrame, spec: Spec) -> tuple[DataFrame, Spec]:
    """Return records with a non-null date, projected to the spec's columns, and the resolved spec."""
    if spec.aggregate not in SELECTION_AGGREGATES:
        raise ValueError(
            f"only the aggregates {SELECTION_AGGREGATES} are unaffected by repeated records"
        )
    spec = resolve_measures(records, spec)
    has_date = dates.calendar_date(records, spec.date_column).isNotNull()
    return records.filter(has_date).select(spec.columns), spec


def get_retained_columns(spec: PanelSpec) -> list[str]:
    """Return the columns, besides keys and measures, needed to date and re-rank a stored record."""
    return [name for name in spec.columns if name not in (*spec.keys, *spec.measures)]


def upsert_affected_rows(
    batch_df: DataFrame,
    table: KeyedTable,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    **notes,
) -> None:
    """Re-aggregate each key in the batch from its new and stored records, and upsert the result."""
    if table.stored.exists():
        batch_df = batch_df.unionByName(
            explode_counted_records(table.rows_of(batch_df), table.keys)
        )
    table.upsert(aggregate_fn(batch_df), **notes)


def merge_batch[Spec: PanelSpec](
    batch_df: DataFrame,
    spec: Spec,
    table: KeyedTable,
    aggregate_fn: Callable[[DataFrame, Spec], DataFrame],
    **notes,
) -> None:
    """Merge a batch into a table whose rows share one scoring day, by default the latest date seen.

    If the scoring day is unchanged, only the batch's entities are upserted. If it advances, the
    whole table is recomputed, and entities with no records left in range are deleted.
    """
    as_of = get_stored_scoring_day(table)
    scoring_day = spec.scoring_day or max(
        filter(None, [as_of, latest_date(batch_df, spec.date_column)]), default=None
    )
    if as_of and scoring_day < as_of:
        raise ValueError(
            f"the table is as of {as_of}; it cannot go back to {scoring_day}"
        )
    spec = spec.on(scoring_day or FALLBACK_SCORING_DAY)
    if scoring_day == as_of:
        upsert_affected_rows(
            batch_df, table, lambda records: aggregate_fn(records, spec), **notes
        )
        return
    if table.stored.exists():
        batch_df = batch_df.unionByName(
            explode_counted_records(table.read(), table.keys)
        )
    table.overwrite(
        aggregate_fn(batch_df, spec), scoring_day=scoring_day.isoformat(), **notes
    )


def get_stored_scoring_day(table: KeyedTable) -> date | None:
    """Return the scoring day that `merge_batch` recorded in the table's metadata, if any."""
    stored_day = table.stored.notes().get("scoring_day")
    return date.fromisoformat(stored_day) if stored_day else None
