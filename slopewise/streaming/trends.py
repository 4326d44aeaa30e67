"""Incrementally update a feature table from a stream of records.

Each row stores its features and the record selected for each period in its feature range.
Scoring dates only move forward, so out-of-range records can be evicted and row size stays
bounded however long the stream runs.

The table is keyed by entity, so each batch upserts one row per entity it contains.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopewise.functions import dates
from slopewise.maintenance.carried import fit_with_records
from slopewise.maintenance.picks import (
    get_retained_columns,
    prepare,
    upsert_affected_rows,
    merge_batch,
)
from slopewise.maintenance.upserts import KeyedTable
from slopewise.operators.series import AGE, SCORED_ON, reduce_by_age, with_age
from slopewise.operators.snapshot import PERIOD, reduce_records, with_period
from slopewise.plans.names import SCORING_DATE
from slopewise.plans.spec import TrendSpec
from slopewise.streaming.runner import StreamRunner


def maintain_latest_trends(
    records: DataFrame, spec: TrendSpec, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain each entity's features as of the latest date seen across the whole stream.

    A batch recomputes only the entities it contains. If it advances the latest date, all entities
    are rescored and those with no records left in range are deleted.
    """
    records, spec = prepare(records, spec)

    def process_batch(batch_df: DataFrame) -> None:
        merge_batch(batch_df, spec.on(None), table, _score_on_global_day)

    return runner.for_each_batch(records, "newest_trends", process_batch)


def maintain_trends_as_of_last_activity(
    records: DataFrame, spec: TrendSpec, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain each entity's features as of its own latest period, regardless of its age."""
    records, spec = prepare(records, spec)

    def process_batch(batch_df: DataFrame) -> None:
        upsert_affected_rows(
            batch_df, table, partial(_score_on_last_activity, spec=spec)
        )

    return runner.for_each_batch(records, "own_day_trends", process_batch)


def _score_on_global_day(records: DataFrame, spec: TrendSpec) -> DataFrame:
    num_periods = spec.feature_range
    retained_columns = get_retained_columns(spec)
    periods = reduce_by_age(
        with_age(records, spec, num_periods), spec, num_periods, carry=retained_columns
    )
    periods = periods.withColumn(SCORED_ON, dates.literal(spec.scoring_day))
    features = fit_with_records(
        periods, spec, [*spec.keys, SCORED_ON], retained_columns
    )
    return features.withColumnRenamed(SCORED_ON, SCORING_DATE)


def _score_on_last_activity(records: DataFrame, spec: TrendSpec) -> DataFrame:
    retained_columns = get_retained_columns(spec)
    # Deduplicate first so the window processes one row per period, even for hot keys.
    periods = (
        reduce_records(
            with_period(records, spec), spec, [*spec.keys, PERIOD], retained_columns
        )
        .withColumn("scoring_day", F.max(PERIOD).over(Window.partitionBy(*spec.keys)))
        .withColumn(AGE, dates.age(PERIOD, "scoring_day", spec.mode))
        .filter(F.col(AGE) < spec.feature_range)
    )
    group_keys = [*spec.keys, "scoring_day"]
    period_count = F.count("*").cast("int")
    return fit_with_records(
        periods, spec, group_keys, retained_columns, observed_periods=period_count
    )
