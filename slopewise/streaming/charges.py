"""Streaming aggregations over charge events, which may be late or duplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopewise.functions import dates
from slopewise.functions.columns import indexes
from slopewise.operators.ranges import latest_date
from slopewise.operators.resolve import FALLBACK_SCORING_DAY
from slopewise.operators.series import AGE, weighted_sum
from slopewise.operators.snapshot import select_record_per_group
from slopewise.plans.formulas import line_at, slope, window_points
from slopewise.sources.charges import sum_amounts, is_late, with_service_group
from slopewise.sources.stored import StoredTable
from slopewise.streaming.ledger import Ledger
from slopewise.streaming.runner import StreamRunner

# Sort keys of each day's first charge, stored with its amount so an earlier charge can replace it.
FIRST_CHARGE = ("first_charged_at", "first_charge_id")

# Without a fixed type, the stored sum's precision would grow by ten digits with every batch.
AMOUNT_SUM_TYPE = "decimal(22,2)"


def maintain_daily_snapshot(
    charges: DataFrame,
    keys: Sequence[str],
    snapshot: StoredTable,
    ledger: Ledger,
    runner: StreamRunner,
) -> StreamingQuery:
    """Keep one row per entity and day of charging. `days` should be partitioned by `day_id`."""

    def merge_charges(new_charges: DataFrame) -> DataFrame:
        increments_df = new_charges.select(
            *keys,
            F.to_date("charged_at").alias("day_id"),
            F.col("charged_at").alias("first_charged_at"),
            F.col("charge_id").alias("first_charge_id"),
            F.col("amount").alias("first_amount"),
            F.lit(1).alias("charge_count"),
            F.coalesce("amount", F.lit(0)).alias("amount_sum"),
            is_late().cast("int").alias("late_count"),
        )
        return select_record_per_group(
            snapshot.with_stored_neighbours(increments_df),
            [*keys, "day_id"],
            FIRST_CHARGE,
            charge_count=F.sum("charge_count"),
            amount_sum=F.sum("amount_sum").cast(AMOUNT_SUM_TYPE),
            late_count=F.sum("late_count"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        ledger.count_once(batch_df, snapshot, merge_charges)

    projected_df = charges.select(
        "charge_id", *keys, "charged_at", "received_at", "amount"
    )
    return runner.for_each_batch(projected_df, "daily_snapshot", process_batch)


def maintain_service_velocity(
    charges: DataFrame,
    services: DataFrame,
    *,
    late_charges: StoredTable,
    daily_sums: StoredTable,
    velocities: StoredTable,
    ledger: Ledger,
    runner: StreamRunner,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain sliding-window revenue velocity per service group, storing late charges separately.

    `daily_sums` has one row per group and day, so it stays small regardless of charge volume.
    All windows are recomputed from it, so a new day also advances groups with no new charges.
    """

    def merge_charges(new_charges: DataFrame) -> DataFrame:
        daily_df = (
            with_service_group(new_charges, services)
            .groupBy("service_group", F.to_date("charged_at").alias("day_id"))
            .agg(F.count("*").alias("charge_count"), sum_amounts().alias("amount_sum"))
        )
        return _aggregate_by_service_group(
            daily_sums.with_stored_neighbours(daily_df), "day_id"
        )

    def process_batch(batch_df: DataFrame) -> None:
        late_charges.insert_missing(
            batch_df.filter(is_late()).distinct(), ["charge_id"]
        )
        projected_df = batch_df.select(
            "charge_id", "service_code", "charged_at", "received_at", "amount"
        )
        ledger.count_once(projected_df.filter(~is_late()), daily_sums, merge_charges)
        velocities.overwrite(_compute_sliding_velocity(daily_sums.read(), window_days))

    return runner.for_each_batch(charges, "service_velocity", process_batch)


def _compute_sliding_velocity(daily_df: DataFrame, window_days: int) -> DataFrame:
    max_date = dates.literal(latest_date(daily_df, "day_id") or FALLBACK_SCORING_DAY)
    windowed_df = (
        daily_df.withColumn(AGE, F.explode(indexes(window_days)))
        .withColumn("window_end", F.date_add("day_id", AGE))
        .filter(F.col("window_end") <= max_date)
    )
    return _aggregate_by_service_group(
        windowed_df,
        "window_end",
        weighted_sum(daily_df, "amount_sum", slope(window_points(window_days))).alias(
            "velo_m"
        ),
        weighted_sum(
            daily_df, "amount_sum", line_at(window_points(window_days), window_days)
        ).alias("velo_b"),
    )


def _aggregate_by_service_group(
    daily_df: DataFrame, date_column: str, *aggregates: Column
) -> DataFrame:
    return daily_df.groupBy("service_group", date_column).agg(
        F.sum("charge_count").alias("charge_count"),
        F.sum("amount_sum").cast(AMOUNT_SUM_TYPE).alias("amount_sum"),
        *aggregates,
    )
