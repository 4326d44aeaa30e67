"""Streaming jobs that process all available input and return the resulting output table.

Each job writes its tables and checkpoints to `output_dir`. Rerunning with the same directory
processes only new files. If it is omitted, the job starts from scratch in a new directory under
`spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.jobs.catalog import (
    CHARGES_SCHEMA,
    DATA_TRAFFIC,
    FOUR_WEEKS,
    NEWEST_MONTH,
    REVENUE_SCHEMA,
    SUBSCRIBER,
    USAGE_SCHEMA,
)
from slopewise.maintenance.carried import COUNTED_RECORDS
from slopewise.maintenance.upserts import KeyedTable
from slopewise.sources.stored import StoredTable, by_month, by_week
from slopewise.sources.tables import read_table, stream_table
from slopewise.sources.workspace import new_workspace
from slopewise.streaming.alerts import WEEK_END, maintain_decline_alerts
from slopewise.streaming.charges import (
    maintain_daily_snapshot,
    maintain_service_velocity,
)
from slopewise.streaming.ledger import Ledger
from slopewise.streaming.runner import StreamRunner
from slopewise.streaming.trends import (
    maintain_latest_trends,
    maintain_trends_as_of_last_activity,
)

# Caps the micro-batch size, which limits the work lost if a job stops during a large backlog.
FILES_PER_BATCH = 1_000


def stream_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally aggregate charges into one row per subscriber and day."""
    output_dir = output_dir or new_workspace(spark, "daily_snapshot")
    table = StoredTable(spark, f"{output_dir}/days", by_week("day_id"))
    charges = stream_table(spark, data_dir, "charges", CHARGES_SCHEMA, files_per_batch)
    ledger = _charge_ledger(spark, output_dir)
    runner = _runner(output_dir)
    maintain_daily_snapshot(
        charges, SUBSCRIBER, table, ledger, runner
    ).awaitTermination()
    metric_columns = ["charge_count", "amount_sum", "first_amount", "late_count"]
    return table.read().select(*SUBSCRIBER, "day_id", *metric_columns)


def stream_service_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update seven-day revenue velocity per service group and quarantine very late charges."""
    output_dir = output_dir or new_workspace(spark, "service_velocity")
    velocities = StoredTable(spark, f"{output_dir}/velocities")
    maintain_service_velocity(
        stream_table(spark, data_dir, "charges", CHARGES_SCHEMA, files_per_batch),
        read_table(spark, data_dir, "services"),
        late_charges=StoredTable(
            spark, f"{output_dir}/late_charges", by_month("received_at")
        ),
        daily_sums=StoredTable(spark, f"{output_dir}/daily_sums"),
        velocities=velocities,
        ledger=_charge_ledger(spark, output_dir),
        runner=_runner(output_dir),
    ).awaitTermination()
    return velocities.read()


def stream_trend_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the latest month's revenue features as monthly loads arrive."""
    output_dir = output_dir or new_workspace(spark, "newest_trends")
    table = KeyedTable(StoredTable(spark, f"{output_dir}/features"), SUBSCRIBER)
    revenue = stream_table(
        spark, data_dir, "revenue_monthly", REVENUE_SCHEMA, files_per_batch
    )
    maintain_latest_trends(
        revenue, NEWEST_MONTH, table, _runner(output_dir)
    ).awaitTermination()
    return table.read().drop(COUNTED_RECORDS)


def stream_latest_usage_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each subscriber's four-week usage features as of their last active day."""
    output_dir = output_dir or new_workspace(spark, "usage_trends")
    table = KeyedTable(StoredTable(spark, f"{output_dir}/features"), SUBSCRIBER)
    usage = stream_table(spark, data_dir, "usage_daily", USAGE_SCHEMA, files_per_batch)
    maintain_trends_as_of_last_activity(
        usage, FOUR_WEEKS, table, _runner(output_dir)
    ).awaitTermination()
    return (
        table.read()
        .drop(COUNTED_RECORDS)
        .withColumnRenamed("observed_periods", "observed_days")
    )


def stream_decline_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update alerts for subscribers whose weekly data traffic drops sharply or stops."""
    output_dir = output_dir or new_workspace(spark, "decline_alerts")
    totals = StoredTable(spark, f"{output_dir}/weekly_totals", WEEK_END)
    alerts = StoredTable(spark, f"{output_dir}/alerts", WEEK_END)
    usage = stream_table(spark, data_dir, "usage_daily", USAGE_SCHEMA, files_per_batch)
    runner = _runner(output_dir)
    maintain_decline_alerts(
        usage, DATA_TRAFFIC, totals, alerts, runner
    ).awaitTermination()
    return alerts.read()


def _charge_ledger(spark: SparkSession, output_dir: str) -> Ledger:
    return Ledger(spark, f"{output_dir}/counted_charges", "charge_id", "received_at")


def _runner(output_dir: str) -> StreamRunner:
    return StreamRunner(f"{output_dir}/progress")
