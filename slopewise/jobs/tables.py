"""Batch jobs that build and maintain stored tables and return their contents.

Each job takes an `output_dir`. Rerunning with the same directory resumes the job, or is a no-op if
it has finished. If omitted, the job starts from scratch in a new directory under
`spark.checkpoint.dir`.

`scoring_day` is the table's target date and `loaded_through` is the inclusive load date cutoff.
Both default to the latest available unless the job sets its own default. Parameters prefixed with
`first_` configure the initial load of a new table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.jobs.catalog import (
    DATA_TRAFFIC,
    FOUR_MONTHS,
    LINE,
    LOAD_DATE,
    NEWEST_MONTH,
    RESTATED_DATA_REVENUE,
    SUBSCRIBER,
)
from slopewise.maintenance import advance, repair
from slopewise.maintenance.backfill import backfill, publish, revise_history
from slopewise.maintenance.carried import COUNTED_RECORDS
from slopewise.maintenance.closing import close_month
from slopewise.maintenance.loads import count_records_by_load, filter_loaded_as_of
from slopewise.maintenance.panels import refresh_panel, initialize_panel
from slopewise.maintenance.restatements import merge_latest_versions
from slopewise.maintenance.upserts import KeyedTable
from slopewise.operators.panel import lag_panel
from slopewise.operators.resolve import resolve_spec
from slopewise.operators.trend import panel_trend_features
from slopewise.sources import billing_feed
from slopewise.sources.charges import monthly_amounts_by_group
from slopewise.sources.stored import StoredTable, by_month
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import new_workspace

MONTHLY_LAYOUT = by_month("month_id")

# By default, the monthly jobs start from a table published for April 2019 and run for May.
APRIL_END = date(2019, 4, 30)
APRIL_LOADS_THROUGH = date(2019, 5, 3)
MAY_END = date(2019, 5, 31)


def revenue_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw billing lines into a typed table, quarantine invalid ones, and report per line."""
    output_dir = output_dir or new_workspace(spark, "revenue_feed")
    return billing_feed.build_load_report(*_ingest_feed(spark, data_dir, output_dir))


def monthly_close_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_day: date = MAY_END,
) -> DataFrame:
    """Write a month's revenue features, falling back to the billing feed for unbooked bills."""
    output_dir = output_dir or new_workspace(spark, "monthly_close")
    accepted, _ = _ingest_feed(spark, data_dir, output_dir)
    booked_revenue = read_table(spark, data_dir, "revenue_monthly")
    table = _feature_history(spark, f"{output_dir}/features")
    features = close_month(
        booked_revenue, accepted.read(), "line_id", NEWEST_MONTH.on(scoring_day), table
    )
    return features.withColumnRenamed("provisional_periods", "provisional_months")


def service_charge_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot individual charges into a monthly source table with one column per service group."""
    table = StoredTable(
        spark, output_dir or new_workspace(spark, "charges"), MONTHLY_LAYOUT
    )
    charges, services = (
        read_table(spark, data_dir, name) for name in ("charges", "services")
    )
    table.replace_partitions(monthly_amounts_by_group(charges, services, SUBSCRIBER))
    return table.read()


def revenue_restatement_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_loads_through: date = date(2019, 3, 31),
) -> DataFrame:
    """Write the latest bill per line and month from the initial loads, then upsert later loads."""
    table = StoredTable(
        spark, output_dir or new_workspace(spark, "revenue"), MONTHLY_LAYOUT
    )
    revenue = read_table(spark, data_dir, "revenue_monthly").filter(
        F.isnotnull("month_id")
    )
    is_initial_load = F.col(LOAD_DATE) <= dates.literal(first_loads_through)
    if not table.exists():
        merge_latest_versions(
            revenue.filter(is_initial_load), table, [LINE, "month_id"], LOAD_DATE
        )
    merge_latest_versions(
        revenue.filter(~is_initial_load), table, [LINE, "month_id"], LOAD_DATE
    )
    return table.read()


def trend_features_from_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_size: int = 4,
    stride_size: int = 3,
    refresh: bool = True,
) -> DataFrame:
    """Fit custom trend windows from stored revenue lag panels, rebuilt only after new loads."""
    panels = StoredTable(
        spark, output_dir or new_workspace(spark, "panels"), MONTHLY_LAYOUT
    )
    if refresh or not panels.exists():
        revenue = read_table(spark, data_dir, "revenue_monthly")
        if (
            row_counts := count_records_by_load(revenue, LOAD_DATE)
        ) != panels.notes().get("load_sizes"):
            panels.overwrite(
                lag_panel(revenue, FOUR_MONTHS).frame, load_sizes=row_counts
            )
    spec = FOUR_MONTHS.but(window_size=window_size, stride_size=stride_size)
    return panel_trend_features(panels.read(), spec)


def lag_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_day: date | None = None,
    loaded_through: date | None = None,
    first_scoring_day: date = APRIL_END,
    first_loads_through: date = APRIL_LOADS_THROUGH,
) -> DataFrame:
    """Advance a stored revenue lag panel and fill missing periods using only new records."""
    table = KeyedTable(
        StoredTable(spark, output_dir or new_workspace(spark, "panel")), SUBSCRIBER
    )
    revenue = _read_revenue(spark, data_dir, loaded_through)
    initialize_panel(
        revenue,
        NEWEST_MONTH.on(first_scoring_day),
        table,
        LOAD_DATE,
        first_loads_through,
    )
    refresh_panel(revenue, NEWEST_MONTH.on(scoring_day), table, LOAD_DATE)
    return (
        table.read()
        .drop(COUNTED_RECORDS)
        .withColumnRenamed("fresh_periods", "fresh_months")
    )


def feature_table_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_day: date | None = None,
    loaded_through: date | None = None,
    rebuild_months: Sequence[date] = (),
) -> DataFrame:
    """Backfill revenue features for every scoring month and recompute any `rebuild_months`."""
    table = _feature_history(spark, output_dir or new_workspace(spark, "backfill"))
    revenue = _read_revenue(spark, data_dir, loaded_through)
    backfill(revenue, NEWEST_MONTH.on(scoring_day), table, rebuild=rebuild_months)
    return table.read()


def feature_table_month_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_day: date = MAY_END,
    loaded_through: date | None = None,
    rebuild_months: Sequence[date] = (APRIL_END,),
    first_scoring_day: date = APRIL_END,
    first_loads_through: date = APRIL_LOADS_THROUGH,
) -> DataFrame:
    """Append new months to a published feature history and recompute only `rebuild_months`."""
    table = _feature_history(spark, output_dir or new_workspace(spark, "history"))
    initial_revenue = _read_revenue(spark, data_dir, first_loads_through)
    publish(initial_revenue, NEWEST_MONTH.on(first_scoring_day), table)
    revenue = _read_revenue(spark, data_dir, loaded_through)
    revise_history(revenue, NEWEST_MONTH.on(scoring_day), table, rebuild_months)
    return table.read()


def feature_table_daily_advance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_days_back: int = 3,
    scoring_day: date | None = None,
) -> DataFrame:
    """Advance stored data traffic features day by day, by default to the latest usage date."""
    table = StoredTable(spark, output_dir or new_workspace(spark, "daily_features"))
    usage = read_table(spark, data_dir, "usage_daily")
    spec = resolve_spec(usage, DATA_TRAFFIC.on(scoring_day))
    advance.initialize(
        usage, spec.on(spec.scoring_day - timedelta(days=start_days_back)), table
    )
    advance.catch_up(usage, spec, table, until=spec.scoring_day)
    return table.read().drop(COUNTED_RECORDS)


def feature_table_late_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_loads_through: date = date(2019, 6, 4),
    scoring_day: date | None = None,
    loaded_through: date | None = None,
) -> DataFrame:
    """Build data revenue features from initial loads, then upsert rows affected by later loads."""
    stored_table = StoredTable(
        spark, output_dir or new_workspace(spark, "repair"), MONTHLY_LAYOUT
    )
    revenue = _read_revenue(spark, data_dir, loaded_through)
    spec = resolve_spec(revenue, RESTATED_DATA_REVENUE.on(scoring_day))
    table = KeyedTable(stored_table, spec.labels)
    repair.sync_scoring_months(revenue, spec, table, LOAD_DATE, first_loads_through)
    repair.repair(revenue, spec, table, LOAD_DATE, spread_by=[LINE])
    return repair.with_change_type(table.read())


def _read_revenue(
    spark: SparkSession, data_dir: str, loaded_through: date | None
) -> DataFrame:
    return filter_loaded_as_of(
        read_table(spark, data_dir, "revenue_monthly"), LOAD_DATE, loaded_through
    )


def _feature_history(spark: SparkSession, path: str) -> StoredTable:
    # Features are several times larger than their source, so skip the rebalance shuffle on write.
    return StoredTable(spark, path, MONTHLY_LAYOUT, rebalance=False)


def _ingest_feed(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[StoredTable, StoredTable]:
    """Ingest the billing feed and return the tables of accepted and quarantined records."""
    accepted = StoredTable(spark, f"{output_dir}/records", MONTHLY_LAYOUT)
    quarantine = StoredTable(spark, f"{output_dir}/quarantine")
    billing_feed.ingest(
        read_table(spark, data_dir, "revenue_feed"), accepted, quarantine
    )
    return accepted, quarantine
