"""Check that jobs on stored tables are resumable, idempotent and process only affected data."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slopewise import TrendSpec, trend_features
from slopewise.jobs import tables, tables_sql
from slopewise.jobs.catalog import LINE, LOAD_DATE, SUBSCRIBER
from slopewise.maintenance import advance, repair
from slopewise.maintenance.backfill import backfill, rebuild_months
from slopewise.maintenance.carried import COUNTED_RECORDS
from slopewise.maintenance.restatements import merge_latest_versions
from slopewise.sources.stored import StoredTable, by_month
from slopewise.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.failures import stop_before_commit
from tests.inbox import Inbox

SCHEMA = "key int, day date, y int"
SPEC = TrendSpec(
    keys=["key"], date_column="day", feature_range=3, window_size=2, stride_size=1
)

# Maps each job to its reference SQL and the commit number at which to inject a failure.
INCREMENTAL_CASES = {
    tables.revenue_feed_ingest: (tables_sql.PARSED_BILLING_LINES, 2),
    tables.service_charge_pivot: (tables_sql.MONTHLY_AMOUNTS_BY_GROUP, 1),
    tables.revenue_restatement_merge: (tables_sql.CURRENT_REVENUE, 2),
    tables.feature_table_daily_advance: (tables_sql.NEWEST_TRAFFIC_TRENDS, 3),
    tables.feature_table_late_upsert: (tables_sql.REPAIRED_TRENDS, 2),
    tables.feature_table_month_rebuild: (tables_sql.REVISED_HISTORY, 2),
    tables.lag_panel_refresh: (tables_sql.REFRESHED_PANEL, 2),
    tables.monthly_close_run: (tables_sql.CLOSED_MONTH_TRENDS, 3),
}


def make_billing_table(landing: Inbox, *records: tuple[int, int, date]) -> pa.Table:
    """Build synthetic 2019 billing records from (subscriber ID, month, load date) tuples."""
    rows = [
        {"crm_subscription_id": 900 + key, "analytic_id": key, "ddate": load_date}
        | {
            "month_id": datetime(2019, month, 1),
            "data_rev": Decimal(key + load_date.day),
        }
        for key, month, load_date in records
    ]
    return pa.Table.from_pylist(rows, landing.source.schema)


@pytest.mark.parametrize("job", INCREMENTAL_CASES, ids=lambda job: job.__name__)
def test_job_is_resumable_and_idempotent(spark, awkward_dir, tmp_path, job):
    statement, commit_number = INCREMENTAL_CASES[job]
    with stop_before_commit(commit_number):
        job(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_dir, str(tmp_path)), statement, awkward_dir
        )


def test_rejected_lines_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    report_df = tables.revenue_feed_ingest(spark, awkward_dir, str(tmp_path))
    rejected_df = report_df.filter(F.isnotnull("reject_reason")).select(
        "line_id", "reject_reason"
    )
    expected_df = read_table(spark, awkward_dir, "revenue_feed").join(
        rejected_df, "line_id"
    )
    assert_same_rows(StoredTable(spark, f"{tmp_path}/quarantine").read(), expected_df)


def test_merge_is_independent_of_load_order(spark, awkward_dir, tmp_path):
    revenue_df = read_table(spark, awkward_dir, "revenue_monthly").filter(
        F.isnotnull("month_id")
    )
    table = StoredTable(spark, str(tmp_path), by_month("month_id"))
    for remainder in (2, 0, 2, 1):
        batch_df = revenue_df.filter(F.dayofyear(LOAD_DATE) % 3 == remainder)
        merge_latest_versions(batch_df, table, [LINE, "month_id"], LOAD_DATE)
    assert_matches_sql(table.read(), tables_sql.CURRENT_REVENUE, awkward_dir)


def test_backfill_resumes_and_rebuilds_individual_months(spark, frame, tmp_path):
    months = [date(2019, month, 1) for month in range(1, 8)]
    source_df = frame(SCHEMA, [(1, month, month.month**2) for month in months])
    table = StoredTable(spark, str(tmp_path), by_month("month_id"))
    with stop_before_commit(2):
        backfill(source_df, SPEC, table, months_per_step=2)
    assert backfill(source_df, SPEC, table, months_per_step=2) == months[4:]
    assert backfill(source_df, SPEC, table) == []
    baseline_df = trend_features(source_df, SPEC.but(num_month=5))
    assert_same_rows(table.read(), baseline_df)

    restated_df = source_df.withColumn("y", -F.col("y"))
    is_may = F.month("month_id") == 5
    rebuild_months(restated_df, SPEC, table, [date(2019, 5, 20)])
    may_df = trend_features(restated_df, SPEC.but(num_month=5)).filter(is_may)
    assert_same_rows(table.read(), baseline_df.filter(~is_may).union(may_df))


def test_backfill_skips_empty_months_after_outlier_date(spark, frame, tmp_path):
    months = [date(1900, 1, 1), date(2019, 4, 1), date(2019, 5, 1)]
    table = StoredTable(spark, str(tmp_path), by_month("month_id"))
    backfilled_months = backfill(
        frame(SCHEMA, [(1, month, 5) for month in months]), SPEC, table
    )
    assert backfilled_months == [date(1900, 3, 1), *months[1:]]
    assert (table.partitions(), table.version) == (list(map(str, backfilled_months)), 2)


def test_daily_advance_requires_only_incremental_records(spark, frame, tmp_path):
    start = date(2019, 5, 3)
    spec = SPEC.but(mode="daily", num_month=1)
    next_day = start + timedelta(1)
    history_df = frame(
        SCHEMA, [(1, date(2019, 5, 1), 5), (None, date(2019, 5, 2), 7), (2, start, 1)]
    )
    batch_df = frame(SCHEMA, [(None, next_day, 2), (3, next_day, 4)])
    table = StoredTable(spark, str(tmp_path))
    advance.initialize(history_df, spec, table)

    with pytest.raises(ValueError, match="skip ahead"):
        advance.advance_one_day(batch_df, spec, table, next_day + timedelta(1))
    assert advance.advance_one_day(batch_df, spec, table, next_day)
    assert not advance.advance_one_day(batch_df, spec, table, next_day)
    last_seen = dict(table.read().select("key", "last_seen").collect())
    assert last_seen == {None: next_day, 2: start, 3: next_day}
    expected_df = trend_features(history_df.union(batch_df), spec)
    assert_same_rows(table.read().drop("last_seen", COUNTED_RECORDS), expected_df)


def test_late_upsert_refits_only_affected_entities_and_writes_only_changed_rows(
    spark, sample_dir, tmp_path, monkeypatch
):
    fit_inputs, fit_groups = [], repair.fit_groups
    monkeypatch.setattr(
        repair,
        "fit_groups",
        lambda df, *args, **kwargs: fit_inputs.append(df)
        or fit_groups(df, *args, **kwargs),
    )
    repaired_df = tables.feature_table_late_upsert(spark, sample_dir, str(tmp_path))
    revenue_df = read_table(spark, sample_dir, "revenue_monthly")
    late_keys_df = revenue_df.filter(F.col(LOAD_DATE) > date(2019, 6, 4)).select(
        *SUBSCRIBER
    )
    assert set(fit_inputs[1].select(*SUBSCRIBER).collect()) <= set(
        late_keys_df.collect()
    )

    table = StoredTable(spark, str(tmp_path))
    updated_count = repaired_df.filter(F.col("change_kind") == "updated").count()
    assert (
        updated_count > 0
        and table.read().count() == repaired_df.count() + updated_count
    )
    tables.feature_table_late_upsert(spark, sample_dir, str(tmp_path))
    assert (table.version, table.obsolete_folders()) == (2, [])


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (tables.feature_table_late_upsert, tables_sql.REPAIRED_TRENDS),
        (tables.lag_panel_refresh, tables_sql.REFRESHED_PANEL),
        (tables.trend_features_from_panel, tables_sql.FOUR_MONTH_WINDOW_TRENDS),
    ],
    ids=["repair", "panel", "fit from panels"],
)
def test_stored_table_stays_in_sync_with_source(
    spark, awkward_dir, tmp_path, job, statement
):
    landing = Inbox(tmp_path / "data", "revenue_monthly", awkward_dir)
    last_load_date = max(landing.source[LOAD_DATE].to_pylist())
    same_day_batch = make_billing_table(
        landing, (77, 5, last_load_date), (1, 4, last_load_date)
    )
    new_month_batch = make_billing_table(
        landing,
        (78, 6, last_load_date + timedelta(1)),
        (1, 6, last_load_date + timedelta(1)),
    )
    for batch in (landing.source, same_day_batch, new_month_batch):
        landing.deliver(batch)
        result_df = job(spark, landing.data_dir, str(tmp_path / "state"))
        assert_matches_sql(result_df, statement, landing.data_dir)


def test_panel_refresh_does_not_require_source_history(spark, awkward_dir, tmp_path):
    april_end = tables.APRIL_END
    load_cutoff = tables.APRIL_LOADS_THROUGH
    state_dir = f"{tmp_path}/state"
    revenue_df = read_table(spark, awkward_dir, "revenue_monthly")
    initial_df = tables.lag_panel_refresh(
        spark, awkward_dir, state_dir, april_end, load_cutoff
    )
    assert initial_df.select("month_id", "fresh_months").distinct().collect() == [
        (april_end, 0)
    ]

    incremental_df = revenue_df.filter(
        (F.col(LOAD_DATE) > load_cutoff) | (F.to_date("month_id") > april_end)
    )
    incremental_df.write.parquet(f"{tmp_path}/revenue_monthly.parquet")
    for _ in range(2):
        refreshed_df = tables.lag_panel_refresh(spark, str(tmp_path), state_dir)
        assert_matches_sql(refreshed_df, tables_sql.REFRESHED_PANEL, awkward_dir)
    assert StoredTable(spark, state_dir).version == 2
    with pytest.raises(ValueError, match="cannot go back"):
        tables.lag_panel_refresh(spark, awkward_dir, state_dir, april_end)


def test_month_rebuild_preserves_published_months_even_if_empty(
    spark, awkward_dir, tmp_path
):
    landing = Inbox(tmp_path / "data", "revenue_monthly", awkward_dir)
    oldest_row = {
        "crm_subscription_id": 1,
        "ddate": date(2018, 7, 2),
        "month_id": datetime(2018, 6, 1),
    }
    landing.deliver(pa.Table.from_pylist([oldest_row], landing.source.schema))
    landing.deliver(
        make_billing_table(landing, (5, 3, date(2019, 4, 2)), (6, 1, date(2019, 6, 9)))
    )

    history_df = tables.feature_table_month_rebuild(
        spark, landing.data_dir, f"{tmp_path}/state"
    )
    counts = history_df.groupBy(F.month("month_id"), "month_state").count().collect()
    assert sorted(counts) == [
        (3, "kept", 1),
        (4, "rebuilt", 2),
        (5, "added", 2),
        (12, "kept", 1),
    ]
    [obsolete_dir] = StoredTable(spark, f"{tmp_path}/state").obsolete_folders()
    assert obsolete_dir.endswith("2019-04-01")


def test_monthly_close_overwrites_only_target_month(spark, awkward_dir, tmp_path):
    for day in (date(2019, 4, 30), date(2019, 5, 10), date(2019, 5, 31)):
        tables.monthly_close_run(spark, awkward_dir, str(tmp_path), day)
    months_df = (
        StoredTable(spark, f"{tmp_path}/features").read().select("month_id").distinct()
    )
    assert sorted(months_df.collect()) == [(date(2019, 4, 30),), (date(2019, 5, 31),)]
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert (
        0 < quarantine_df.count() == quarantine_df.select("line_id").distinct().count()
    )
