"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.jobs import features_sql, streams, streams_sql
from slopewise.jobs.catalog import FOUR_WEEKS, SUBSCRIBER, USAGE_SCHEMA
from slopewise.jobs.panels import DATE_COLUMNS
from slopewise.maintenance.upserts import KeyedTable
from slopewise.sources.stored import StoredTable
from slopewise.sources.tables import stream_table
from slopewise.streaming.ledger import Ledger
from slopewise.streaming.runner import StreamRunner
from slopewise.streaming.trends import maintain_trends_as_of_last_activity
from tests.compare import assert_matches_sql
from tests.failures import stop_before_commit
from tests.inbox import Inbox

# Streaming job -> (source table, commits per micro-batch, SQL for the expected result).
STREAM_CASES = {
    streams.stream_daily_snapshot: ("charges", 2, streams_sql.DAILY_CHARGE_SNAPSHOT),
    streams.stream_service_velocity: ("charges", 4, streams_sql.SERVICE_GROUP_VELOCITY),
    streams.stream_trend_features: (
        "revenue_monthly",
        1,
        features_sql.NEWEST_MONTH_TRENDS,
    ),
    streams.stream_latest_usage_trend: (
        "usage_daily",
        1,
        streams_sql.LAST_ACTIVE_DAY_TRENDS,
    ),
    streams.stream_decline_alerts: (
        "usage_daily",
        2,
        streams_sql.WEEKLY_DECLINE_ALERTS,
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_stream_handles_late_and_duplicate_records_after_restart(
    spark, awkward_dir, tmp_path, job
):
    name, commits_per_batch, expected_sql = STREAM_CASES[job]
    landing = Inbox(tmp_path / "data", name, awkward_dir)
    state_dir = str(tmp_path / "state")
    sorted_rows = landing.source.sort_by(DATE_COLUMNS[name])
    num_rows = sorted_rows.num_rows
    on_time_rows = sorted_rows.take([i for i in range(num_rows) if i % 4])
    late_and_duplicates = sorted_rows.take(
        [i for i in range(num_rows) if i % 4 == 0 or i % 7 == 0]
    )

    landing.deliver(on_time_rows[: num_rows // 2])
    assert_matches_sql(
        job(spark, landing.data_dir, state_dir), expected_sql, landing.data_dir
    )
    landing.deliver(on_time_rows[num_rows // 2 :])
    with stop_before_commit(commits_per_batch):
        job(spark, landing.data_dir, state_dir)
    landing.deliver(late_and_duplicates)
    assert_matches_sql(
        job(spark, landing.data_dir, state_dir), expected_sql, landing.data_dir
    )


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_backlog_is_processed_in_bounded_micro_batches(
    spark, awkward_dir, tmp_path, job
):
    name, _, expected_sql = STREAM_CASES[job]
    landing = Inbox(tmp_path / "data", name, awkward_dir)
    for offset in range(3):
        landing.deliver(landing.source[offset::3])
    result = job(spark, landing.data_dir, str(tmp_path / "state"), files_per_batch=2)
    assert_matches_sql(result, expected_sql, landing.data_dir)
    assert len(list(tmp_path.glob("state/progress/*/commits/[0-9]*"))) == 2


@pytest.mark.parametrize(
    "job",
    [streams.stream_trend_features, streams.stream_latest_usage_trend],
    ids=lambda job: job.__name__,
)
def test_micro_batch_writes_one_row_per_affected_entity(
    spark, sample_dir, tmp_path, job
):
    name, _, expected_sql = STREAM_CASES[job]
    landing = Inbox(tmp_path / "data", name, sample_dir)
    table = StoredTable(spark, f"{tmp_path}/features")
    sorted_rows = landing.source.drop_null().sort_by(DATE_COLUMNS[name])
    landing.deliver(pa.concat_tables([sorted_rows[:-45], sorted_rows[-40:]]))
    num_entities = job(spark, landing.data_dir, str(tmp_path)).count()

    landing.deliver(late_rows := sorted_rows[-45:-40])
    assert_matches_sql(
        job(spark, landing.data_dir, str(tmp_path)), expected_sql, landing.data_dir
    )
    num_affected = late_rows.group_by(list(SUBSCRIBER)).aggregate([]).num_rows
    assert (table.read().count(), table.obsolete_folders()) == (
        num_entities + num_affected,
        [],
    )


@pytest.mark.parametrize("commit", [1, 2], ids=["before the sums", "before the ledger"])
def test_ledger_counts_events_exactly_once_after_commit_failure(
    spark, frame, tmp_path, commit
):
    ledger = Ledger(spark, f"{tmp_path}/ledger", "id", "day")
    sums = StoredTable(spark, f"{tmp_path}/sums")

    def merge_sums(new_events: DataFrame) -> DataFrame:
        return sums.with_stored_neighbours(new_events.select("y")).select(
            F.sum("y").alias("y")
        )

    def process_batch(*event_ids: int) -> None:
        events = [(i, date(2019, i, 1), 10**i) for i in event_ids]
        ledger.count_once(frame("id int, day date, y long", events), sums, merge_sums)

    process_batch(1, 2, 2)
    with stop_before_commit(commit):
        process_batch(2, 3)
    for event_ids in [(2, 3), (2, 3), (1, 3, 4)]:
        process_batch(*event_ids)
    assert sums.read().collect() == [(11110,)]


def test_inactivity_triggers_alert_and_late_record_retracts_it(
    spark, awkward_dir, tmp_path
):
    landing = Inbox(tmp_path / "data", "usage_daily", awkward_dir)
    sunday = date(2019, 5, 26)

    def ingest_and_get_alerts(*records: tuple[int, int, int]) -> list[tuple]:
        rows = [
            {"crm_subscription_id": key, "analytic_id": key, "ddate": sunday}
            | {"day_id": sunday - timedelta(days_before), "data_kb": data_kb}
            for key, days_before, data_kb in records
        ]
        landing.deliver(pa.Table.from_pylist(rows, landing.source.schema))
        alerts = streams.stream_decline_alerts(
            spark, landing.data_dir, str(tmp_path / "state")
        )
        return list(map(tuple, alerts.drop("register_date").collect()))

    assert ingest_and_get_alerts((1, 14, 100), (1, 7, 60), (2, 1, 5)) == []
    assert ingest_and_get_alerts((2, 0, 5)) == [(1, sunday, 100, 60, 0, -50.0)]
    assert ingest_and_get_alerts((1, 3, 51)) == []


def test_charges_past_lateness_threshold_are_quarantined_once(
    spark, awkward_dir, tmp_path
):
    landing = Inbox(tmp_path / "data", "charges", awkward_dir)
    for _ in range(2):
        landing.deliver(landing.source)
        streams.stream_service_velocity(spark, landing.data_dir, str(tmp_path))
    late_sql = "SELECT DISTINCT * FROM charges WHERE received_at > charged_at + INTERVAL 72 HOUR"
    assert_matches_sql(
        StoredTable(spark, f"{tmp_path}/late_charges").read(), late_sql, awkward_dir
    )


def test_running_stream_ingests_new_files(spark, awkward_dir, tmp_path):
    landing = Inbox(tmp_path / "data", "usage_daily", awkward_dir)
    landing.deliver(landing.source[:100])
    usage = stream_table(
        spark, landing.data_dir, "usage_daily", USAGE_SCHEMA, files_per_batch=1
    )
    table = StoredTable(spark, f"{tmp_path}/features")
    runner = StreamRunner(f"{tmp_path}/progress", interval="100 milliseconds")
    query = maintain_trends_as_of_last_activity(
        usage, FOUR_WEEKS, KeyedTable(table, SUBSCRIBER), runner
    )
    try:
        query.processAllAvailable()
        landing.deliver(landing.source[100:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.version == 2


def test_stream_rejects_non_idempotent_sum_aggregate(spark, awkward_dir, tmp_path):
    usage = stream_table(
        spark, awkward_dir, "usage_daily", USAGE_SCHEMA, files_per_batch=1
    )
    table = KeyedTable(StoredTable(spark, str(tmp_path)), SUBSCRIBER)
    runner = StreamRunner(str(tmp_path))
    with pytest.raises(ValueError, match="repeated records"):
        maintain_trends_as_of_last_activity(
            usage, FOUR_WEEKS.but(aggregate="sum"), table, runner
        )
