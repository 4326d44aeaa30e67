"""Test that query plans scale to large tables by limiting scans, shuffles and data skew."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from slopewise import TrendSpec, trend_features
from slopewise.jobs import features, panels, quality, reports, tables
from slopewise.jobs.catalog import DATA_REVENUE, FOUR_MONTHS, SUBSCRIBER
from slopewise.operators.joins import SALT, salted_join, with_salt
from slopewise.operators.series import build_lag_series
from slopewise.sources.tables import read_table
from tests.explain import get_plan_operators, get_query_plan

EXPECTED_SHUFFLE_COUNTS = {
    features.trend_features_multi_anchor: 1,
    features.trend_features_year_over_year: 1,
    features.trend_features_as_known: 1,
    features.trend_features_stride1: 1,
    features.trend_features_long: 1,
    features.trend_features_wide_source_wide: 1,
    features.trend_runs_from_config: 1,
    features.velocity_moments: 1,
    features.trend_features_daily: 2,
    features.trend_features_daily_multi_anchor: 2,
    features.trend_features_billing_month: 2,
    features.trend_features_by_service: 2,
    features.trend_features_other_source: 2,
    panels.trailing_range_daily: 0,
    panels.lag_panel_multi_anchor: 1,
    panels.lag_panel_daily_multi_anchor: 2,
    quality.period_coverage_audit: 3,
    quality.trend_backtest: 3,
    reports.trend_state_transitions: 2,
    reports.decline_streaks: 2,
    reports.rolling_daily_velocity: 2,
    reports.usage_trend_breaks: 2,
}


@pytest.mark.parametrize("job", EXPECTED_SHUFFLE_COUNTS, ids=lambda job: job.__name__)
def test_plan_has_one_scan_expected_shuffles_and_no_joins_or_python_udfs(
    spark, sample_dir, job
):
    nodes = get_plan_operators(job(spark, sample_dir))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (
        1,
        EXPECTED_SHUFFLE_COUNTS[job],
    )
    assert not [
        name for name in nodes if re.search("Join|Cartesian|Python|Pandas", name)
    ]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (features.trend_features_multi_anchor, "month_id"),
        (features.trend_features_daily, "day_id"),
        (features.trend_features_wide_source, "month_id"),
        (features.trend_features_billing_month, "day_id"),
        (features.trend_features_by_service, "charged_at"),
    ],
    ids=["timestamp", "date", "text", "through a pick", "through distinct"],
)
def test_date_range_filter_is_pushed_down(spark, sample_dir, job, column):
    [pushed_filters] = re.findall(
        r"PushedFilters: .*", get_query_plan(job(spark, sample_dir))
    )
    assert re.search(rf"GreaterThan\w*\({column},", pushed_filters)
    assert re.search(rf"LessThan\w*\({column},", pushed_filters)


def test_unused_columns_are_pruned(spark, sample_dir):
    projection = reports.trend_projection(spark, sample_dir)
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(projection))
    assert set(re.findall(r"(\w+):", read_schema)) == set(DATA_REVENUE.columns)


def test_date_partitions_are_pruned(spark, frame, tmp_path):
    rows = [(1, date(2019, month, 1), 1.0) for month in range(1, 13)]
    frame("key int, day date, y double", rows).write.partitionBy("day").parquet(
        f"{tmp_path}/t"
    )
    spec = TrendSpec(
        keys=["key"], date_column="day", scoring_day="2019-11-30", num_month=1
    )
    series = build_lag_series(spark.read.parquet(f"{tmp_path}/t"), spec)
    [partition_filters] = re.findall(r"PartitionFilters: .*", get_query_plan(series))
    assert "2019-05-01" in partition_filters and "2019-11-30" in partition_filters


def test_table_bucketed_by_entity_avoids_shuffle(spark, sample_dir):
    revenue = read_table(spark, sample_dir, "revenue_monthly")
    revenue.write.bucketBy(2, *SUBSCRIBER).saveAsTable("bucketed_revenue")
    assert "Exchange" not in get_plan_operators(
        trend_features(spark.table("bucketed_revenue"), FOUR_MONTHS)
    )


def test_fitting_stored_panel_avoids_shuffle(spark, awkward_dir):
    assert "Exchange" not in get_plan_operators(
        tables.trend_features_from_panel(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        features.trend_features_multi_anchor,
        features.trend_features_stride1,
        features.trend_features_daily,
        features.trend_features_daily_multi_anchor,
        features.trend_features_wide_source,
        features.velocity_moments,
    ],
    ids=lambda job: job.__name__,
)
def test_codegen_methods_stay_within_jit_size_limit(spark, sample_dir, settings, job):
    settings({"spark.sql.adaptive.enabled": "false"})
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(job(spark, sample_dir), "codegen")
    )
    assert max(map(int, sizes)) <= 8000


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 100, Partial" in get_query_plan(
        reports.top_decliners(spark, sample_dir)
    )


@pytest.mark.parametrize("feature_range", [7, 90], ids=["pivoted", "grouped"])
def test_skewed_key_is_partially_aggregated_before_shuffle(spark, feature_range):
    end_date = date(2019, 5, 31)
    skewed_df = spark.range(0, 30_000, numPartitions=4).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"),
        F.date_sub(F.lit(end_date - timedelta(1)), (F.col("id") % 5).cast("int")).alias(
            "day"
        ),
        F.col("id").alias("y"),
    )
    spec = TrendSpec(
        keys=["key"],
        date_column="day",
        mode="daily",
        feature_range=feature_range,
        num_month=1,
    )
    series = build_lag_series(skewed_df, spec)
    pre_shuffle_nodes = get_plan_operators(series)[
        : get_plan_operators(series).index("Exchange")
    ]
    assert pre_shuffle_nodes[-1] == "SortAggregate"
    assert series.where(F.col("key") == -1).count() == 5


def test_salting_distributes_skewed_key_evenly(spark):
    salted_df = with_salt(spark.range(8_000).withColumn("key", F.lit(1)), ["id"])
    sizes = [row["count"] for row in salted_df.groupBy("key", SALT).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1_200


def test_salted_join_distributes_skewed_key_across_partitions(spark, frame, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(8_000).withColumn("key", F.lit(None).cast("int"))
    joined = salted_join(
        skewed_df, frame("key int", [(None,), (2,)]), ["key"], ["id"], "left_semi"
    )
    sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 8_000 and max(sizes) < 4_000
