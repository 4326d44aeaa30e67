"""Test models against brute-force reference results or held-out data."""

from datetime import date
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from slopewise import TrendSpec
from slopewise.jobs import models, models_sql, quality_sql
from slopewise.jobs.catalog import DATA_REVENUE, FOUR_MONTHS, SUBSCRIBER
from slopewise.models import churn
from slopewise.models.churn import ChurnModel, score_churn, train_churn_model
from slopewise.models.clusters import cluster_shapes
from slopewise.models.forecaster import train_and_forecast
from slopewise.models.labels import CHURNED, STAYED, count_labels, with_labels
from slopewise.models.selection import select_features
from slopewise.sources.stored import StoredTable
from slopewise.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.explain import get_plan_operators, get_query_plan

SMALL_DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


@pytest.mark.parametrize("tables_in", SMALL_DATA_DIR_FIXTURES)
def test_robust_velocity_minimizes_absolute_error(spark, request, tables_in):
    data_dir = request.getfixturevalue(tables_in)
    rows = run_sql(models_sql.YEAR_OF_DATA_REVENUE, data_dir).to_pylist()
    series = {
        tuple(row[key] for key in SUBSCRIBER): np.array(row["oldest_first"])
        for row in rows
    }
    fits = models.robust_velocity(spark, data_dir).collect()
    x = np.arange(1, 13)

    assert len(fits) == len(series)
    for fit in fits:
        y = series[fit[:2]]
        # Some optimal least-absolute-deviations line always passes through two of the points.
        slopes = ((i, (y[j] - y[i]) / (j - i)) for i, j in combinations(range(12), 2))
        min_error = min(
            np.abs(y - y[i] - slope * (x - x[i])).sum() for i, slope in slopes
        )
        fit_error = np.abs(y - fit.robust_m * x - fit.robust_b).sum()
        assert (fit.abs_error, fit_error) == pytest.approx(
            (min_error, min_error), abs=1e-6
        )
        assert fit.velo_m == pytest.approx(np.polyfit(x, y, 1)[0], abs=1e-6)


@pytest.mark.parametrize("tables_in", ["awkward_dir", "empty_dir"])
def test_trend_clusters_have_expected_shapes_and_valid_ids(spark, request, tables_in):
    data_dir = request.getfixturevalue(tables_in)
    clusters = models.trend_clusters(spark, data_dir)
    assert_matches_sql(clusters.drop("cluster_id"), models_sql.TREND_SHAPES, data_dir)
    assert clusters.where(~F.col("cluster_id").between(0, 5)).isEmpty()


def test_one_cluster_per_shape_when_fewer_shapes_than_clusters(frame):
    rows = [
        (key, date(2019, 5, 1), y) for key, y in enumerate([0, 0, 0, 0, 0, 7, 70, -7])
    ]
    spec = TrendSpec(keys=["key"], date_column="day", measures=["y"])
    clusters = (
        cluster_shapes(frame("key int, day date, y int", rows), spec)
        .sort("key")
        .collect()
    )
    assert [row.cluster_id for row in clusters] == [1, 1, 1, 1, 1, 2, 2, 0]


def test_clusters_are_compact_and_converged(spark, large_dir):
    clusters = models.trend_clusters(spark, large_dir).toPandas()
    points = clusters.filter(like="shape_")
    centroids = points.groupby(clusters.cluster_id).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)

    assert (
        list(centroids.index) == list(range(6))
        and centroids.shape_wm0.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == clusters.cluster_id).mean() >= 0.98
    inertia = distances[np.arange(len(points)), clusters.cluster_id].sum()
    assert inertia <= 0.35 * ((points - points.mean()) ** 2).values.sum()


@pytest.mark.parametrize("tables_in", ["sample_dir", "awkward_dir"])
def test_trend_components_match_correlation_matrix_pca(spark, request, tables_in):
    data_dir = request.getfixturevalue(tables_in)
    keys = list(SUBSCRIBER)
    long_df = run_sql(quality_sql.INDICATOR_VELOCITIES, data_dir).to_pandas()
    velocities = long_df.astype(dict.fromkeys(keys, str)).pivot(
        index=keys, columns="measure"
    )
    non_constant = velocities.loc[:, velocities.nunique() > 1]
    standardized = (
        (non_constant - non_constant.mean()) / non_constant.std(ddof=0)
    ).values
    left_vectors, singular_values, _ = np.linalg.svd(standardized, full_matrices=False)
    expected = np.pad(left_vectors * singular_values, [(0, 0), (0, 5)])[:, :5]

    actual = models.trend_components(spark, data_dir).toArrow().to_pandas()
    actual = (
        actual.astype(dict.fromkeys(keys, str))
        .set_index(keys)
        .loc[velocities.index]
        .values
    )
    signs = np.where((actual * expected).sum(axis=0) < 0, -1, 1)
    np.testing.assert_allclose(actual * signs, expected, atol=1e-6)


@pytest.mark.parametrize("tables_in", SMALL_DATA_DIR_FIXTURES)
def test_forecasts_cover_all_subscribers_with_history(spark, request, tables_in):
    data_dir = request.getfixturevalue(tables_in)
    forecasts = models.revenue_forecast_model(spark, data_dir)
    assert_matches_sql(
        forecasts.drop("model_forecast"), models_sql.LINE_FORECASTS, data_dir
    )
    assert np.isfinite(forecasts.toArrow()["model_forecast"]).all()


def test_forecast_model_outperforms_linear_and_constant_baselines(spark, large_dir):
    forecasts = models.revenue_forecast_model(spark, large_dir).toPandas()
    actual = forecasts.actual_rev.astype(float)
    model_error = forecasts.model_forecast - actual
    linear_error = forecasts.line_forecast - actual
    assert (model_error**2).mean() < (linear_error**2).mean()
    assert model_error.abs().mean() <= 0.7 * (actual - actual.median()).abs().mean()


def test_target_month_does_not_leak_into_forecast(spark, awkward_dir):
    revenue = read_table(spark, awkward_dir, "revenue_monthly")
    is_target_month = F.col("month_id").cast("date") >= date(2019, 5, 1)
    masked = revenue.withColumn("data_rev", F.when(~is_target_month, F.col("data_rev")))
    before, after = (
        train_and_forecast(r, DATA_REVENUE).drop("actual") for r in (revenue, masked)
    )
    assert_same_rows(before, after)


def test_churn_scores_meet_out_of_time_auc_and_calibration_thresholds(
    spark, large_dir, tmp_path
):
    scores = models.churn_scores(spark, large_dir, str(tmp_path)).toPandas()
    labels = pd.read_parquet(f"{large_dir}/churn_labels.parquet")
    holdout = labels.merge(
        scores.dropna(subset="analytic_id").astype({"analytic_id": int})
    )

    assert scores.churn_score.between(0, 1).all()
    assert compute_auc(holdout.churn_score, holdout.churned) >= 0.72
    assert holdout.churn_score.mean() == pytest.approx(holdout.churned.mean(), abs=0.02)
    assert len(ChurnModel.load(spark, str(tmp_path)).weights) == 32


def test_scoring_month_labels_do_not_leak_into_churn_model(spark, awkward_dir):
    revenue = read_table(spark, awkward_dir, "revenue_monthly")
    labels = read_table(spark, awkward_dir, "churn_labels")
    is_scoring_month = F.col("month_id") >= date(2019, 2, 1)
    flipped = labels.withColumn("churned", F.col("churned") != is_scoring_month)
    counts = (
        count_labels(df, FOUR_MONTHS, "month_id", "churned") for df in (labels, flipped)
    )
    before, after = (train_churn_model(revenue, FOUR_MONTHS, df) for df in counts)
    assert any(before.weights.values()) and after.weights == pytest.approx(
        before.weights, abs=1e-6
    )


def test_churn_score_is_constant_for_single_class_labels(spark, awkward_dir):
    revenue = read_table(spark, awkward_dir, "revenue_monthly")
    negative_labels = read_table(spark, awkward_dir, "churn_labels").where(
        ~F.col("churned")
    )
    counts = count_labels(negative_labels, FOUR_MONTHS, "month_id", "churned")
    scores = score_churn(
        revenue, FOUR_MONTHS, train_churn_model(revenue, FOUR_MONTHS, counts)
    )
    [(score,)] = scores.select("churn_score").distinct().collect()
    assert 0 < score < 0.05


def test_label_join_avoids_broadcast_and_feature_shuffle(frame, monkeypatch):
    months = [date(2019, month, 1) for month in range(1, 4)]
    entities = [(0, 0), (0, None), (None, 0), (None, None)]
    measures = ", ".join(f"y{i} double" for i in range(10))
    rows = [
        (*entity, month, *[1.0] * 10)
        for entity in [*entities, (1, 1)]
        for month in months
    ]
    labels = [
        (*entity, m, i, m.month)
        for i, entity in enumerate(entities)
        for m in months[1:]
    ]
    unmatched = [
        (0, 0, None, 1, 1),
        *((key, key, months[1], 1, 1) for key in range(2, 200)),
    ]
    spec = TrendSpec(keys=["a", "b"], date_column="day")
    schema = f"a int, b int, {spec.labels[-1]} date, {CHURNED} long, {STAYED} long"
    joins = []

    def with_labels_spy(*args):
        joins.append(with_labels(*args))
        return joins[-1]

    monkeypatch.setattr(churn, "with_labels", with_labels_spy)
    df = frame(f"a int, b int, day date, {measures}", rows)
    examples = churn.build_labelled_examples(
        df, spec, frame(schema, labels + unmatched)
    )

    assert_same_rows(examples.drop(churn.INPUTS), frame(schema, labels))
    assert "BroadcastExchange" not in get_plan_operators(joins[0])
    shuffles = [
        node
        for node in get_query_plan(joins[0]).split("\n\n")
        if ") Exchange\n" in node
    ]
    assert shuffles and not any(churn.INPUTS in node for node in shuffles)


def test_churn_fit_matches_ridge_logistic_regression(frame):
    rng, rows = Random(0), []
    for _ in range(300):
        x, noise = rng.gauss(3, 2), rng.gauss(0, 1)
        rows.append(
            ([x, 2 * x, noise, 0.7], int(x + rng.gauss(0, 2) > 5), rng.randrange(3))
        )
    examples = frame(
        f"{churn.INPUTS} array<double>, {CHURNED} long, {STAYED} long", rows
    )
    model = churn.fit_model(examples, ["signal", "signal_twice", "noise", "flat"])

    label_count = F.col(CHURNED) + F.col(STAYED)
    training_df = examples.where(label_count > 0).select(
        array_to_vector(F.slice(churn.INPUTS, 1, 3)).alias("features"),
        (F.col(CHURNED) / label_count).alias("label"),
        label_count.alias("weight"),
    )
    expected = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=churn.RIDGE_PENALTY, tol=1e-3
    ).fit(training_df)
    assert list(model.weights.values()) == pytest.approx(
        [*expected.coefficients, 0], abs=1e-9
    )
    assert model.intercept == pytest.approx(expected.intercept, abs=1e-9)
    assert model.weights["flat"] == 0


def test_feature_selection_keeps_signal_and_drops_collinear_copy(frame):
    rng = Random(0)
    months = [date(2019, month, 1) for month in range(1, 9)]
    rows, labels = [], []
    for key in range(400):
        values = [rng.gauss(0, 9) for _ in months]
        rows += [
            (key, m, y, 2 * y, rng.gauss(0, 9), 0.0) for m, y in zip(months, values)
        ]
        drops = (previous - current for previous, current in zip(values, values[1:]))
        labels += [
            (key, m, drop + rng.gauss(0, 4) > 12) for m, drop in zip(months[1:], drops)
        ]
    spec = TrendSpec(keys=["key"], date_column="day", feature_range=2, window_size=2)
    counts = count_labels(
        frame("key int, day date, left boolean", labels), spec, "day", "left"
    )
    schema = "key int, day date, signal double, signal_twice double, noise double, flat double"

    [selected] = select_features(frame(schema, rows), spec, counts).collect()
    assert selected.feature.startswith("velo_m_window_signal") and selected.weight < 0
    assert selected.holdout_auc > max(0.9, selected.all_features_auc - 0.01)


@pytest.mark.parametrize(("label_months", "held_out"), [(1, 20), (3, 20), (1, 100)])
def test_feature_selection_ranks_features_with_short_label_history(
    frame, label_months, held_out
):
    rng = Random(0)
    months = [date(2019, month, 1) for month in range(1, 5)]
    churned = {key: key % 2 == 0 for key in range(300)}
    rows = [
        (key, month, rng.gauss(-9.0 * month.month * has_churned, 1), rng.gauss(0, 1))
        for key, has_churned in churned.items()
        for month in months
    ]
    labels = [
        (key, month, churned[key])
        for key in churned
        for month in months[-label_months:]
    ]
    spec = TrendSpec(keys=["key"], date_column="day", feature_range=2, window_size=2)
    counts = count_labels(
        frame("key int, day date, left boolean", labels), spec, "day", "left"
    )
    df = frame("key int, day date, signal double, noise double", rows)

    report = select_features(df, spec, counts, holdout_percent=held_out).collect()
    assert [row.importance_rank for row in report] == list(range(1, len(report) + 1))
    assert report[-1].explained_share >= 0.9 and report[0].weight != 0


def test_scaling_parameters_are_persisted_and_exclude_latest_month(
    spark, sample_dir, tmp_path
):
    indicators = read_table(spark, sample_dir, "kpi_monthly")
    inflated = F.when(F.col("month_id") == "2019-05-31", 1e9).otherwise(
        F.col("topup_amt")
    )
    indicators.withColumn("topup_amt", inflated).write.parquet(
        f"{tmp_path}/kpi_monthly.parquet"
    )
    for name, data_dir in (("plain", sample_dir), ("inflated", str(tmp_path))):
        models.feature_scaling(spark, data_dir, f"{tmp_path}/{name}")
    before, after = (
        StoredTable(spark, f"{tmp_path}/{n}").read() for n in ("plain", "inflated")
    )
    assert before.count() == 320
    assert_same_rows(before, after)


def test_selected_features_achieve_auc_comparable_to_all_features(spark, large_dir):
    report = models.churn_feature_selection(spark, large_dir).toPandas()
    assert list(report.importance_rank) == list(range(1, len(report) + 1))
    assert report.explained_share.iloc[-2] < 0.9 <= report.explained_share.iloc[-1]
    assert report.holdout_auc.iloc[-1] >= max(
        0.65, report.all_features_auc.iloc[0] - 0.02
    )


@pytest.mark.parametrize(
    "job",
    [models.trend_components, models.churn_scores, models.churn_feature_selection],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
