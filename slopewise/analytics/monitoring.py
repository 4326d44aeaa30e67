"""Monitor feature distributions and their drift across scoring months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.functions.columns import sum_columns, lookup, alias_columns, stack_rows
from slopewise.operators.ranking import with_weight_below
from slopewise.operators.resolve import resolve_spec
from slopewise.operators.series import truncate_scoring_date_to_month
from slopewise.operators.trend import compute_latest_velocity, trend_features
from slopewise.plans.names import MEASURE, SCORING_DATE, Layout, feature_names
from slopewise.plans.spec import TrendSpec
from slopewise.sources.workspace import materialize

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

STATISTICS = {
    "mean_value": F.avg,
    "stddev_value": F.stddev_pop,
    "min_value": F.min,
    "max_value": F.max,
}


def profile_features(records: DataFrame, spec: TrendSpec) -> DataFrame:
    """Compute the count, mean, stddev, min and max of each feature at the latest scoring date."""
    profiles = [
        F.struct(
            *alias_columns(
                {"feature": name}
                | {stat: agg_func(name) for stat, agg_func in STATISTICS.items()}
            )
        )
        for name in feature_names([None], spec.window_nos)
    ]
    return (
        trend_features(records, spec.but(num_month=1), Layout.BY_MEASURE)
        .groupBy(MEASURE)
        .agg(F.count("*").alias("entity_count"), F.array(*profiles).alias("_profiles"))
        .select(MEASURE, "entity_count", F.inline("_profiles"))
        .select(MEASURE, "feature", "entity_count", *STATISTICS)
    )


def velocity_drift(
    records: DataFrame, spec: TrendSpec, num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of each later scoring month against the oldest.

    Bins are exact quantiles of the oldest month's velocities. Each velocity is binned by the number
    of baseline velocities below it, so no bin edges need to be looked up. A pseudocount of 0.5 is
    added to every bin to keep the logarithm finite for empty bins.
    """
    spec = resolve_spec(records, spec)
    if spec.num_month < 2:
        raise ValueError("drift needs at least two scoring months")
    *later_dates, baseline_date = map(dates.literal, spec.scoring_dates)
    months = {"_baseline": baseline_date} | {
        f"_later{i}": day for i, day in enumerate(later_dates)
    }
    counts = {
        name: F.count_if(F.col(SCORING_DATE) == day) for name, day in months.items()
    }
    distribution = (
        _velocities(records, spec)
        .groupBy(MEASURE, "velo_m")
        .agg(*alias_columns(counts))
    )

    bin_position = F.try_divide(num_bins * F.col("weight_below"), "group_weight")
    monthly_counts = stack_rows(
        {SCORING_DATE: day, "_count": F.col(f"_later{i}")}
        for i, day in enumerate(later_dates)
    )
    histogram_window = Window.partitionBy(MEASURE, SCORING_DATE)
    histograms = (
        with_weight_below(distribution, [MEASURE], "velo_m", "_baseline")
        .groupBy(MEASURE, F.least(F.floor(bin_position), F.lit(num_bins - 1)))
        .agg(*alias_columns({name: F.sum(name) for name in months}))
        .select(MEASURE, "_baseline", monthly_counts)
        .withColumn("entity_count", F.sum("_count").over(histogram_window))
        .withColumn("_baseline_count", F.sum("_baseline").over(histogram_window))
        .filter(F.least("entity_count", "_baseline_count") > 0)
    )

    def psi_term(count: Column, baseline: Column) -> Column:
        actual = (count + 0.5) / (F.col("entity_count") + num_bins / 2)
        expected = (baseline + 0.5) / (F.col("_baseline_count") + num_bins / 2)
        return (actual - expected) * F.ln(actual / expected)

    populated_bins_psi = F.sum(psi_term(F.col("_count"), F.col("_baseline")))
    empty_bins_psi = (num_bins - F.count("*")) * psi_term(F.lit(0), F.lit(0))
    return truncate_scoring_date_to_month(
        histograms.groupBy(MEASURE, SCORING_DATE, "entity_count", "_baseline_count")
        .agg((populated_bins_psi + empty_bins_psi).alias("psi"))
        .drop("_baseline_count")
    )


def velocity_percentiles(
    records: DataFrame, spec: TrendSpec, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of each measure's latest velocity per scoring month."""
    percentiles = _percentiles([percent / 100 for percent in percents])
    return truncate_scoring_date_to_month(
        _velocities(records, resolve_spec(records, spec))
        .groupBy(SCORING_DATE, MEASURE)
        .agg(F.count("*").alias("entity_count"), percentiles.alias("_cuts"))
        .select("*", F.posexplode("_cuts").alias("_cut_no", "velo_m"))
        .withColumn("pct", lookup(percents, "_cut_no"))
        .select(SCORING_DATE, MEASURE, "pct", "entity_count", "velo_m")
    )


def velocity_bands(
    records: DataFrame, spec: TrendSpec, num_bands: int = 10
) -> DataFrame:
    """Assign each entity's latest velocity to a quantile `band`, numbered from 1 (lowest).

    Bands use approximate quantile boundaries instead of a global sort, so they are roughly equal
    in size and tied velocities always share a band.
    """
    latest_velocities = compute_latest_velocity(records, spec.but(num_month=1))
    velocities = materialize(
        latest_velocities.select(*spec.keys, F.col(spec.measure).alias("velo_m"))
    )
    boundaries = velocities.select(
        _percentiles([k / num_bands for k in range(1, num_bands)])
    ).first()[0]
    exceeds_boundary = [
        (F.col("velo_m") > boundary).cast("int") for boundary in boundaries or ()
    ]
    return velocities.withColumn("band", sum_columns([F.lit(1), *exceeds_boundary]))


def _velocities(records: DataFrame, spec: TrendSpec) -> DataFrame:
    latest_velocities = compute_latest_velocity(records, spec)
    return latest_velocities.unpivot(
        SCORING_DATE, list(spec.measures), MEASURE, "velo_m"
    )


def _percentiles(probabilities: list[float]) -> Column:
    return F.approx_percentile("velo_m", probabilities, PERCENTILE_ACCURACY)
