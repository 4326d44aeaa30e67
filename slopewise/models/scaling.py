"""Clip (winsorize) features to fitted percentiles and standardize them.

Both steps expect features in long format, with measures as rows. The scaling parameters have one
row per measure and feature. That size is bounded by the source schema, so they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.columns import alias_columns, stack_rows
from slopewise.operators.ranking import with_weight_below
from slopewise.plans.names import MEASURE
from slopewise.sources.workspace import stage_to_parquet

FEATURE = "feature"

# A feature whose bounds are closer than this carries no signal, and is scaled to 0.
MIN_WIDTH = 0.001

# Gives the percentile sketch a rank error of 0.1%, a tenth of the margin allowed for it.
SKETCH_ACCURACY = 1_000


def fit_scaling_params(
    train_df: DataFrame, features: Sequence[str], tail_percent: int = 1
) -> DataFrame:
    """Compute each feature's exact `lower` and `upper` bounds and clipped `mean` and `deviation`.

    For n values, the bounds are at rank ceil(n * p / 100), with p = `tail_percent` and
    p = 100 - `tail_percent`. `train_df` is scanned three times.
    """
    if not 0 < tail_percent < 49:
        raise ValueError(f"tail_percent must lie between 1 and 48, not {tail_percent}")

    def build_param_aggs(name: str) -> dict[str, Column | str]:
        return {
            FEATURE: name,
            "lower": F.min(_scaling_params_column(name).lower),
            "upper": F.min(_scaling_params_column(name).upper),
            "mean": F.avg(_clip_feature(name)),
            "deviation": F.stddev_pop(_clip_feature(name)),
        }

    params = F.array(
        *(F.struct(*alias_columns(build_param_aggs(name))) for name in features)
    )
    joined_df = _join_scaling_params(
        train_df, _compute_clip_bounds(train_df, features, tail_percent), features
    )
    return (
        joined_df.groupBy(MEASURE)
        .agg(params.alias("_all"))
        .select(MEASURE, F.inline("_all"))
    )


def scale_features(
    df: DataFrame, params_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Clip and standardize each feature. Features without scaling parameters become null."""

    def scale_feature(name: str) -> Column:
        params = _scaling_params_column(name)
        standardized = F.try_divide(_clip_feature(name) - params.mean, params.deviation)
        return F.when(params.upper - params.lower < MIN_WIDTH, 0.0).otherwise(
            standardized
        )

    joined_df = _join_scaling_params(df, params_df, features)
    return joined_df.withColumns(
        {name: scale_feature(name) for name in features}
    ).select(df.columns)


def _compute_clip_bounds(
    train_df: DataFrame, features: Sequence[str], tail_percent: int
) -> DataFrame:
    """Compute exact percentile bounds by ranking only the tails.

    Approximate percentiles locate the tails, and all values between them collapse into one bucket.
    """
    tail_quantiles = [(tail_percent + 1) / 100, (99 - tail_percent) / 100]
    sketches = {
        f"_{name}": F.approx_percentile(name, tail_quantiles, SKETCH_ACCURACY)
        for name in features
    }

    def collapse_non_tail_values(name: str) -> dict[str, Column | str]:
        value = F.col(name)
        low = F.col(f"_{name}")[0]
        high = F.col(f"_{name}")[1]
        is_between = (low < value) & (value < high)
        return {FEATURE: name, "value": F.when(is_between, low).otherwise(value)}

    distribution = (
        train_df.join(
            F.broadcast(train_df.groupBy(MEASURE).agg(*alias_columns(sketches))),
            MEASURE,
        )
        .select(MEASURE, stack_rows(map(collapse_non_tail_values, features)))
        .dropna()
        .groupBy(MEASURE, FEATURE, "value")
        .count()
    )

    def percentile(percent: int) -> Column:
        is_within_percentile = 100 * F.col("weight_below") < percent * F.col(
            "group_weight"
        )
        return F.max(F.when(is_within_percentile, F.col("value")))

    return (
        with_weight_below(
            stage_to_parquet(distribution, "tails"),
            [MEASURE, FEATURE],
            "value",
            "count",
        )
        .groupBy(MEASURE, FEATURE)
        .agg(
            percentile(tail_percent).alias("lower"),
            percentile(100 - tail_percent).alias("upper"),
        )
    )


def _join_scaling_params(
    df: DataFrame, params_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    params_by_measure = params_df.groupBy(MEASURE).pivot(FEATURE, list(features))
    params_by_measure = params_by_measure.agg(F.first(F.struct(*params_df.columns[2:])))
    return df.join(
        F.broadcast(
            params_by_measure.toDF(MEASURE, *(f"_{name}" for name in features))
        ),
        MEASURE,
        "left",
    )


def _scaling_params_column(name: str) -> Column:
    return F.col(f"_{name}")


def _clip_feature(name: str) -> Column:
    value = F.col(name)
    params = _scaling_params_column(name)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, params.lower), params.upper)
    )
