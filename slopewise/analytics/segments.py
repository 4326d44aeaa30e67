"""Segment-level trends and entity rankings within segments.

Features are linear in the series, so the features of a group's summed series equal the sums of its
members' features. Groups use partial aggregation, so they can be of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.functions.columns import sum_columns
from slopewise.operators.chains import label_connected_components
from slopewise.operators.joins import SALT, null_safe_join, with_salt
from slopewise.operators.ranking import with_weight_below
from slopewise.operators.resolve import resolve_spec, resolve_history
from slopewise.operators.series import AGE, reduce_by_age, with_age
from slopewise.operators.trend import (
    fit_groups,
    compute_latest_velocity,
    trend_features,
)
from slopewise.plans.names import SCORING_DATE
from slopewise.plans.spec import TrendSpec
from slopewise.sources.workspace import materialize


def rollup_trends(
    records: DataFrame, spec: TrendSpec, groups: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Roll up the latest features to every level of a segment hierarchy, including the grand total.

    `groups` has one row per entity with the `levels` columns, coarsest first. `depth` is the
    number of levels a row is grouped by, which distinguishes a null group from a subtotal.
    """
    spec = resolve_spec(records, spec.but(num_month=1))
    depth = len(levels) - sum_columns([F.grouping(level) for level in levels])
    return (
        trend_features(records, spec)
        .join(groups.select(*spec.keys, *levels), list(spec.keys), "left")
        .rollup(*levels)
        .agg(depth.alias("depth"), *_group_aggregations(spec, F.sum))
    )


def chain_trends(
    records: DataFrame, spec: TrendSpec, links: DataFrame, predecessor_column: str
) -> DataFrame:
    """Sum the latest features over each chain of predecessor and successor entities.

    The spec must have a single key that is unique in `links`. `chain_id` is the chain's minimum
    key, and `entity_count` includes members with no records in range.
    """
    spec = resolve_spec(records, spec.but(num_month=1))
    [key] = spec.keys
    return (
        trend_features(records, spec)
        .join(label_connected_components(links, key, predecessor_column), key, "full")
        .groupBy(F.coalesce("chain", key).alias("_chain"))
        .agg(
            F.bool_or(F.isnotnull(SCORING_DATE)).alias("_in_range"),
            F.min(key).alias("chain_id"),
            *_group_aggregations(spec, F.sum),
        )
        .filter(F.col("_in_range"))
        .drop("_chain", "_in_range")
    )


def cohort_trends(records: DataFrame, spec: TrendSpec, start_column: str) -> DataFrame:
    """Average features by cohort, using each entity's first full range after its start date.

    `start_column` is a key column containing the start date; `cohort` is that date's period.
    Entities are included only if their range lies within the table's history.
    """
    spec, recorded_periods = resolve_history(records, spec)
    size = spec.feature_range
    start_date = dates.calendar_date(records, start_column)
    tenure = dates.age(start_date, dates.literal(spec.scoring_day), spec.mode)
    initial_records = (
        with_age(records, spec)
        .filter(tenure.between(size, recorded_periods))
        .withColumn(AGE, F.col(AGE) - (tenure - size))
        .filter(F.col(AGE).between(0, size - 1))
    )
    return (
        fit_groups(reduce_by_age(initial_records, spec, size), spec, spec.keys)
        .groupBy(dates.period_start(start_date, spec.mode).alias("cohort"))
        .agg(*_group_aggregations(spec, F.avg))
    )


def rank_among_peers(
    records: DataFrame, spec: TrendSpec, groups: DataFrame, group_column: str
) -> DataFrame:
    """Compute the z-score and exact percent rank of each entity's latest velocity within its group.

    Ranks are computed on distinct velocities and joined back with a salted join. This avoids skew
    from a large group or from a velocity shared by most entities (often 0).
    """
    entities = materialize(
        with_salt(compute_latest_velocity(records, spec.but(num_month=1)), spec.keys)
        .join(groups.select(*spec.keys, group_column), list(spec.keys), "left")
        .select(*spec.keys, group_column, SALT, F.col(spec.measure).alias("velo_m"))
    )
    salts = F.collect_set(SALT).alias("_salts")
    exploded_salt = F.explode("_salts").alias(SALT)
    distribution = entities.groupBy(group_column, "velo_m").agg(
        F.count("*").alias("_ties"), salts
    )
    rank_denominator = F.greatest(F.col("group_weight") - 1, F.lit(1))
    ranks = with_weight_below(distribution, [group_column], "velo_m", "_ties").select(
        group_column,
        "velo_m",
        exploded_salt,
        F.col("group_weight").alias("peer_count"),
        (F.col("weight_below") / rank_denominator).alias("rank_share"),
    )
    # Rounding when merging partial aggregates can give a nonzero stddev for identical values.
    stddev = F.when(F.min("velo_m") < F.max("velo_m"), F.stddev_pop("velo_m"))
    group_stats = (
        entities.groupBy(group_column)
        .agg(F.avg("velo_m").alias("_mean"), stddev.alias("_deviation"), salts)
        .select(group_column, exploded_salt, "_mean", "_deviation")
    )
    z_score = F.try_divide(F.col("velo_m") - F.col("_mean"), "_deviation")
    ranked = null_safe_join(entities, ranks, [group_column, "velo_m", SALT])
    return null_safe_join(ranked, group_stats, [group_column, SALT]).select(
        *spec.keys,
        group_column,
        "velo_m",
        "peer_count",
        z_score.alias("z_score"),
        "rank_share",
    )


def _group_aggregations(
    spec: TrendSpec, agg_func: Callable[[str], Column]
) -> list[Column]:
    """Return aggregate expressions for the entity count and `agg_func` applied to each feature."""
    features = (agg_func(name).alias(name) for name in spec.feature_names)
    return [F.count("*").alias("entity_count"), *features]
