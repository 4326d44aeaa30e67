"""Compute exact running totals within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopewise.operators.joins import null_safe_join
from slopewise.sources.workspace import materialize


def with_weight_below(
    distribution: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    weight_column: str,
) -> DataFrame:
    """Add `weight_below`, the total weight of a group's lower values, and its `group_weight`.

    `distribution` must have one row per group and value, with ties already aggregated. Ranks, exact
    quantile bins and ROC AUC can all be derived from these two columns.

    A window over a whole group would sort it in one task. Instead, the values are range-partitioned
    into roughly equal partitions, regardless of skew. Running totals are computed within each
    partition, and only the partition totals are combined per group. The partitioned data is
    checkpointed so that both steps see the same partitions even if an executor is lost in between.
    """
    partitioned = materialize(
        distribution.repartitionByRange(*group_keys, value_column).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_keys)
    partition_weight = F.col("_slice_weight")
    partition_offset = (
        F.sum(partition_weight).over(group_window.orderBy("_slice")) - partition_weight
    )
    offsets = (
        partitioned.groupBy(*group_keys, "_slice")
        .agg(F.sum(weight_column).alias("_slice_weight"))
        .select(
            *group_keys,
            "_slice",
            partition_offset.alias("_lower_slices"),
            F.sum(partition_weight).over(group_window).alias("group_weight"),
        )
    )
    partition_window = Window.partitionBy(*group_keys, "_slice").orderBy(value_column)
    weight_below = (
        F.col("_lower_slices")
        + F.sum(weight_column).over(partition_window)
        - F.col(weight_column)
    )
    joined = null_safe_join(partitioned, offsets, [*group_keys, "_slice"])
    return joined.withColumn("weight_below", weight_below).drop(
        "_slice", "_lower_slices"
    )
