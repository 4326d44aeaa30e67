"""Find connected components among records that each have at most one predecessor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.sources.workspace import materialize


def label_connected_components(
    edges: DataFrame, node_column: str, parent_column: str
) -> DataFrame:
    """Return one row per node, with its component's representative node in `chain`.

    `node_column` must be unique and non-null. Edges to unknown nodes are ignored. Chains may
    branch, and may end in a cycle instead of a root.

    Uses pointer jumping: each iteration doubles the distance to a node's ancestor, so the number
    of iterations is logarithmic in the longest chain. Only nodes with a parent take part. Many
    nodes may share an ancestor, but each matches at most one row, and adaptive query execution
    splits the skewed join partitions.
    """
    nodes = edges.select(node_column, parent_column).toDF("node", "ahead")
    valid_edges = nodes.join(nodes.select("node").toDF("ahead"), "ahead", "left_semi")
    state = materialize(
        valid_edges.select(
            "node",
            "ahead",
            F.col("ahead").alias("chain"),
            F.lit(False).alias("settled"),
        )
    )
    while not state.filter(~F.col("settled")).isEmpty():
        state = materialize(_pointer_jump(state))
    return nodes.join(state.select("node", "chain"), "node", "left").select(
        F.col("node").alias(node_column), F.coalesce("chain", "node").alias("chain")
    )


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Extend each unsettled node's path with the path of its current ancestor.

    Until a node is settled, `chain` is the minimum node on its path. It settles when the path
    reaches a root or a settled node, or when both halves have the same minimum: that node was
    visited twice, so it is the minimum of a cycle.
    """
    ancestors = state.toDF("ahead", "next_ahead", "next_chain", "next_settled")
    reaches_root = F.isnull("next_settled")
    reaches_settled = F.col("next_settled")
    closes_cycle = F.col("chain") == F.col("next_chain")
    component_id = (
        F.when(reaches_root, F.col("ahead"))
        .when(reaches_settled, F.col("next_chain"))
        .otherwise(F.least("chain", "next_chain"))
    )
    updated = (
        state.filter(~F.col("settled"))
        .join(ancestors, "ahead", "left")
        .select(
            "node",
            "next_ahead",
            component_id,
            reaches_root | reaches_settled | closes_cycle,
        )
        .toDF(*state.columns)
    )
    return state.filter(F.col("settled")).unionByName(updated)
