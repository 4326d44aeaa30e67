"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.sources.workspace import stage_to_parquet


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    `edges` has two columns of the same orderable type. In each iteration, every node takes its
    smallest neighbour as its parent. The edge to that parent is redirected to the grandparent
    (pointer jumping), and every other edge is moved to the parents of its endpoints. This halves
    path lengths and never increases the edge count.
    """
    src, dst = edges.columns
    endpoints = (F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
    edges = stage_to_parquet(
        edges.select(*endpoints).filter(F.col("node") != F.col("root")), "links"
    )
    while not _is_star_forest(edges):
        edges = stage_to_parquet(_contract_edges(edges), "links")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every `node` has exactly one root and is not the root of another node."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("uses")
    )
    return degrees.filter((F.col("is_node") == 1) & (F.col("uses") > 1)).isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root"))
    is_parent_edge = F.col("root") == F.col("node_parent")
    src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("node_parent"))
    dst = F.coalesce("root_parent", "root")
    return (
        edges.join(parents.toDF("node", "node_parent"), "node")
        .join(
            stage_to_parquet(parents.toDF("root", "root_parent"), "parents"),
            "root",
            "left",
        )
        .filter(src != dst)
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .distinct()
    )
