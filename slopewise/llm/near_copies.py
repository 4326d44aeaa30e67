"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

1. Documents with identical weighted shingles are deduplicated into one *node*.
2. Nodes whose signatures match in a band share a bucket, whose smallest node is its *pivot*. All
   buckets with the same pivot form a *cell*, so a text is shuffled once per cell, not once per band.
3. Cells are partitioned into tiles of bounded size, with the pivot replicated to each. A task
   verifies the nodes in a tile that share a bucket, and emits one edge per node, never all pairs.
4. In a multi-tile cell, *outliers* (nodes outside its largest cluster) are then compared with the
   rest of the cell, tile by tile, unless too much of their text is exclusive to their own cluster.
5. For large *outlier clusters*, candidates are pruned using the triangle inequality.
6. The final clusters are the connected components of the resulting graph.

This avoids capping bucket sizes, without incurring quadratic work for huge near-duplicate clusters
or for many documents that share one passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from slopewise.functions.columns import indexes
from slopewise.llm.bloom import lookup_by_key, filter_duplicate_keys
from slopewise.llm.components import find_connected_components
from slopewise.llm.frames import (
    document_key,
    make_rowwise_udf,
    python_values,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from slopewise.llm.hashing import mix64, powers
from slopewise.llm.probminhash import (
    Shingles,
    merge_similar_classes,
    probability_jaccard,
    compute_signature,
    weighted_shingles,
)
from slopewise.sources.workspace import stage_to_parquet

# Fixed per-node cost in characters, added to the text size to limit the short texts per tile.
NODE_OVERHEAD = 2_000

# Up to this many outlier blocks per cell, exhaustive comparison is cheaper than pruning.
SMALL_OUTLIER_BLOCK_LIMIT = 4

# Distances from an outlier cluster's centre are binned into rings. This is the number of rings per
# similarity radius (1 - min_similarity).
RINGS_PER_RADIUS = 8

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True, kw_only=True)
class NearDuplicateConfig:
    """Similarity and search settings for near-duplicate detection.

    Attributes:
        shingle_size: Words per shingle.
        min_similarity: Minimum probability Jaccard similarity for two texts to be linked.
        bands, band_size: A pair of similarity s is missed with probability
            (1 - s^band_size)^bands: by default 6e-5 at 0.8, and 3e-11 at 0.9.
        tile_chars: Approximate amount of text compared per tile. Does not affect the result.
    """

    shingle_size: int = 5
    min_similarity: float = 0.8
    bands: int = 32
    band_size: int = 6
    tile_chars: int = 500_000

    def __post_init__(self) -> None:
        sizes = (self.shingle_size, self.bands, self.band_size, self.tile_chars)
        if min(sizes) < 1 or self.bands > 64 or not 0 < self.min_similarity <= 1:
            raise ValueError(f"these settings are out of range: {self}")


def cluster_near_duplicates(
    docs: DataFrame,
    search: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and add `class_id`, `class_size` and a `kept` flag.

    A cluster is a connected component of similar pairs. The document with the smallest id provides
    the `class_id` and is marked `kept`. Null ids sort last, and ties are broken by text hash.

    Full texts are compared. Null and empty texts are duplicates of each other, and a text shorter
    than a shingle only matches texts with the same words. All rows are preserved: rows with the
    same id and text each count towards the size and get the same result. Existing columns with the
    same names as the output columns are overwritten.
    """
    doc_key = document_key(id_column, text_column)
    texts = docs.select(doc_key.alias("doc"), text_or_empty(text_column).alias("text"))
    sketches = _compute_sketches(texts, search)
    nodes = _build_nodes(sketches)
    members = _cell_members(nodes)
    candidates = nodes.select("doc", "node").join(members, "node", "left_semi")
    node_texts = stage_to_parquet(
        lookup_by_key(texts, candidates, "doc").select("node", "text"),
        "candidate-texts",
    )
    roots = _find_verified_components(members, node_texts, search)

    clustered_nodes = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clustered_nodes = stage_to_parquet(
        clustered_nodes.select("digest", "doc", "copies", "root"), "rooted-nodes"
    )
    clusters = clustered_nodes.groupBy("root").agg(
        F.min("doc").alias("first"), F.sum("copies").alias("size")
    )
    digest_clusters = clustered_nodes.select("digest", "root").join(
        stage_to_parquet(clusters, "classes"), "root"
    )
    doc_clusters = (
        sketches.select("doc", "digest").distinct().join(digest_clusters, "digest")
    )
    return restore_columns(
        stash_columns(docs, doc=doc_key).join(doc_clusters, "doc"),
        docs,
        class_id=F.col("first.id"),
        class_size=F.col("size"),
        kept=F.col("doc") == F.col("first"),
    )


def _compute_sketches(texts: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    """Compute each document's shingle digest and its LSH bucket for each band."""

    def compute_sketch(text: str) -> tuple[bytes, np.ndarray]:
        shingles = weighted_shingles(text, search.shingle_size)
        signature = compute_signature(shingles, search.bands * search.band_size)
        buckets = (
            mix64(signature + powers(len(signature)))
            .reshape(search.bands, -1)
            .sum(axis=1)
        )
        digest = xxh3_128_digest(shingles.hashes.tobytes() + shingles.weights.tobytes())
        return digest, buckets.view(np.int64)

    sketch_udf = make_rowwise_udf(
        texts.sparkSession, compute_sketch, "digest binary, buckets array<bigint>"
    )
    load = (F.octet_length("text") + NODE_OVERHEAD).alias("load")
    sketches = texts.select("doc", load, sketch_udf("text").alias("sketch"))
    return stage_to_parquet(sketches.select("doc", "load", "sketch.*"), "sketches")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Deduplicate sketches by digest and assign each a unique `node` id."""
    deduplicated = sketches.groupBy("digest").agg(
        F.min(F.struct("doc", "load", "buckets")).alias("first"),
        F.count("*").alias("copies"),
    )
    # A heavily duplicated text is likely the source of its near duplicates, so give it a low id to
    # make it their pivot.
    node_id = F.monotonically_increasing_id() - F.shiftleft(
        F.floor(F.log2("copies")), 56
    )
    return stage_to_parquet(
        deduplicated.select("digest", "first.*", "copies", node_id.alias("node")),
        "nodes",
    )


def _cell_members(nodes: DataFrame) -> DataFrame:
    """Return the nodes in each pivot's cell, with a `bands` bitmask of their buckets in it."""
    node_buckets = nodes.select(
        "node", "load", F.posexplode("buckets").alias("band", "bucket")
    )
    node_buckets = stage_to_parquet(
        filter_duplicate_keys(node_buckets, "bucket"), "shared-buckets"
    )
    pivots = stage_to_parquet(
        node_buckets.groupBy("bucket").agg(F.min("node").alias("pivot")), "pivots"
    )
    band_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("band"))
    cells = node_buckets.join(pivots, "bucket").groupBy("pivot", "node", "load")
    return stage_to_parquet(cells.agg(F.bit_or(band_bit).alias("bands")), "cells")


def _find_verified_components(
    members: DataFrame, texts: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return the component `root` of each `node` connected to a smaller node by verified pairs."""
    members = members.join(_block_counts(members, search, blocks=F.lit(True)), "pivot")
    is_pivot = F.col("node") == F.col("pivot")
    block_ids = F.when(is_pivot, indexes(F.col("blocks"))).otherwise(
        F.array(_assign_block("blocks"))
    )
    tiles = members.withColumn("tile", F.explode(block_ids)).withColumn(
        "root", F.col("node")
    )
    roots = find_connected_components(_verify(tiles, texts, search))

    split_cells = _flag_outliers(members.filter(F.col("blocks") > 1), roots)
    if split_cells.filter("stray").isEmpty():
        return roots
    outlier_clusters = _find_outlier_clusters(split_cells, search)
    remaining_members = split_cells.join(
        outlier_clusters, ["pivot", "root"], "left_anti"
    )
    tiles = _build_outlier_tiles(
        _with_shared_weight(remaining_members, texts, search), search
    )
    if not outlier_clusters.isEmpty():
        cluster_tiles = _build_outlier_cluster_tiles(
            split_cells, outlier_clusters, texts, search
        )
        tiles = tiles.unionByName(cluster_tiles, allowMissingColumns=True)
    return find_connected_components(roots.unionByName(_verify(tiles, texts, search)))


def _flag_outliers(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each member's `root`, and set `stray` for those outside their cell's largest cluster."""
    members = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clusters = members.groupBy("pivot", "root").agg(F.sum("load").alias("load"))
    largest_clusters = clusters.groupBy("pivot").agg(
        F.max(F.struct("load", "root"))["root"].alias("largest")
    )
    joined = members.join(
        stage_to_parquet(largest_clusters, "largest-classes"), "pivot"
    )
    return stage_to_parquet(
        joined.withColumn("stray", F.col("root") != F.col("largest")), "split-cells"
    )


def _find_outlier_clusters(
    members: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return the `pivot`, `root` and `centre` (smallest node) of each large outlier cluster."""
    clusters = members.groupBy("pivot", "root").agg(
        _block_count(F.col("stray"), search).alias("blocks"),
        F.min("node").alias("centre"),
    )
    return stage_to_parquet(
        clusters.filter(F.col("blocks") > SMALL_OUTLIER_BLOCK_LIMIT).drop("blocks"),
        "rivals",
    )


def _build_outlier_cluster_tiles(
    members: DataFrame,
    outlier_clusters: DataFrame,
    texts: DataFrame,
    search: NearDuplicateConfig,
) -> DataFrame:
    """Build tiles pairing each large outlier cluster with all candidate matches in its cell.

    The distance 1 - similarity is a metric, so similar texts are about equally far from the centre.
    Each distance ring of a cluster becomes a separate cell, which also includes the nodes outside
    the cluster whose rings are within the similarity radius.
    """
    pairs = members.join(outlier_clusters.withColumnRenamed("root", "rival"), "pivot")
    pairs = pairs.join(_compute_distances(pairs, texts, search), ["centre", "node"])

    ring_width = (1 - search.min_similarity + 2 * TOLERANCE) / RINGS_PER_RADIUS
    ring = F.floor(F.col("distance") / ring_width)
    in_cluster = F.col("root") == F.col("rival")
    radius = F.when(in_cluster, 0).otherwise(RINGS_PER_RADIUS)
    ring_members = (
        stage_to_parquet(pairs, "rival-cells")
        .withColumn("ring", F.explode(F.sequence(ring - radius, ring + radius)))
        .withColumn("pivot", F.xxhash64("pivot", "centre", "ring"))
    )
    return _build_tile_grid(ring_members, search, in_cluster, ~in_cluster)


def _compute_distances(
    pairs: DataFrame, texts: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Compute the `distance` for each (`centre`, `node`) pair.

    The centre's text is shuffled once per tile.
    """

    def compute_tile_distances(tile: pa.Table) -> pa.Table:
        tile_shingles = _shingle_tile(tile, search)
        centre = tile_shingles[tile["node"].index(tile["pivot"][0]).as_py()]
        distances = [
            1 - probability_jaccard(centre, shingles) for shingles in tile_shingles
        ]
        return pa.table(
            {"centre": tile["pivot"], "node": tile["node"], "distance": distances}
        )

    nodes = pairs.select(F.col("centre").alias("pivot"), "node", "load").distinct()
    is_centre = F.col("node") == F.col("pivot")
    return (
        _build_tile_grid(nodes, search, is_centre, ~is_centre)
        .join(texts, "node")
        .groupBy("pivot", "tile")
        .applyInArrow(
            compute_tile_distances, "centre bigint, node bigint, distance double"
        )
        .dropDuplicates(["centre", "node"])
    )


def _with_shared_weight(
    members: DataFrame, texts: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Add `shared`, an upper bound on the shingle weight a node shares with other clusters.

    The bound is only computed for skewed cells (those with many outliers) and defaults to 1.
    """
    block_counts = _block_counts(members, search, strays=F.col("stray"))
    skewed_cells = block_counts.filter(F.col("strays") > SMALL_OUTLIER_BLOCK_LIMIT)
    if skewed_cells.isEmpty():
        return members.withColumn("shared", F.lit(1.0))
    skewed_members = members.join(skewed_cells, "pivot", "left_semi")
    nodes = skewed_members.select("node", "root", "load").distinct()
    # Shingles that are exclusive within the skewed cells may still be shared in a node's other cells.
    weighted_members = skewed_members.join(
        _compute_exclusive_weights(nodes, texts, search), "node", "left"
    ).unionByName(
        members.join(skewed_cells, "pivot", "left_anti"), allowMissingColumns=True
    )
    return weighted_members.withColumn("shared", 1 - F.coalesce("own", F.lit(0.0)))


def _compute_exclusive_weights(
    nodes: DataFrame, texts: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Compute `own`, the total weight of each node's shingles that have a single owner.

    The owner is the node's cluster, or the node itself if the cluster is too large for one task.
    Frequent shingles are pre-aggregated to one row per task and never joined back to their nodes.
    """

    def build_inverted_index(group: pa.Table) -> pa.Table:
        hashes, weights = zip(*_shingle_tile(group, search), strict=True)
        columns = {
            "hash": np.concatenate(hashes).view(np.int64),
            "node": group["node"]
            .to_numpy()
            .repeat([len(node_hashes) for node_hashes in hashes]),
            "weight": np.concatenate(weights),
        }
        by_hash = pa.table(columns).group_by("hash", use_threads=False)
        return by_hash.aggregate([("node", "list"), ("weight", "list")])

    is_small = _block_count(F.lit(True), search) <= SMALL_OUTLIER_BLOCK_LIMIT
    clusters = stage_to_parquet(
        nodes.groupBy("root").agg(is_small.alias("is_small")), "crowd-classes"
    )
    exclusive_weights = (
        nodes.join(clusters, "root")
        .select(
            "node", F.when(F.col("is_small"), F.col("root")).otherwise(F.col("node"))
        )
        .toDF("node", "owner")
        .join(texts, "node")
        .groupBy("owner")
        .applyInArrow(
            build_inverted_index,
            "hash bigint, node_list array<bigint>, weight_list array<double>",
        )
        .withColumn("holders", F.arrays_zip("node_list", "weight_list"))
        .groupBy("hash")
        .agg(F.count("*").alias("owners"), F.any_value("holders").alias("holders"))
        .filter(F.col("owners") == 1)
        .select(F.inline("holders").alias("node", "weight"))
        .groupBy("node")
        .agg(F.sum("weight").alias("own"))
    )
    return stage_to_parquet(exclusive_weights, "own-weights")


def _build_outlier_tiles(members: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    """Build tiles pairing each outlier with all candidate matches in its cell.

    A similarity of t requires both texts to share at least t of their weight, and one of them at
    least 2t / (1 + t).
    """
    threshold = search.min_similarity - TOLERANCE
    is_outlier = F.col("stray")
    has_high_overlap = F.col("shared") >= 2 * threshold / (1 + threshold)
    members = members.filter(F.col("shared") >= threshold)
    high_overlap_tiles = _build_tile_grid(
        members, search, is_outlier & has_high_overlap, F.lit(True)
    )
    low_overlap_tiles = _build_tile_grid(
        members, search, is_outlier & ~has_high_overlap, ~is_outlier & has_high_overlap
    )
    return high_overlap_tiles.unionByName(
        low_overlap_tiles.withColumn("tile", -1 - F.col("tile"))
    )


def _build_tile_grid(
    members: DataFrame, search: NearDuplicateConfig, is_left: Column, is_right: Column
) -> DataFrame:
    """Build one tile for each pair of an `is_left` block and an `is_right` block in a cell."""

    def get_tile_id(row: Column, column: Column) -> Column:
        return row * F.col("columns") + column

    row_tiles = F.transform(
        indexes(F.col("columns")), lambda n: get_tile_id(_assign_block("rows"), n)
    )
    column_tiles = F.transform(
        indexes(F.col("rows")), lambda n: get_tile_id(n, _assign_block("columns"))
    )
    tile_ids = F.when(is_left & is_right, F.array_union(row_tiles, column_tiles))
    tile_ids = tile_ids.when(is_left, row_tiles).when(is_right, column_tiles)
    grid_sizes = _block_counts(members, search, rows=is_left, columns=is_right)
    grid_sizes = grid_sizes.filter(F.least("rows", "columns") > 0)
    return members.join(grid_sizes, "pivot").withColumn("tile", F.explode(tile_ids))


def _block_counts(
    members: DataFrame, search: NearDuplicateConfig, **conditions: Column
) -> DataFrame:
    """Count the blocks needed per pivot for the members matching each condition."""
    counts = (
        _block_count(condition, search).alias(name)
        for name, condition in conditions.items()
    )
    return stage_to_parquet(members.groupBy("pivot").agg(*counts), "cell-sizes")


def _block_count(condition: Column, search: NearDuplicateConfig) -> Column:
    total_load = F.sum(F.when(condition, F.col("load")))
    return F.least(F.ceil(total_load / search.tile_chars), F.count_if(condition))


def _assign_block(count: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(count)), F.col(count))


def _verify(
    tiles: DataFrame, texts: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Merge the clusters of similar nodes in each tile, and return edges from old to new roots."""

    def compute_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        tile_shingles = _shingle_tile(tile, search)
        old_roots = tile["root"].to_numpy()
        band_masks = tile["bands"].to_numpy()
        new_roots = merge_similar_classes(
            tile_shingles, old_roots, band_masks, search.min_similarity - TOLERANCE
        )
        return pa.table(
            {
                "node": old_roots[old_roots != new_roots],
                "root": new_roots[old_roots != new_roots],
            }
        )

    tiles_with_text = tiles.select("pivot", "tile", "node", "root", "bands").join(
        texts, "node"
    )
    return tiles_with_text.groupBy("pivot", "tile").applyInArrow(
        compute_edges, "node bigint, root bigint"
    )


def _shingle_tile(tile: pa.Table, search: NearDuplicateConfig) -> list[Shingles]:
    return [
        weighted_shingles(text, search.shingle_size)
        for text in python_values(tile["text"])
    ]
