"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, KDD 2003).

The DOMs of a host are merged into one tree, where boxes with the same path form a *node*. A node
that occurs on m pages has two importance scores from 0 to 1, both using base-m entropy:

- `presentation`: how much the arrangement of its children varies across pages;
- `content`: one minus the mean entropy of its texts across pages.

Boilerplate repeated across a site scores low, and its subtrees are pruned from each page. The tree
is a DataFrame with one row per node, built by aggregation, so no task has to hold an entire host.
Pruning runs once per distinct *layout* (sequence of boxes), and the results are joined to the pages.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from slopewise.llm.frames import (
    make_rowwise_udf,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from slopewise.llm.html_outline import Outline
from slopewise.llm.urls import URL_PARTS
from slopewise.sources.workspace import stage_to_parquet

BLOCKS_SCHEMA = "layout bigint, blocks array<struct<box int, text string>>"
BOXES_SCHEMA = """layout bigint, boxes array<struct<
    node bigint, parent int, furniture boolean, article boolean, style bigint, chars int,
    texts array<bigint>>>"""

# Weight of the children in a subtree's importance when its root has a single style.
ATTENUATION = 0.9

# Document frequency cap: a text on this many pages is treated as occurring on all pages. Otherwise
# an advert that rotates through dozens of texts would score as content on all but the largest sites.
# An article's own texts have a frequency of one, however often it was crawled.
WIDESPREAD_PAGES = 10


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    *,
    threshold: float = 0.5,
    min_pages: int = 3,
    trust_markup: bool = True,
) -> DataFrame:
    """Add each page's main content as `text`, one block per line, and its length as `n_chars`.

    Character references are decoded, and whitespace within a block is collapsed to one space.

    Args:
        threshold: A subtree is noise below this fraction of the host's highest content importance.
        min_pages: A node on fewer distinct pages has too little data to score and gets importance 1.
        trust_markup: Assign importance 0 to elements marked up as menus, adverts, forms, comments
            or similar, and 1 to an article's own text. Entropy cannot distinguish them if both
            differ on every page, or if a host has only one page.

    Null HTML and pages that contain only noise yield an empty text. A page whose URL is null or has
    no host is treated as its own site. Duplicate pages within a host count once. All rows are
    preserved, and input columns with the same names as output columns are overwritten.
    """
    spark = pages.sparkSession
    html = text_or_empty(html_column)
    host = F.nullif(
        F.lower(F.regexp_extract(text_or_empty(url_column), URL_PARTS, 1)), F.lit("")
    )
    site = F.xxhash64(F.coalesce(host, html)).alias("site")

    parse_boxes_udf = make_rowwise_udf(
        spark, lambda html: _parse_boxes(html, trust_markup), BOXES_SCHEMA
    )
    outlines = pages.select(
        site, F.xxhash64(html).alias("page"), parse_boxes_udf(html).alias("read")
    )
    outlines = outlines.dropDuplicates(["site", "page"]).select(
        "site", "page", "read.*"
    )
    outlines = stage_to_parquet(outlines, "page-outlines")
    boxes = _with_main_text(outlines, min_pages)
    tree = stage_to_parquet(
        build_site_style_tree(boxes, min_pages, by_article=True), "tree"
    )

    content_blocks = F.filter(
        "read.blocks", lambda block: ~F.get("is_noise", block.box)
    )
    extracted = (
        stash_columns(
            pages,
            site=site,
            read=make_rowwise_udf(spark, _parse_blocks, BLOCKS_SCHEMA)(html),
        )
        .withColumn("layout", F.col("read.layout"))
        .join(
            _classify_noise_by_layout(outlines, tree, threshold),
            ["site", "layout"],
            "left",
        )
        .withColumn("text", F.array_join(content_blocks["text"], "\n"))
    )
    return restore_columns(
        extracted, pages, "text", n_chars=F.length("text").cast("long")
    )


def build_site_style_tree(
    boxes: DataFrame, min_pages: int, *, by_article: bool = False
) -> DataFrame:
    """Return the `styles` count and the `presentation` and `content` scores per `site` and `node`.

    Boilerplate (`furniture`) text is ignored, and a node with no other text has a content score
    of 0. `mean_chars` is the node's mean text length per page.

    `by_article` requires each page's `main` box. A text that always occurs in that box, or always
    with the same main text, then counts once. Other frequencies are capped at `WIDESPREAD_PAGES`.
    """
    page_count = F.col("count")
    is_style = F.col("is_style")
    doc_freq = F.count("*")
    content_base = F.col("pages")
    if by_article:
        in_main = F.bool_and(F.col("node") == F.col("main.node"))
        is_article_text = in_main | (F.min("main.text") == F.max("main.text"))
        doc_freq = F.least(
            doc_freq, F.when(is_article_text, 1).otherwise(WIDESPREAD_PAGES)
        )
        content_base = F.least(content_base, F.lit(WIDESPREAD_PAGES))
    texts = F.when(F.col("furniture"), F.array()).otherwise(F.col("texts"))
    features = F.posexplode(F.concat(F.array("style"), texts)).alias(
        "position", "feature"
    )
    nodes = (
        boxes.select("*", features)
        .groupBy("site", "node", (F.col("position") == 0).alias("is_style"), "feature")
        .agg(
            F.count("*").alias("count"),
            F.sum("chars").alias("chars"),
            doc_freq.alias("spread"),
        )
        .groupBy("site", "node")
        .agg(
            F.sum(F.when(is_style, page_count)).alias("pages"),
            F.sum(F.when(is_style, F.col("chars"))).alias("chars"),
            F.count_if(is_style).alias("styles"),
            F.sum(F.when(is_style, page_count * F.log(page_count))).alias("style_mass"),
            F.avg(F.when(~is_style, F.log("spread"))).alias("text_spread"),
        )
    )

    def compute_importance(mean_log_freq: Column, base: Column) -> Column:
        scale = F.when(F.col("pages") >= max(min_pages, 2), 1 / F.log(base)).otherwise(
            0.0
        )
        return F.round(1 - mean_log_freq * scale, 9)

    content_score = compute_importance(F.col("text_spread"), content_base)
    return nodes.select(
        "site",
        "node",
        "styles",
        (F.col("chars") / F.col("pages")).alias("mean_chars"),
        compute_importance(F.col("style_mass") / F.col("pages"), F.col("pages")).alias(
            "presentation"
        ),
        F.coalesce(content_score, F.lit(0.0)).alias("content"),
    )


def _with_main_text(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Return all boxes, each with the `node` and `text` hash of its page's `main` box.

    The main box is the most informative one, using each node's uncapped page count as entropy base.
    """
    boxes = outlines.select("site", "page", F.inline("boxes")).filter(
        ~F.col("furniture")
    )
    content_scores = build_site_style_tree(boxes, min_pages).select(
        "site", "node", "content"
    )
    information = F.when(F.col("article"), 1.0).otherwise(F.col("content")) * F.col(
        "chars"
    )
    candidate = F.struct(
        information, "node", F.xxhash64(F.sort_array("texts")).alias("text")
    )
    main_boxes = (
        boxes.filter(F.col("chars") > 0)
        .join(stage_to_parquet(content_scores, "node-contents"), ["site", "node"])
        .groupBy("site", "page")
        .agg(F.max(candidate).alias("main"))
    )
    annotated = outlines.join(
        stage_to_parquet(main_boxes, "main-boxes"), ["site", "page"], "left"
    )
    return annotated.select("site", "main", F.inline("boxes"))


def _classify_noise_by_layout(
    outlines: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Return an `is_noise` mask over the boxes of each `site` and `layout`."""
    cutoffs = stage_to_parquet(
        tree.groupBy("site").agg((F.max("content") * threshold).alias("cut")), "cuts"
    )
    box_fields = (
        "parent",
        "furniture",
        "article",
        "mean_chars",
        "styles",
        "presentation",
        "content",
    )
    noise_mask_udf = make_rowwise_udf(
        outlines.sparkSession, _compute_noise_mask, "array<boolean>"
    )
    noise_masks = (
        outlines.dropDuplicates(["site", "layout"])
        .select("site", "layout", F.posexplode("boxes").alias("number", "box"))
        .select("site", "layout", "number", "box.*")
        .join(tree.join(cutoffs, "site"), ["site", "node"])
        .groupBy("site", "layout", "cut")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", *box_fields))).alias("boxes")
        )
        .select("site", "layout", noise_mask_udf("boxes", "cut").alias("is_noise"))
    )
    return stage_to_parquet(noise_masks, "layout-noise")


def _compute_noise_mask(boxes: Sequence[dict], cut: float) -> np.ndarray:
    """Flag the boxes of a layout that have low importance or belong to a low-importance subtree.

    A subtree's importance combines its presentation score with the mean importance of its contents,
    weighted by text length. More styles give presentation more weight. The path to the most
    informative box is never pruned, so an article is not penalised for the boilerplate around it.
    """
    fields = ("furniture", "article", "content", "mean_chars")
    is_boilerplate, is_article, content, chars = (
        np.array([box[field] for box in boxes]) for field in fields
    )
    content[is_article], chars[is_boilerplate] = 1, 0
    is_noise = is_boilerplate | (content < cut)
    information = content * chars

    contains_main = np.arange(len(boxes)) == (information * ~is_noise).argmax()
    is_pruned = np.zeros(len(boxes), bool)
    for i in range(len(boxes) - 1, 0, -1):
        box = boxes[i]
        mean_score = information[i] / chars[i] if chars[i] else 0.0
        weight = ATTENUATION ** box["styles"]
        importance = max(
            mean_score, (1 - weight) * box["presentation"] + weight * mean_score
        )
        is_pruned[i] = importance < cut and not contains_main[i]
        information[box["parent"]] += importance * chars[i]
        chars[box["parent"]] += chars[i]
        contains_main[box["parent"]] |= contains_main[i]
    for i, box in enumerate(boxes[1:], 1):
        is_pruned[i] |= is_pruned[box["parent"]]
    return is_noise | is_pruned


def _parse_boxes(html: str, trust_markup: bool) -> tuple[int, list[tuple]]:
    """Parse a page into `BOXES_SCHEMA`, hashing its paths, styles and texts."""
    outline = Outline(html)
    text_hashes: list[set[int]] = [set() for _ in outline.boxes]
    for box, text in outline.blocks:
        text_hashes[box].add(_hash(text))
    rows: list[tuple] = []
    for box, hashes in zip(outline.boxes, text_hashes, strict=True):
        node = _hash(box.label, seed=rows[box.parent][0] if rows else 0)
        flags = (
            (box.furniture, box.tag == "article") if trust_markup else (False, False)
        )
        rows.append(
            (
                node,
                box.parent,
                *flags,
                _hash(" ".join(box.style)),
                box.chars,
                list(hashes),
            )
        )
    return _layout(outline), rows


def _parse_blocks(html: str) -> tuple[int, list[tuple[int, str]]]:
    outline = Outline(html)
    return _layout(outline), outline.blocks


def _layout(outline: Outline) -> int:
    return _hash(
        " ".join(f"{box.parent}>{box.label}{box.furniture}" for box in outline.boxes)
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
