"""Detect benchmark contamination in documents using only built-in DataFrame functions.

1. The shingle at each word position of a document is looked up among the benchmark's shingles.
   Only the matches (*hits*) leave the task that reads the document.
2. An item's *anchors* are its highest-weight shingles, chosen so that the rest cannot reach the
   threshold (prefix filtering). A document is a candidate for an item only if it contains one of
   the item's anchors, so a shared prompt generates few candidate pairs.
3. Each candidate's hits are used to compute the similarity of its best item-length span.

The result is equivalent to comparing every span of every document with every item.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopewise.functions.columns import array_sum, ascending_sequence
from slopewise.llm.frames import (
    document_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from slopewise.sources.workspace import stage_to_parquet

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True, kw_only=True)
class ContaminationConfig:
    """Match thresholds and search settings for contamination detection.

    Attributes:
        shingle_size: Words per shingle. Items with fewer words are skipped.
        min_similarity: Minimum fraction of an item's shingle weight that a span must contain.
            Shingles are weighted by inverse item frequency, which down-weights shared prompts.
        min_line_words: Minimum number of words that an item's matched lines must cover in one
            document to count as a leak; shorter matches are often coincidental. Lines unique to
            one item are also matched separately, so a question is detected without its answer.
        max_index_rows: Target number of index rows per broadcast. A larger benchmark is split
            into chunks of about this size, and the documents are scanned once per chunk.
    """

    shingle_size: int = 5
    min_similarity: float = 0.8
    min_line_words: int = 8
    max_index_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if self.shingle_size < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(f"these settings are out of range: {self}")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array with one entry per matched benchmark item.

    `benchmark` has the columns (item_id, text). Each leak contains the `item_id` and the best
    span's `similarity`, `word_count` and `first_word`. The best span is the most similar, with ties
    going to the longest, then the last. Words are lowercased runs of letters and digits, indexed
    from 0 across the whole text.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Items with the
    same words are deduplicated, keeping the smallest id. Items shorter than one shingle are
    ignored. Every input row is preserved and evaluated on its own text, even if its id is null or
    duplicated. Input columns with the same name as an output column are replaced.
    """
    doc_key = document_key(id_column, text_column)
    tokenized = docs.select(
        doc_key.alias("doc"), _tokenize_column(text_column).alias("words")
    )
    best_span = F.max(F.struct("similarity", "word_count", "first_word"))
    positions = F.sequence("first_word", F.col("first_word") + F.col("word_count") - 1)
    covered_word_count = F.size(F.array_distinct(F.flatten(F.collect_list(positions))))
    is_leak = F.bool_or("is_whole") | (covered_word_count >= config.min_line_words)
    leaks_by_doc = (
        _find_leaks(tokenized, _prepare_benchmark_items(benchmark, config), config)
        .groupBy("doc", "item_id")
        .agg(best_span.alias("best"), is_leak.alias("is_leak"))
        .filter("is_leak")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("item_id", "best.*"))).alias("leaks"))
    )
    joined = stash_columns(docs, doc=doc_key).join(
        stage_to_parquet(leaks_by_doc, "leaks-by-document"), "doc", "left"
    )
    return restore_columns(
        joined,
        docs,
        contaminated=F.isnotnull("leaks"),
        leaks=F.coalesce("leaks", F.array()),
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the `shingles` and `weights` of each item and item-unique line, by ascending weight."""
    item_id = F.min("item_id").alias("item_id")
    full_items = benchmark.groupBy(_tokenize_column("text").alias("words")).agg(item_id)
    unique_lines = (
        benchmark.select(
            "item_id", "text", F.xxhash64(_tokenize_column("text")).alias("owner")
        )
        .withColumn("words", F.explode(_tokenize_lines("text", config)))
        .groupBy("words")
        .agg(item_id, (F.min("owner") == F.max("owner")).alias("has_one_owner"))
        .filter("has_one_owner")
        .join(full_items, "words", "left_anti")
    )
    items = stage_to_parquet(
        full_items.withColumn("is_whole", F.lit(True))
        .unionByName(
            unique_lines.select(*full_items.columns, F.lit(False).alias("is_whole"))
        )
        .filter(F.size("words") >= config.shingle_size)
        .withColumn("item", F.monotonically_increasing_id()),
        "benchmark-words",
    )
    shingle = F.explode(_shingles("words", config)).alias("shingle")
    weights = (
        full_items.select(shingle)
        .groupBy("shingle")
        .agg((1 / F.count("*")).alias("weight"))
    )
    weighted_items = (
        items.select(
            "item", "item_id", "is_whole", F.size("words").alias("item_size"), shingle
        )
        .join(weights, "shingle", "left")
        .fillna({"weight": 1.0})
        .groupBy("item", "item_id", "is_whole", "item_size")
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "shingle"))).alias("ranked")
        )
        .withColumns(
            {"shingles": F.col("ranked.shingle"), "weights": F.col("ranked.weight")}
        )
    )
    return stage_to_parquet(weighted_items.drop("ranked"), "benchmark-items")


def _find_leaks(
    tokenized: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the best span of each (`doc`, `item`) pair that meets the similarity threshold."""
    threshold = config.min_similarity - TOLERANCE
    index = _build_shingle_index(items, threshold)
    hits = _find_shingle_matches(tokenized, index, config)
    candidates = (
        hits.join(index.filter("is_anchor"), "shingle").select("doc", "item").distinct()
    )
    return (
        candidates.join(index, "item")
        .join(hits, ["doc", "shingle"])
        .groupBy("doc", "text_size", "item")
        .agg(F.sort_array(F.collect_set(F.struct("at", "rank"))).alias("hits"))
        .join(items.drop("shingles"), "item")
        .select("doc", "item_id", "is_whole", F.inline(F.array(_best_span(config))))
        .filter(F.col("similarity") >= threshold)
    )


def _build_shingle_index(items: DataFrame, threshold: float) -> DataFrame:
    """Build an index of (`item`, `shingle`) rows with a `rank` by weight and an `is_anchor` flag."""
    ranked_shingles = F.posexplode(F.arrays_zip("shingles", "weights")).alias(
        "rank", "own"
    )
    weight_sum = F.sum("own.weights")
    item_window = Window.partitionBy("item")
    is_anchor = weight_sum.over(
        item_window.orderBy("rank")
    ) >= threshold * weight_sum.over(item_window)
    index = items.select("item", ranked_shingles).select(
        "item",
        "rank",
        F.col("own.shingles").alias("shingle"),
        is_anchor.alias("is_anchor"),
    )
    return stage_to_parquet(index, "benchmark-index")


def _find_shingle_matches(
    tokenized: DataFrame, index: DataFrame, config: ContaminationConfig
) -> DataFrame:
    chunk_count = max(ceil(index.count() / config.max_index_rows), 1)
    words = index.select(F.split("shingle", " ").alias("words"))
    keys = words.select(_shingle_hash(F.lit(0), config)).distinct()
    chunks = (
        keys.filter(F.pmod("key", F.lit(chunk_count)) == n) for n in range(chunk_count)
    )
    chunk_hits = [
        stage_to_parquet(_lookup_shingles(tokenized, chunk, config), "shingle-hits")
        for chunk in chunks
    ]
    return reduce(DataFrame.unionByName, chunk_hits)


def _lookup_shingles(
    tokenized: DataFrame, keys: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each document `shingle` whose hash is in `keys`, with its word position `at`."""
    position, size = F.col("at"), config.shingle_size
    shingle = F.concat_ws(" ", F.slice("words", position + 1, size)).alias("shingle")
    return (
        tokenized.withColumn(
            "at", F.explode(ascending_sequence(F.lit(0), F.size("words") - size))
        )
        .select("*", _shingle_hash(position, config))
        .join(F.broadcast(keys), "key", "left_semi")
        .select("doc", F.size("words").alias("text_size"), "at", shingle)
    )


def _best_span(config: ContaminationConfig) -> Column:
    """Return the best item-length span, given a document's `hits` sorted by position.

    Only spans that start at a hit or end at the end of the text need scoring: sliding any other
    span forward to the next such position never lowers its similarity.
    """
    item_size = F.col("item_size")
    text_size = F.col("text_size")
    word_count = F.least(item_size, text_size)
    shingle_count = item_size - config.shingle_size + 1

    def score_span(hit: Column, hit_index: Column) -> Column:
        span_hits = F.filter(
            F.slice("hits", hit_index + 1, shingle_count),
            lambda h: h.at < hit.at + shingle_count,
        )
        ranks = F.sort_array(F.array_distinct(span_hits["rank"]))
        matched_weight = array_sum(
            F.transform(ranks, lambda rank: F.get("weights", rank))
        )
        return F.struct(
            (matched_weight / array_sum("weights")).alias("similarity"),
            word_count.alias("word_count"),
            F.least(hit.at, text_size - word_count).alias("first_word"),
        )

    return F.array_max(F.transform("hits", score_span))


def _shingle_hash(position: Column, config: ContaminationConfig) -> Column:
    """Hash the shingle that starts at `position` in the `words` column."""
    return F.xxhash64(
        *(F.get("words", position + n) for n in range(config.shingle_size))
    ).alias("key")


def _tokenize_lines(text_column: str, config: ContaminationConfig) -> Column:
    """Tokenize each line, and append the first and last lines concatenated if both are short.

    When a copy starts and ends mid-line, line-level deduplication leaves only those two lines.
    """
    lines = F.transform(F.split(text_or_empty(text_column), "\n"), _tokenize)
    lines = F.filter(lines, lambda line: F.size(line) > 0)
    first = F.get(lines, 0)
    last = F.get(lines, F.size(lines) - 1)
    combined = F.concat(first, last)
    min_words = config.min_line_words
    should_combine = (F.greatest(F.size(first), F.size(last)) < min_words) & (
        F.size(combined) >= min_words
    )
    return F.when(
        (F.size(lines) > 2) & should_combine, F.array_append(lines, combined)
    ).otherwise(lines)


def _tokenize_column(text_column: str) -> Column:
    return _tokenize(text_or_empty(text_column))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _shingles(words_column: str, config: ContaminationConfig) -> Column:
    """Return the distinct shingles of an array of words."""
    size = config.shingle_size
    starts = ascending_sequence(F.lit(1), F.size(words_column) - size + 1)
    shingles = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words_column, start, size))
    )
    return F.coalesce(F.array_distinct(shingles), F.array())
