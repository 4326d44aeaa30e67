"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

1. Deduplicate exact matches by taking each line's earliest position (`place`), with map-side
   partial aggregation.
2. Select candidates: a line can only be a near duplicate if it shares a long segment with another.
   This filter has no false negatives and avoids generating variants for most lines.
3. Generate hashed deletion variants for the candidates, and join each to the earliest line with
   the same key. A key therefore yields one pair per line, however many lines share it.
4. Verify the edit distance of each pair and drop the later line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.llm.bloom import lookup_by_key, filter_duplicate_keys
from slopewise.llm.edits import deletion_variant_keys, is_within_edit_distance
from slopewise.llm.frames import (
    document_key,
    make_rowwise_udf,
    restore_columns,
    stash_columns,
)
from slopewise.sources.workspace import stage_to_parquet

UNITS = ("word", "character")
WHITESPACE_CHARS = " \t\r"


@dataclass(frozen=True, kw_only=True)
class LineMatch:
    """Line matching settings. Runs of spaces, tabs and carriage returns are always normalised.

    Attributes:
        unit: The token type for edit distance: `word` or `character`.
        max_edits: The maximum edit distance; 0 removes exact duplicates only. The cost per line
            grows with its length to this power.
        min_length: The minimum token count for fuzzy matching. Shorter lines must match exactly,
            since a single edit can change their meaning.
    """

    unit: str = "word"
    max_edits: int = 1
    min_length: int = 8

    def __post_init__(self) -> None:
        if self.unit not in UNITS or not 0 <= self.max_edits < self.min_length:
            raise ValueError(f"these settings are out of range: {self}")


def remove_repeated_lines(
    docs: DataFrame,
    match: LineMatch = LineMatch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each text, and add `n_lines` and `n_removed`.

    A line is dropped if it matches any earlier line, even one that is itself dropped. Lines are
    ordered by id (nulls last), then by position; a hash of the text breaks ties between equal ids.
    Lines are compared in full, regardless of length. Retained lines are unchanged, and blank lines
    are always retained.

    A null text stays null and has no lines. All rows are preserved, and rows with the same id and
    text get the same result. Input columns with the same names as output columns are overwritten.
    """
    doc_key = document_key(id_column, text_column)
    text = F.col(text_column).cast("string")
    lines = (
        docs.select(doc_key.alias("doc"), F.split(text, "\n").alias("lines"))
        .select("doc", F.posexplode_outer("lines").alias("line_no", "line"))
        .filter(~_is_blank(F.col("line")))
        .select(F.struct("doc", "line_no").alias("place"), "line")
    )
    deduped = _find_first_occurrences(lines, match)
    if match.max_edits > 0:
        deduped = deduped.join(
            _find_near_duplicates(lines, deduped, match), "place", "left_anti"
        )

    n_lines = F.array_size("lines")
    n_kept = F.array_size("kept")
    output_columns = {
        text_column: F.array_join("kept", "\n"),
        "n_lines": F.coalesce(n_lines, F.lit(0)),
        "n_removed": F.coalesce(n_lines - n_kept, F.lit(0)),
    }
    filtered_docs = (
        stash_columns(docs, doc=doc_key, text=text)
        .join(_build_keep_masks(deduped), "doc", "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn(
            "kept",
            F.filter("lines", lambda line, i: F.get("stays", i) | _is_blank(line)),
        )
    )
    return restore_columns(filtered_docs, docs, **output_columns)


def _build_keep_masks(deduped: DataFrame) -> DataFrame:
    """Build a boolean line mask (`stays`) for each `doc`, ending at its last retained line."""

    def mask_segment(line_no: Column, prev_line_no: Column) -> Column:
        return F.array_append(
            F.array_repeat(F.lit(False), line_no - prev_line_no - 1), True
        )

    prev_line_nos = F.slice(F.array_prepend("numbers", -1), 1, F.size("numbers"))
    masks = (
        deduped.groupBy("place.doc")
        .agg(F.sort_array(F.collect_list("place.line_no")).alias("numbers"))
        .select(
            "doc",
            F.flatten(F.zip_with("numbers", prev_line_nos, mask_segment)).alias(
                "stays"
            ),
        )
    )
    return stage_to_parquet(masks, "staying-lines")


def _find_first_occurrences(lines: DataFrame, match: LineMatch) -> DataFrame:
    """Return the earliest `place` of each distinct line, with its segment keys in `segments`."""
    digest = F.unhex(F.md5(F.concat_ws(" ", "tokens")))
    first_occurrence = F.min(F.struct("place", "segments"))
    distinct_lines = (
        lines.withColumn("tokens", _tokenize(match))
        .select("place", digest.alias("digest"), _segment_keys(match).alias("segments"))
        .groupBy("digest")
        .agg(first_occurrence.alias("first"))
    )
    return stage_to_parquet(distinct_lines.select("first.*"), "distinct-lines")


def _find_near_duplicates(
    lines: DataFrame, distinct_lines: DataFrame, match: LineMatch
) -> DataFrame:
    """Return the `place` of each distinct line within `max_edits` of an earlier line."""
    spark = lines.sparkSession
    max_edits = match.max_edits
    variant_keys_udf = make_rowwise_udf(
        spark,
        lambda hashes: deletion_variant_keys(hashes.view(np.uint64), max_edits).view(
            np.int64
        ),
        "array<bigint>",
    )
    is_match_udf = make_rowwise_udf(
        spark,
        lambda left, right: is_within_edit_distance(left, right, max_edits),
        "boolean",
    )

    segments = distinct_lines.select("place", F.explode("segments").alias("segment"))
    candidates = filter_duplicate_keys(segments, "segment").select("place").distinct()
    candidates = lookup_by_key(lines, candidates, "place").select(
        "place", _tokenize(match).alias("tokens")
    )
    variant_keys = variant_keys_udf(
        F.transform("tokens", lambda token: F.xxhash64(token))
    )
    candidates = stage_to_parquet(
        candidates.withColumn("variants", variant_keys), "suspect-lines"
    )

    variants = candidates.select("place", F.explode("variants").alias("variant"))
    variants = stage_to_parquet(
        filter_duplicate_keys(variants, "variant"), "shared-variants"
    )
    first_occurrences = variants.groupBy("variant").agg(F.min("place").alias("earlier"))
    tokens = candidates.select("place", "tokens")
    verified_pairs = (
        variants.join(
            stage_to_parquet(first_occurrences, "earliest-variants"), "variant"
        )
        .filter(F.col("earlier") < F.col("place"))
        .select("place", "earlier")
        .distinct()
        .join(tokens, "place")
        .join(tokens.toDF("earlier", "earlier_tokens"), "earlier")
        .filter(is_match_udf("tokens", "earlier_tokens"))
    )
    return stage_to_parquet(verified_pairs.select("place"), "near-repeats")


def _segment_keys(match: LineMatch) -> Column:
    """Build blocking keys such that any two lines within `max_edits` share at least one.

    Split the shorter line into `max_edits + 1` segments. By the pigeonhole principle, one segment
    is unchanged and has no more edits on either side than it has segments there, which bounds its
    offset. Each line emits keys for every possible length of the shorter line in a matching pair.
    """
    max_edits, keys = match.max_edits, []
    for length_diff in range(max_edits + 1):
        length = F.size("tokens") - length_diff
        bounds = [
            (length * i / (max_edits + 1)).cast("int") for i in range(max_edits + 2)
        ]
        for segment in range(max_edits + 1):
            start = bounds[segment]
            end = bounds[segment + 1]
            n_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - n_after),
                min(segment, length_diff + n_after) + 1,
            ):
                tokens = F.slice("tokens", start + shift + 1, end - start)
                key = F.xxhash64(length, F.lit(segment), tokens)
                keys.append(F.when(length >= match.min_length, key))
    return F.array_except(F.array(*keys), F.array(F.lit(None)))


def _tokenize(match: LineMatch) -> Column:
    normalized = F.replace(
        F.replace("line", F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    words = F.array_remove(F.split(normalized, " "), "")
    return words if match.unit == "word" else F.split(F.concat_ws(" ", words), "")


def _is_blank(line: Column) -> Column:
    return line.rlike(rf"\A[{WHITESPACE_CHARS}]*+\z")
