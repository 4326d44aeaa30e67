"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage.
Every stage except the last returns only `DOCUMENT_COLUMNS`. All stages accept null ids, texts,
languages and sources, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.bpe import load_default_tokenizer, encode_texts
from slopewise.llm.decontamination import flag_contaminated
from slopewise.llm.frames import document_key, text_or_empty
from slopewise.llm.languages import identify_languages, train_language_model
from slopewise.llm.near_copies import cluster_near_duplicates
from slopewise.llm.repeated_lines import remove_repeated_lines
from slopewise.sources.tables import read_repartitioned, read_table
from slopewise.sources.workspace import stage_to_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and impute missing `lang` values.

    The model is trained on the labelled documents. If there are none, `lang` is set to `und`.
    """
    predictions = identify_languages(docs, train_language_model(docs))
    accepted = predictions.filter(~F.col("rejected"))
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate rows and lines, then drop documents whose text is null, empty or blank."""
    deduped = remove_repeated_lines(_deduplicate_documents(docs)).filter(
        F.col("text").rlike(r"\S")
    )
    return deduped.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster."""
    return (
        cluster_near_duplicates(_deduplicate_documents(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop only the documents that contain an item from the `benchmark` table."""
    flagged = flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return flagged.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and flag exact round trips. Null text is treated as empty."""
    return encode_texts(docs, load_default_tokenizer(), round_trip=True).select(
        *(name for name in DOCUMENT_COLUMNS if name != "text"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_or_empty("text")).alias("decodes_exactly"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to Parquet and rereading it."""
    docs = read_repartitioned(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, data_dir), name)
    return docs


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and `text`. Text is shuffled only if there are duplicate ids."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    first_row = F.min(F.struct(*DOCUMENT_COLUMNS)).alias("first")
    return docs.groupBy(document_key("doc_id", "text")).agg(first_row).select("first.*")
