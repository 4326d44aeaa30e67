"""Predefined jobs for a corpus whose tables are stored in one directory as `<name>.parquet`.

Each job takes `(spark, data_dir)`, selects its tables and settings, and returns per-row results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.bpe import load_default_tokenizer, encode_texts
from slopewise.llm.decontamination import flag_contaminated
from slopewise.llm.digest_index import DigestIndex
from slopewise.llm.languages import identify_languages, train_language_model
from slopewise.llm.licenses import LicenseScanner, scan_licenses, tokenize_words
from slopewise.llm.near_copies import cluster_near_duplicates
from slopewise.llm.repeated_lines import remove_repeated_lines
from slopewise.llm.style_tree import extract_main_text
from slopewise.llm.threads import build_conversations
from slopewise.llm.urls import filter_urls
from slopewise.sources.tables import (
    read_repartitioned,
    read_table,
    create_local_dataframe,
)
from slopewise.sources.workspace import new_workspace

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# License phrases whose match positions are reported separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of both results."""
    docs = read_repartitioned(spark, data_dir, "documents")
    ids_as_text = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_texts(
        docs, load_default_tokenizer(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_as_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to the optional blocklist."""
    rules = create_local_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), rules, blocklist)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = extract_main_text(read_repartitioned(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and report the count and positions of base phrase matches."""
    scanner = LicenseScanner()
    base_templates = [
        scanner.words.index(tokenize_words(phrase)) for phrase in BASE_PHRASES
    ]
    scanned = scan_licenses(read_repartitioned(spark, data_dir, "documents"), scanner)
    base_spans = F.filter("spans", lambda span: span.template.isin(base_templates))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).cast("long").alias("first_word"),
        F.array_max(base_spans["first_word"]).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_spans["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "spans",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each conversation's messages and transcript in reply order, with quoted text removed."""
    return build_conversations(read_table(spark, data_dir, "conversations"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clustered = cluster_near_duplicates(
        read_repartitioned(spark, data_dir, "documents")
    )
    return clustered.select("doc_id", "class_id", "class_size", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the matching spans."""
    docs = read_repartitioned(spark, data_dir, "documents")
    flagged = flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "leaks")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_repartitioned(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = docs.withColumn("held_out", F.equal_null(fold, F.lit(2)))
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that differ from an earlier line by at most one word."""
    deduplicated = remove_repeated_lines(
        read_repartitioned(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def exact_copy_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates.

    Reuse `output_dir` to also deduplicate against earlier batches.
    """
    index = DigestIndex(spark, output_dir or new_workspace(spark, "digest-index"))
    return index.add(read_table(spark, data_dir, "documents"))
