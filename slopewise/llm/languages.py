"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 bits, and each bit has a binary classifier over
hashed character n-grams. The predicted language is the one whose codeword minimises the loss over
the classifier margins, which tolerates a few misclassified bits. Decoding is loss-weighted: each
bit is weighted by its classifier's training accuracy on the candidate language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopewise.llm.frames import (
    make_rowwise_udf,
    python_values,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from slopewise.sources.workspace import stage_to_parquet

UNDETERMINED = "und"

MAX_NGRAM_SIZE = 4
FEATURE_BITS = 18
# An odd multiplier near 2^32 divided by the golden ratio.
NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)

# Excerpt lengths in words. Training documents are augmented with excerpts to cover short texts.
EXCERPT_WORDS = (1, 2, 4, 12)
EPOCHS = 4
LEARNING_RATE = 4.0

CLASSIFIER_SCHEMA = (
    "number long, reliability array<double>, features array<long>, weights array<float>"
)


class NgramVector(NamedTuple):
    """Sparse unit vector holding the square roots of the relative n-gram frequencies."""

    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trained ECOC language classifier.

    `codewords` and `reliability` have one row per language; `weights` has one row per feature.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the predicted language, a score from 0 to 1, and whether the text has a letter."""
        features, values = extract_ngrams(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, bool(len(features))
        return *self.decode(values @ self.weights[features]), True

    def decode(self, margins: np.ndarray) -> tuple[str, float]:
        """Return the language with the lowest weighted exponential loss, and its score.

        The score is 1 - lowest loss / second-lowest loss.
        """
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        losses = (self.reliability * np.exp(-self.codewords * margins)).sum(axis=1)
        best, second_best = losses.argsort(kind="stable")[:2]
        return self.languages[best], float(1 - losses[best] / losses[second_best])


def train_language_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_documents: int = 2_000,
) -> LanguageModel:
    """Train on at most `max_documents` distinct texts, with an equal quota per language.

    Training runs in a single task and only the weights are collected to the driver. Texts are
    sampled by hash, so row order and duplicate rows do not affect the model. Rows with a null label
    or no letters are ignored. If no rows remain, the model has no languages.
    """
    training_df = labelled_df.select(
        F.col(label_column).cast("string").alias("label"),
        text_or_empty(text_column).alias("text"),
    )
    training_df = training_df.filter(
        F.isnotnull("label") & F.col("text").rlike(r"\p{L}")
    )
    languages, sample_df = _stratified_sample(training_df, max_documents)
    codebook = codewords(len(languages))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (languages.index(label), vector)
            for batch in batches
            for label, text in zip(*map(python_values, batch.columns), strict=True)
            for vector in _training_vectors(text)
        ]
        yield from _fit_bit_classifiers(codebook, examples)

    sorted_df = (
        sample_df.repartition(1)
        .sortWithinPartitions("hash", "label")
        .select("label", "text")
    )
    reliability = np.zeros_like(codebook)
    weights = _zero_weights(codebook)
    for row in sorted_df.mapInArrow(fit_partition, CLASSIFIER_SCHEMA).collect():
        reliability[:, row.number], weights[row.features, row.number] = (
            row.reliability,
            row.weights,
        )
    return LanguageModel(languages, codebook, reliability, weights)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = 0.25,
) -> DataFrame:
    """Add `lang_pred`, `score`, `ambiguous` and `rejected`, based only on each row's full text.

    A text is ambiguous if its score is below `min_score`, meaning another codeword is nearly as
    close. Null texts and texts without letters get `und` with score 0. Both cases are rejected. A
    model with no languages also predicts `und`, but never rejects a text that contains a letter.

    Ties are broken by language name. All rows are preserved, including duplicates, and no shuffle
    is needed. Existing columns with the same names as the output columns are overwritten.
    """
    return_schema = "lang string, score double, has_letter boolean"
    predict_udf = make_rowwise_udf(docs.sparkSession, model.predict, return_schema)
    prediction = F.col("found")
    is_ambiguous = (
        prediction.has_letter
        & (prediction.score < min_score)
        & F.lit(bool(model.languages))
    )
    return restore_columns(
        stash_columns(docs, found=predict_udf(text_or_empty(text_column))),
        docs,
        lang_pred=prediction.lang,
        score=prediction.score,
        ambiguous=is_ambiguous,
        rejected=is_ambiguous | ~prediction.has_letter,
    )


def extract_ngrams(text: str) -> NgramVector:
    """Extract hashed character n-grams, lower-casing and collapsing non-letters to one space."""
    codepoints = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(codepoints.view("U1"))
    if not is_letter.any():
        return NgramVector(np.zeros(0, np.int32), np.zeros(0, np.float32))
    codepoints = np.where(is_letter, codepoints, ord(" "))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    hashes_by_length = [codepoints * NGRAM_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_SIZE):
        hashes_by_length.append(
            (hashes_by_length[-1][:-1] + codepoints[offset:]) * NGRAM_MULTIPLIER
        )
    hashes = np.concatenate(hashes_by_length) >> (32 - FEATURE_BITS)
    features, counts = np.unique(hashes, return_counts=True)
    return NgramVector(
        features.astype(np.int32), np.sqrt(counts / len(hashes), dtype=np.float32)
    )


def codewords(language_count: int) -> np.ndarray:
    """Build the codebook, with one row of +1 and -1 bits per language.

    Up to six languages use an exhaustive code, with one bit per binary split. Larger sets use
    10 log2(n) random balanced splits, choosing the best of 100 candidate codebooks by minimum
    Hamming distance between rows.
    """
    if language_count <= 6:
        splits = np.arange(1, 2 ** max(language_count - 1, 0))
        return (splits >> np.arange(language_count)[:, None] & 1) * 2.0 - 1
    balanced_split = np.arange(language_count) % 2 * 2.0 - 1
    base_codebook = np.tile(balanced_split[:, None], ceil(10 * log2(language_count)))
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(base_codebook, axis=0) for _ in range(100))
    return min(candidates, key=lambda codebook: np.triu(codebook @ codebook.T, 1).max())


def _stratified_sample(
    df: DataFrame, max_documents: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted labels and each label's quota of distinct texts, chosen by lowest hash."""
    df = df.withColumn("hash", F.shiftrightunsigned(F.xxhash64("text"), 1))
    label_counts = df.groupBy("label").agg(
        F.approx_count_distinct("hash").alias("texts")
    )
    label_counts = stage_to_parquet(label_counts, "language-sizes")
    quota = max_documents // max(label_counts.count(), 1)
    if quota == 0:
        raise ValueError(f"there are more languages than max_documents={max_documents}")
    # Downsample to about twice the quota first, so no task has to rank all rows of a language.
    is_candidate = F.col("hash") / 2.0**63 < (2 * quota + 20) / F.col("texts")
    candidates = (
        df.join(F.broadcast(label_counts), "label").filter(is_candidate).distinct()
    )
    candidates = stage_to_parquet(candidates, "language-sample")
    rank = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    sample_keys = candidates.select("label", "hash", rank.alias("rank")).filter(
        F.col("rank") <= quota
    )
    labels = sorted(row.label for row in label_counts.collect())
    return labels, candidates.join(
        F.broadcast(sample_keys), ["label", "hash"], "left_semi"
    )


def _training_vectors(text: str) -> list[NgramVector]:
    words = text.split()
    rng = np.random.default_rng(len(text))
    starts = {n: rng.integers(len(words) - n) for n in EXCERPT_WORDS if n < len(words)}
    excerpts = (" ".join(words[start : start + n]) for n, start in starts.items())
    return [extract_ngrams(example) for example in (text, *excerpts)]


def _zero_weights(codebook: np.ndarray) -> np.ndarray:
    return np.zeros((2**FEATURE_BITS, codebook.shape[1]), np.float32)


def _fit_bit_classifiers(
    codebook: np.ndarray, examples: Sequence[tuple[int, NgramVector]]
) -> Iterator[pa.RecordBatch]:
    """Fit all logistic classifiers together with SGD and yield a `CLASSIFIER_SCHEMA` row per bit."""
    weights = _zero_weights(codebook)
    rng = np.random.default_rng(0)
    for epoch in range(EPOCHS):
        for index in rng.permutation(len(examples)):
            language, (features, values) = examples[index]
            bits = codebook[language]
            active_weights = weights[features]
            neg_gradient = bits / (1 + np.exp(bits * (values @ active_weights)))
            weights[features] = active_weights + np.outer(
                values, neg_gradient * LEARNING_RATE / 2**epoch
            )

    correct_counts = np.ones_like(codebook)
    for language, (features, values) in examples:
        correct_counts[language] += (
            codebook[language] * (values @ weights[features]) > 0
        )
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    nonzero_features = np.flatnonzero(weights.any(axis=1))
    for bit_index in range(codebook.shape[1]):
        row = {
            "number": bit_index,
            "reliability": reliability[:, bit_index],
            "features": nonzero_features,
        }
        yield pa.RecordBatch.from_pylist(
            [row | {"weights": weights[nonzero_features, bit_index]}]
        )
