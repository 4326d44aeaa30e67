"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures."""

from __future__ import annotations

import re
from collections.abc import Sequence
from math import ceil, log
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from slopewise.llm.hashing import GOLDEN_RATIO_64, mix64, rolling_hashes

WORD_PATTERN = re.compile(r"\w+")


class Shingles(NamedTuple):
    """The distinct shingle hashes of a text in ascending order, with weights that sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray


def weighted_shingles(text: str, size: int) -> Shingles:
    """Return shingles of `size` lower-cased words, with weights proportional to 1 + ln(count).

    Log scaling prevents a heavily repeated line from dominating the text. A text with fewer than
    `size` words yields a single shingle. A text without words is hashed verbatim as one shingle.
    """
    words = WORD_PATTERN.findall(text.lower()) or [text]
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    hashes, counts = np.unique(
        rolling_hashes(word_hashes, min(size, len(words))), return_counts=True
    )
    weights = 1 + np.log(counts)
    return Shingles(hashes, weights / weights.sum())


def compute_signature(shingles: Shingles, size: int) -> np.ndarray:
    """Compute the ProbMinHash signature. The per-slot collision rate is `probability_jaccard`.

    Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a
    random slot, and each slot keeps the shingle that arrives first. A process stops once its time
    exceeds the earliest arrival of every slot, so a long text needs about one arrival per shingle.
    """
    hashes, weights = shingles
    min_times = np.full(size, np.inf)
    signature = np.zeros(size, np.uint64)
    elapsed, num_drawn = np.zeros(len(hashes)), 0
    # Filling all slots takes about size * ln(size) arrivals, so draw that many in one batch.
    batch_size = ceil(size * (log(size) + 1) / len(hashes))
    while len(hashes):
        draw_indices = np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)
        random_bits = mix64(draw_indices[:, None] * GOLDEN_RATIO_64 + hashes)
        slots = ((random_bits & 0xFFFFFF) * size >> 24).astype(np.intp)
        interarrival_times = -np.log(((random_bits >> 24) + 0.5) / 2**40)
        arrival_times = elapsed + interarrival_times.cumsum(axis=0) / weights
        np.minimum.at(min_times, slots.ravel(), arrival_times.ravel())
        is_earliest = arrival_times == min_times[slots]
        signature[slots[is_earliest]] = hashes[is_earliest.nonzero()[1]]

        is_active = arrival_times[-1] < min_times.max()
        hashes = hashes[is_active]
        weights = weights[is_active]
        elapsed = arrival_times[-1][is_active]
        num_drawn = num_drawn + batch_size
        batch_size = 2 * batch_size
    return signature


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact probability Jaccard similarity.

    This is the sum, over shared shingles i, of 1 / sum over all j of max(x_j/x_i, y_j/y_i). With
    uniform weights it reduces to the set Jaccard similarity. In descending order of x/y, the maximum
    is the first term up to i and the second after it, so cumulative sums give every denominator.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.hashes, right.hashes, True, return_indices=True
    )
    order = np.argsort(right.weights[right_indices] / left.weights[left_indices])
    x = left.weights[left_indices][order]
    y = right.weights[right_indices][order]
    x_prefix_sum = 1 - x.sum() + x.cumsum()
    y_suffix_sum = 1 - y.cumsum()
    return float((1 / (x_prefix_sum / x + y_suffix_sum / y)).sum())


def jaccard_upper_bound(
    left_overlap: np.ndarray, right_overlap: np.ndarray
) -> np.ndarray:
    """Return an upper bound on `probability_jaccard`, given each text's shared shingle weight."""
    product = left_overlap * right_overlap
    return product / np.maximum(
        left_overlap + right_overlap - product, np.finfo(float).tiny
    )


def merge_similar_classes(
    texts: Sequence[Shingles],
    cluster_ids: np.ndarray,
    band_masks: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the smallest cluster id each text is connected to by similarities >= `threshold`.

    Two texts are only compared if their `band_masks` share a bit and their clusters still differ.
    """
    upper_bounds = _SimilarityUpperBounds(texts)
    cluster_ids = cluster_ids.copy()
    for i, text in enumerate(texts):
        is_candidate = (band_masks[i:] & band_masks[i] != 0) & (
            cluster_ids[i:] != cluster_ids[i]
        )
        candidates = i + np.flatnonzero(is_candidate)
        for j in candidates[upper_bounds.between(i, candidates) >= threshold]:
            if (
                cluster_ids[i] != cluster_ids[j]
                and probability_jaccard(text, texts[j]) >= threshold
            ):
                min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
                cluster_ids[cluster_ids == max_id] = min_id
    return cluster_ids


class _SimilarityUpperBounds:
    """Vectorised upper bounds on the similarity between one text and many candidates."""

    def __init__(self, texts: Sequence[Shingles]) -> None:
        hashes, self._weights = zip(*texts, strict=True)
        vocabulary, vocabulary_indices = np.unique(
            np.concatenate(hashes), return_inverse=True
        )
        self._sizes = np.array([len(text_hashes) for text_hashes in hashes])
        self._places = np.split(vocabulary_indices, self._sizes.cumsum()[:-1])
        self._vocabulary_size = len(vocabulary)

    def between(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return np.zeros(0)
        query_vector = np.zeros(self._vocabulary_size)
        query_vector[self._places[query_index]] = self._weights[query_index]
        query_weights = query_vector[
            np.concatenate([self._places[i] for i in candidates])
        ]
        candidate_weights = np.concatenate([self._weights[i] for i in candidates]) * (
            query_weights > 0
        )
        offsets = self._sizes[candidates].cumsum() - self._sizes[candidates]
        return jaccard_upper_bound(
            np.add.reduceat(query_weights, offsets),
            np.add.reduceat(candidate_weights, offsets),
        )
