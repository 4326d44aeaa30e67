"""Deletion neighbourhoods and bounded edit distance of token sequences."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from slopewise.llm.hashing import GOLDEN_RATIO_64, powers

# Placeholder for a deleted token. The value is arbitrary.
GAP_MARKER = np.uint64(1)


def deletion_variant_keys(
    token_hashes: np.ndarray, max_edits: int, start: int = 0
) -> np.ndarray:
    """Hash every variant of `token_hashes` with up to `max_edits` deletions at or after `start`.

    Each key encodes the remaining tokens and the gap positions. Variants with fewer deletions are
    padded with gaps at every possible position, so they can match variants with more. Two
    sequences therefore share a key if and only if they are within `max_edits` insertions,
    deletions or substitutions. Without the gaps, sequences twice as far apart could also match.

    One edit yields 2n + 1 keys in linear time; each additional edit multiplies that by about n.
    """
    if max_edits > 1:
        variants = (
            (
                np.concatenate(
                    [token_hashes[:gap], [GAP_MARKER], token_hashes[suffix_start:]]
                ),
                gap + 1,
            )
            for gap in range(start, len(token_hashes) + 1)
            for suffix_start in range(gap, min(gap + 1, len(token_hashes)) + 1)
        )
        return np.concatenate(
            [
                deletion_variant_keys(variant, max_edits - 1, pos)
                for variant, pos in variants
            ]
        )
    factors = powers(len(token_hashes) + 1)
    prefix_hashes = np.cumulative_sum(token_hashes * factors[:-1], include_initial=True)
    suffix_hashes = prefix_hashes[-1] - prefix_hashes
    gap_prefixes = prefix_hashes + GAP_MARKER * factors
    deletion_keys = gap_prefixes[:-1] + suffix_hashes[1:]
    insertion_keys = gap_prefixes + suffix_hashes * GOLDEN_RATIO_64
    return np.concatenate([deletion_keys[start:], insertion_keys[start:]])


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`, which should be small."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatches = (
        pos for pos, (a, b) in enumerate(zip(left, right, strict=False)) if a != b
    )
    pos = next(mismatches, None)
    if pos is None:
        return True
    return max_edits > 0 and any(
        is_within_edit_distance(
            left[pos + left_skip :], right[pos + right_skip :], max_edits - 1
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )
