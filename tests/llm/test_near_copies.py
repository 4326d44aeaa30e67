import re
from collections import Counter
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slopewise.llm import jobs, near_copies
from slopewise.llm.components import find_connected_components
from slopewise.llm.near_copies import NearDuplicateConfig, cluster_near_duplicates
from slopewise.llm.probminhash import (
    Shingles,
    jaccard_upper_bound,
    probability_jaccard,
    compute_signature,
)
from tests.llm.made_up import (
    DOCS_SCHEMA,
    count_row_values,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    words,
)

RESULT_COLUMNS = ("class_id", "class_size", "kept")
WEIGHTS = st.dictionaries(st.integers(0, 12), st.floats(0.1, 50), min_size=1)


def shingles_of(weights: dict[int, float]) -> Shingles:
    hashes = sorted(weights)
    values = np.array([weights[key] for key in hashes])
    return Shingles(np.array(hashes, np.uint64), values / values.sum())


def reference_probability_jaccard(x: dict, y: dict) -> float:
    """Compute the probability Jaccard similarity directly from its definition."""
    keys = list(x.keys() | y.keys())
    xs, ys = (np.array([weights.get(key, 0) for key in keys]) for weights in (x, y))
    return sum(
        1 / np.maximum(xs / x[key], ys / y[key]).sum() for key in x.keys() & y.keys()
    )


def reference_shingle_weights(text: str) -> dict:
    tokens = re.findall(r"\w+", text.lower()) or [text]
    counts = Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )
    return {shingle: 1 + log(count) for shingle, count in counts.items()}


def min_node_by_component(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_classes(texts: dict[int, str]) -> dict[int, int]:
    weights = {
        doc_id: reference_shingle_weights(text) for doc_id, text in texts.items()
    }
    pairs = (
        (a, b)
        for a, b in combinations(texts, 2)
        if weights[a].keys() & weights[b].keys()
    )
    edges = [
        (a, b)
        for a, b in pairs
        if reference_probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
    ]
    return min_node_by_component(texts, edges)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the row count of each tile verified during a test."""
    counts, original_verify = [], near_copies._verify

    def verify_spy(tiles_df, *args):
        counts.extend(
            row["count"] for row in tiles_df.groupBy("pivot", "tile").count().collect()
        )
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_copies, "_verify", verify_spy)
    return counts


@given(WEIGHTS, WEIGHTS)
def test_similarity_matches_reference_and_respects_upper_bound(x, y):
    similarity = probability_jaccard(shingles_of(x), shingles_of(y))
    overlap_fractions = (
        sum(w[key] for key in x.keys() & y.keys()) / sum(w.values()) for w in (x, y)
    )
    assert similarity == pytest.approx(reference_probability_jaccard(x, y), abs=1e-10)
    assert similarity <= jaccard_upper_bound(*overlap_fractions) + 1e-10


@given(WEIGHTS, WEIGHTS, WEIGHTS)
def test_jaccard_distance_satisfies_triangle_inequality(x, y, z):
    pairs = combinations(map(shingles_of, (x, y, z)), 2)
    distances = [1 - probability_jaccard(*pair) for pair in pairs]
    assert 2 * max(distances) <= sum(distances) + 1e-10


@pytest.mark.parametrize("size", [2, 30, 3_000])
def test_signature_match_rate_approximates_probability_jaccard(size):
    rng = Random(size)
    keys = [rng.getrandbits(64) for _ in range(size + size // 2)]
    x, y = (
        {key: rng.uniform(1, 9) for key in subset}
        for subset in (keys[:size], keys[-size:])
    )
    matches = compute_signature(shingles_of(x), 4_096) == compute_signature(
        shingles_of(y), 4_096
    )
    assert matches.mean() == pytest.approx(
        reference_probability_jaccard(x, y), abs=0.025
    )


@pytest.mark.parametrize(
    "tile_chars", [500_000, 6_000], ids=["whole cells", "split cells"]
)
def test_clusters_match_brute_force(frame, tile_chars):
    rng, texts = Random(0), []
    for seed, num_copies in enumerate([40, 8, 2, 2, 1]):
        texts += [
            apply_random_edits(words(seed, 120), rng.randrange(5), rng)
            for _ in range(num_copies)
        ]
    for _ in range(12):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [words(9, 80) + words(seed, 14) for seed in range(10, 30)]
    rng.shuffle(texts)
    texts = {doc_id: " ".join(tokens) for doc_id, tokens in enumerate(texts)}

    clustered_df = cluster_near_duplicates(
        frame(DOCS_SCHEMA, texts.items()), NearDuplicateConfig(tile_chars=tile_chars)
    )
    expected = brute_force_classes(texts)
    cluster_sizes = Counter(expected.values())
    assert 20 < len(cluster_sizes) < 60
    assert sorted(clustered_df.drop("text").collect()) == [
        (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    ]


def test_verification_is_linear_for_large_cluster_and_shared_passage(frame, tile_rows):
    texts = [f"{generate_text(0, 100)} copy{n}" for n in range(600)]
    texts += [
        f"{generate_text(1, 90)} {generate_text(n, 14 + n % 15)}"
        for n in range(600, 1_200)
    ]
    # Duplicating the last text makes it a pivot for the large cluster, though too dissimilar to join.
    texts += [
        f"{texts[-1]} again",
        *[f"{generate_text(0, 100)} {generate_text(2, 30)}"] * 4,
    ]
    clustered_df = cluster_near_duplicates(
        frame(DOCS_SCHEMA, enumerate(texts)), NearDuplicateConfig(tile_chars=50_000)
    )

    expected = [*[0] * 600, *range(600, 1_200), 1_199, *[1_201] * 4]
    assert [row.class_id for row in sorted(clustered_df.collect())] == expected
    assert max(tile_rows) < 80 and sum(tile_rows) < 8 * len(texts)


def test_verification_is_linear_for_large_and_small_clusters_sharing_a_bucket(
    frame, tile_rows
):
    templates = [f"{generate_text(0, 90)} {generate_text(seed, 20)}" for seed in (1, 2)]
    texts = [f"{template} copy{n}" for template in templates for n in range(500)]
    # These contain a full template but are not near-duplicates, so no shingle is unique to a cluster.
    texts += [
        f"{template} {generate_text(3 + n, 32)}" for n, template in enumerate(templates)
    ]
    texts += [
        f"{generate_text(5, 90)} {generate_text(n // 2, 22)} {n}"
        for n in range(1_002, 2_000)
    ]
    clustered_df = cluster_near_duplicates(
        frame(DOCS_SCHEMA, enumerate(texts)), NearDuplicateConfig(tile_chars=50_000)
    )

    expected = [
        *[0] * 500,
        *[500] * 500,
        1_000,
        1_001,
        *(n - n % 2 for n in range(1_002, 2_000)),
    ]
    assert [row.class_id for row in sorted(clustered_df.collect())] == expected
    assert max(tile_rows) < 80 and sum(tile_rows) < 8 * len(texts)


def test_single_similar_pair_merges_two_large_clusters_in_a_cell(frame):
    # Excerpts of one text, which are similar if they start at most ten words apart.
    groups = [
        [0] * 30,
        [30] * 20 + [40],
        [60] * 20 + [50],
        [71] * 20 + [81],
        [91],
        [15],
    ]
    starts = [start for group in groups for start in group]
    source_tokens = words(0, 200)
    texts = {
        n: " ".join([*source_tokens[start : start + 104], f"copy{n}"])
        for n, start in enumerate(starts)
    }
    group_pivots = [starts.index(group[0]) for group in groups for _ in group]
    cells = {
        (pivot, node, 1_000, 1) for node in texts for pivot in (0, group_pivots[node])
    }

    roots_df = near_copies._find_verified_components(
        frame("pivot long, node long, load int, bands long", cells),
        frame("node long, text string", texts.items()),
        NearDuplicateConfig(tile_chars=4_000),
    )
    expected = brute_force_classes(texts)
    assert sorted(Counter(expected.values()).values()) == [1, 22, 30, 42]
    assert {node: node for node in texts} | dict(roots_df.collect()) == expected


def test_member_of_oversized_cell_matches_near_duplicate_in_another_cell(frame):
    texts = {node: generate_text(node, 100) for node in [*range(12), *range(100, 112)]}
    texts |= {200 + node: f"{texts[node]} again" for node in range(12)}
    cells = [(0, node, 1_000, 1) for node in range(12)]
    cells += [
        (100 + n, offset + n, 1_000, 1) for n in range(12) for offset in (0, 100, 200)
    ]

    roots_df = near_copies._find_verified_components(
        frame("pivot long, node long, load int, bands long", cells),
        frame("node long, text string", texts.items()),
        NearDuplicateConfig(tile_chars=1_000),
    )
    assert dict(roots_df.collect()) == {200 + node: node for node in range(12)}


def test_connected_components_match_reference(frame):
    rng = Random(0)
    path = rng.sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((300, node) for node in range(250, 290)),
        (7, 7),
        (251, 300),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    expected = [
        (a, b) for a, b in min_node_by_component(range(301), edges).items() if a != b
    ]
    assert (
        sorted(find_connected_components(frame("a long, b long", edges)).collect())
        == expected
    )


def test_handles_edge_case_rows(frame):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "!!"),
        (4, "??"),
        (5, "Two words"),
        (None, "two, WORDS"),
    ]
    rows += [
        (6, long_text),
        (7, f"{long_text} end"),
        (8, "again"),
        (8, "again"),
        (8, "other"),
    ]
    clustered_df = cluster_near_duplicates(
        add_conflicting_columns(frame(DOCS_SCHEMA, rows), *RESULT_COLUMNS)
    )
    assert count_row_values(
        check_and_drop_conflicting_columns(clustered_df, *RESULT_COLUMNS),
        "doc_id",
        *RESULT_COLUMNS,
    ) == Counter(
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
            (5, 5, 2, True),
        ]
        + [(None, 5, 2, False), (6, 6, 2, True), (7, 6, 2, False), (8, 8, 1, True)]
        + [(8, 8, 2, True)] * 2
    )


def test_clusters_texts_with_invalid_utf8_bytes(frame):
    # The texts are corrupted on purpose for this test.
    docs_df = frame(DOCS_SCHEMA, [(1, generate_text(0, 60)), (2, generate_text(0, 61))])
    malformed_df = docs_df.selectExpr(
        "doc_id", "concat(text, CAST(X'FF' AS STRING)) AS text"
    )
    assert [
        row.class_id
        for row in cluster_near_duplicates(malformed_df).drop("text").collect()
    ] == [1, 1]


def test_empty_input_returns_no_rows(frame):
    assert cluster_near_duplicates(frame(DOCS_SCHEMA, [])).collect() == []


def test_job_clusters_match_brute_force_on_sample(spark, samples):
    docs = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pydict()
    actual_df = jobs.near_copy_classes(spark, str(samples / "sf0.001")).select(
        "doc_id", "class_id"
    )
    assert dict(actual_df.collect()) == brute_force_classes(
        dict(zip(docs["doc_id"], docs["text"]))
    )
