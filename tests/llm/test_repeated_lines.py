from collections import Counter
from collections.abc import Sequence
from itertools import batched
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slopewise.llm import jobs
from slopewise.llm.edits import deletion_variant_keys, is_within_edit_distance
from slopewise.llm.hashing import mix64
from slopewise.llm.repeated_lines import LineMatch, remove_repeated_lines
from tests.llm.made_up import (
    DOCS_SCHEMA,
    count_row_values,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    words,
)

TOKENS = st.lists(st.integers(1, 3), max_size=7)


def levenshtein_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def rewrite_lines_brute_force(texts: Sequence[str], match: LineMatch) -> list[str]:
    def is_duplicate(left: Sequence, right: Sequence) -> bool:
        if min(len(left), len(right)) < match.min_length or left == right:
            return left == right
        if abs(len(left) - len(right)) > match.max_edits:
            return False
        return (
            len(set(left) - set(right))
            <= match.max_edits
            >= levenshtein_distance(left, right)
        )

    seen, rewritten = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            tokens = line.split() if match.unit == "word" else " ".join(line.split())
            if not tokens or not any(
                is_duplicate(tokens, seen_tokens) for seen_tokens in seen
            ):
                retained_lines.append(line)
            seen.append(tokens)
        rewritten.append("\n".join(retained_lines))
    return rewritten


@given(TOKENS, TOKENS, st.integers(1, 3))
def test_variant_keys_overlap_iff_within_edit_distance(left, right, max_edits):
    keys = [
        set(deletion_variant_keys(mix64(np.array(t, np.uint64)), max_edits).tolist())
        for t in (left, right)
    ]
    is_match = levenshtein_distance(left, right) <= max_edits
    assert (
        bool(keys[0] & keys[1])
        == is_match
        == is_within_edit_distance(left, right, max_edits)
    )


@pytest.mark.parametrize(
    "match",
    [
        LineMatch(),
        LineMatch(max_edits=0),
        LineMatch(max_edits=2, min_length=5),
        LineMatch(unit="character", max_edits=2, min_length=12),
    ],
    ids=["one word", "exact", "two words", "two characters"],
)
def test_line_deduplication_matches_brute_force(frame, match):
    rng = Random(0)

    def generate_line() -> str:
        size = rng.randint(4, 13)
        tokens = apply_random_edits(words(size, size), rng.randrange(3), rng)
        return rng.choice([" ", " ", "\t "]).join(token[-1] for token in tokens)

    lines = [
        rng.choice([generate_line(), generate_line(), "", " "]) for _ in range(540)
    ]
    texts = list(map("\n".join, batched(lines, 9)))
    rows = sorted(
        remove_repeated_lines(frame(DOCS_SCHEMA, enumerate(texts)), match).collect()
    )
    assert [row.text for row in rows] == rewrite_lines_brute_force(texts, match)
    assert 30 < sum(row.n_removed for row in rows) < 250 and {
        row.n_lines for row in rows
    } == {9}


def test_keeps_only_first_of_many_near_duplicate_lines(frame):
    rows = [(n, f"You are visitor {n} of this very fine page") for n in range(5_000)]
    unchanged = (
        remove_repeated_lines(frame(DOCS_SCHEMA, rows))
        .filter("n_removed = 0")
        .collect()
    )
    assert [row.doc_id for row in unchanged] == [0]


def test_document_with_many_lines_can_be_filtered_after_deduplication(frame):
    docs_df = frame(DOCS_SCHEMA, [(1, "\n".join(str(n // 2) for n in range(200_000)))])
    [row] = remove_repeated_lines(docs_df).filter("text != ''").collect()
    assert row.text == "\n".join(map(str, range(100_000)))


def test_handles_edge_case_rows(frame):
    long_line = generate_text(0, 100_000)
    rows = [
        (None, "a\nb"),
        (1, None),
        (2, ""),
        (3, "a\r\n\na\nc"),
        (3, "a\r\n\na\nc"),
        (3, "d"),
    ]
    rows += [(4, long_line), (5, f"{long_line} end\ne")]
    docs_df = add_conflicting_columns(frame(DOCS_SCHEMA, rows), "n_lines", "n_removed")
    result_df = check_and_drop_conflicting_columns(
        remove_repeated_lines(docs_df), "text", "n_lines", "n_removed"
    )
    assert count_row_values(
        result_df, "doc_id", "text", "n_lines", "n_removed"
    ) == Counter(
        [
            (None, "b", 2, 1),
            (1, None, 0, 0),
            (2, "", 1, 0),
            *[(3, "a\r\n\nc", 4, 1)] * 2,
        ]
        + [(3, "d", 1, 0), (4, long_line, 1, 0), (5, "e", 2, 1)]
    )


def test_empty_input_returns_no_rows(frame):
    assert remove_repeated_lines(frame(DOCS_SCHEMA, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, samples):
    texts = pq.read_table(samples / "sf0.001" / "documents.parquet").sort_by("doc_id")[
        "text"
    ]
    rows = sorted(
        jobs.texts_without_repeated_lines(spark, str(samples / "sf0.001")).collect()
    )
    assert [row.text for row in rows] == rewrite_lines_brute_force(
        texts.to_pylist(), LineMatch()
    )
