"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import re
from collections import Counter
from fractions import Fraction
from random import Random

import pyarrow.parquet as pq
import pytest

from slopewise.llm import decontamination, jobs
from slopewise.llm.decontamination import ContaminationConfig, flag_contaminated
from tests.explain import get_query_plan
from tests.llm.made_up import (
    DOCS_SCHEMA,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def collect_leaks(
    frame, docs: list[str], items: list[str], **config_kwargs
) -> list[list[tuple]]:
    docs = frame(DOCS_SCHEMA, enumerate(docs))
    items = frame(ITEMS_SCHEMA, enumerate(items))
    rows = sorted(
        flag_contaminated(docs, items, ContaminationConfig(**config_kwargs)).collect()
    )
    assert all(row.contaminated == bool(row.leaks) for row in rows)
    return [list(map(tuple, row.leaks)) for row in rows]


def brute_force_leaks(
    docs: list[list[str]], items: list[list[str]]
) -> list[list[tuple]]:
    def get_shingles(tokens: list[str]) -> set[tuple]:
        return set(zip(*(tokens[offset:] for offset in range(5))))

    item_frequency = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )

    def sum_weights(shingles: set[tuple]) -> Fraction:
        return sum(Fraction(1, item_frequency[shingle]) for shingle in shingles)

    leaks = [[] for _ in docs]
    doc_shingles = list(map(get_shingles, docs))
    for item_id, item in enumerate(items):
        item_shingles = get_shingles(item)
        for doc, doc_leaks in (
            (d, matches)
            for d, matches, s in zip(docs, leaks, doc_shingles)
            if item_shingles & s
        ):
            spans = (
                (doc[start : start + len(item)], start) for start in range(len(doc))
            )
            best_weight, *location = max(
                (sum_weights(item_shingles & get_shingles(span)), len(span), start)
                for span, start in spans
            )
            if best_weight / sum_weights(item_shingles) >= Fraction(4, 5):
                doc_leaks.append(
                    (
                        item_id,
                        pytest.approx(float(best_weight / sum_weights(item_shingles))),
                        *location,
                    )
                )
    return leaks


@pytest.mark.parametrize(
    "max_index_rows", [10**6, 300], ids=["one pass", "several passes"]
)
def test_edited_leaks_match_brute_force(frame, max_index_rows):
    rng = Random(0)
    items = [words(size, size) for size in (9, 20, 30, 33, 35, 48, 54, 59, 100)]
    items += [words(1, 25) + words(seed, 20) for seed in (2, 3)] + [words(4, 8) * 4]
    copies = [
        apply_random_edits(item, num_edits, rng)
        for item in items
        for num_edits in (1, 2, 3) * 15
    ]
    copies += [item[:15] + item + item[15:] for item in items]
    copies += [item[15:] + item[:15] for item in items]
    docs = [words(5, n % 25) + copy + words(6, n % 7) for n, copy in enumerate(copies)]
    expected = brute_force_leaks(docs, items)
    docs, items = (list(map(" ".join, texts)) for texts in (docs, items))
    actual = collect_leaks(frame, docs, items, max_index_rows=max_index_rows)
    assert 100 < sum(map(bool, actual)) == sum(map(bool, expected)) < len(docs) - 100
    assert actual == expected


@pytest.mark.parametrize(
    "max_index_rows", [10**6, 300], ids=["one pass", "several passes"]
)
def test_detects_copies_at_any_length_and_offset(frame, max_index_rows):
    sizes = [5, 6, 9, 12, 14, 15, 23, 24, 29, 30, 47, 48, 60, 96, 120, 300]
    items = [generate_text(size, size) for size in sizes]
    cases = [(item_id, start) for item_id in range(len(items)) for start in range(25)]
    docs = [
        f"{generate_text(1, start)} {items[item_id].upper().replace(' ', ',\n')}"
        for item_id, start in cases
    ]
    expected = [[(item_id, 1.0, sizes[item_id], start)] for item_id, start in cases]
    assert collect_leaks(frame, docs, items, max_index_rows=max_index_rows) == expected


def test_scores_candidates_by_weighted_shingle_overlap(frame):
    item = words(0, 100)
    prompt = generate_text(1, 40)
    question = generate_text(2, 20)
    items = [
        " ".join(item),
        *(f"{prompt} {generate_text(seed, 12)}" for seed in range(10, 20)),
    ]
    items += [
        f"{question}\n{generate_text(3, 50)}",
        *(f"{generate_text(4, 20)}\n{generate_text(n, 30)}" for n in (7, 8)),
    ]
    changed = [*item[:50], "changed", *item[51:]]
    swapped = [item[i ^ 1] for i in range(100)]
    docs = [
        " ".join(changed),
        " ".join(swapped),
        f"{prompt} {generate_text(6, 30)}",
        generate_text(4, 20),
    ]
    expected = [[(0, 91 / 96, 100, 0)], [], [], [], [(11, 1.0, 20, 0)]]
    assert collect_leaks(frame, [*docs, question], items) == expected


def test_combines_short_line_matches_from_same_item(frame):
    first = generate_text(0, 7)
    last = generate_text(1, 6)
    other = generate_text(2, 7)
    items = [
        f"{first}\n{generate_text(3, 30)}\n{last}",
        f"{other}\n{generate_text(4, 30)}",
    ]
    docs = [f"{first} {generate_text(5, 50)} {line}" for line in (last, other, first)]
    assert collect_leaks(frame, docs, items) == [[(0, 1.0, 7, 0)], [], []]


def test_window_loop_codegen_stays_below_jit_size_limit(frame, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    texts_df = frame("doc int, words array<string>", [(0, words(0, 200))])
    windows_df = decontamination._lookup_shingles(
        texts_df, frame("key long", [(1,)]), ContaminationConfig()
    )
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_query_plan(windows_df, "codegen")
                ),
            )
        )
        < 7_000
    )


def test_handles_edge_case_rows(frame):
    item = generate_text(0, 20)
    null_id_item = generate_text(1, 20)
    items = [
        (3, item),
        (2, item.upper()),
        (2, item),
        (None, null_id_item),
        (4, None),
        (5, "too short"),
    ]
    rows = [
        (None, item),
        (None, None),
        (1, ""),
        (1, "too short"),
        (2, null_id_item),
        (2, null_id_item),
    ]
    rows += [(3, f"{generate_text(2, 200_000)} {item}")]
    docs_df = add_conflicting_columns(frame(DOCS_SCHEMA, rows), "contaminated", "leaks")
    result_rows = check_and_drop_conflicting_columns(
        flag_contaminated(docs_df, frame(ITEMS_SCHEMA, items)), "contaminated", "leaks"
    )
    actual = [(row.doc_id, [leak.item_id for leak in row.leaks]) for row in result_rows]
    expected = [
        (None, [2]),
        (None, []),
        (1, []),
        (1, []),
        (2, [None]),
        (2, [None]),
        (3, [2]),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_inputs(frame):
    assert collect_leaks(frame, [generate_text(0, 200)], []) == [[]]
    assert collect_leaks(frame, [], [generate_text(0, 20)]) == []


def test_job_flags_all_sample_copies_and_no_unrelated_documents(spark, sample_dir):
    def read_tokens(table: str) -> list[list[str]]:
        texts = pq.read_table(f"{sample_dir}/{table}.parquet")["text"].to_pylist()
        return [re.findall(r"[^\W_]+", text.lower()) for text in texts]

    def get_ngrams(tokens: list[str], size: int) -> set[tuple]:
        return set(zip(*(tokens[offset:] for offset in range(size))))

    ids = pq.read_table(f"{sample_dir}/documents.parquet")["doc_id"].to_pylist()
    docs = dict(zip(ids, read_tokens("documents")))
    items = read_tokens("benchmark")
    padded_items = [f" {' '.join(item)} " for item in items]
    exact_match_ids = {
        n
        for n, doc in docs.items()
        if any(map(f" {' '.join(doc)} ".count, padded_items))
    }
    item_ngrams = set().union(*(get_ngrams(item, 8) for item in items))
    overlapping_ids = {
        doc_id for doc_id, doc in docs.items() if get_ngrams(doc, 8) & item_ngrams
    }

    flagged = jobs.benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    assert (
        exact_match_ids
        and exact_match_ids <= {row.doc_id for row in flagged} <= overlapping_ids
    )
