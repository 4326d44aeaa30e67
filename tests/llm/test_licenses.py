import pytest
from hypothesis import given
from hypothesis import strategies as st

from slopewise.llm import jobs, jobs_sql
from slopewise.llm.license_texts import NOTICES
from slopewise.llm.licenses import LicenseScanner, scan_licenses, tokenize_words
from slopewise.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_matches_sql
from tests.llm.made_up import (
    DOCS_SCHEMA,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

SCANNER = LicenseScanner()
RESULT_COLUMNS = ("n_words", "spans", "labels", "score")

EDGE_CASE_TEXTS = [
    None,
    "",
    "?!",
    "UNDER the_MIT\nlicense; cc cc by-nc by nc, under the under the mit license",
    "under the apache license version 2.0 and CC-BY-NC",
    "under\xa0the mit license, under the mİt license, under the mit licenses, écc by nc",
    "cc by nc " * 5_000,
]


@given(st.lists(st.text("abc", min_size=1), min_size=1, max_size=4), st.text("abcd"))
def test_matching_statistics_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    expected = []
    for end in range(1, len(text) + 1):
        suffixes = (text[start:end] for start in range(end))
        if longest_match := next(
            (s for s in suffixes if any(s in sequence for sequence in sequences)), None
        ):
            end_positions = [
                (sequence_id, pos)
                for sequence_id, sequence in enumerate(sequences)
                for pos in range(len(sequence) + 1)
                if sequence[:pos].endswith(longest_match)
            ]
            expected.append((end, len(longest_match), end_positions))
    actual = automaton.matching_statistics(text)
    assert [
        (end, length, automaton.ends[state]) for end, length, state in actual
    ] == expected


@pytest.mark.parametrize(
    ("label", "notice"), NOTICES, ids=[label for label, _ in NOTICES]
)
def test_edited_notice_matches_as_single_span_with_correct_label(label, notice):
    tokens = [word.decode() for word in tokenize_words(notice)]
    tokens[7:8] = ["Example", "Widgets", "Ltd"]
    _, spans = SCANNER.scan(
        f"{generate_text(1, 30)} {' '.join(tokens)} {generate_text(2, 30)}"
    )
    [span] = (span for span in spans if span.coverage < 1)
    assert span[:3] == (30, 30 + len(tokens), label)
    assert span.coverage == (len(tokens) - 3) / (len(tokens) - 2)


def test_distant_or_reordered_fragments_do_not_match():
    scanner = LicenseScanner([("own", generate_text(0, 30))])
    tokens = generate_text(0, 30).split()
    fragments = [" ".join(tokens[start : start + 10]) for start in (0, 10, 20)]
    assert scanner.scan(f" {generate_text(1, 5)} ".join(fragments))[1] == [
        (0, 40, "own", 0, 1.0)
    ]
    assert scanner.scan(f" {generate_text(1, 50)} ".join(fragments))[1] == []
    assert scanner.scan(" ".join(reversed(fragments)))[1] == []


def test_handles_edge_case_rows(frame):
    rows = [
        (None, None),
        (1, ""),
        *[(2, f"{generate_text(0, 100_000)} All rights reserved.")] * 2,
    ]
    scanned = check_and_drop_conflicting_columns(
        scan_licenses(
            add_conflicting_columns(frame(DOCS_SCHEMA, rows), *RESULT_COLUMNS)
        ),
        *RESULT_COLUMNS,
    )
    assert [(row.n_words, row.labels, row.score) for row in scanned] == [
        *[(0, [], 0)] * 2,
        *[(100_003, ["all-rights-reserved"], 1)] * 2,
    ]


def test_job_matches_sql(spark, sample_dir, write_tables):
    edge_case_dir = write_tables(
        documents=[{"doc_id": n, "text": t} for n, t in enumerate(EDGE_CASE_TEXTS)]
    )
    for data_dir in (sample_dir, edge_case_dir, write_tables(documents=[])):
        findings_df = jobs.license_findings(spark, data_dir).drop(
            "labels", "score", "spans"
        )
        assert_matches_sql(findings_df, jobs_sql.LICENSE_PHRASES, data_dir)
