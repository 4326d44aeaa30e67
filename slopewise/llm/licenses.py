"""Detect licence text in documents with a generalised suffix automaton.

A single automaton indexes the words of all templates. Streaming a text through it gives the longest
template match (a run of words) ending at each position. Long runs that appear in the same order in
the text and in a template are chained into a span, which tolerates substituted names and small
edits. The cost per word is independent of the number of templates, and no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.llm.frames import (
    make_rowwise_udf,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from slopewise.llm.license_texts import TEMPLATES
from slopewise.llm.suffix_automaton import SuffixAutomaton

# Lower-cases A-Z in UTF-8 and replaces non-alphanumeric ASCII characters with spaces.
WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

SPANS_SCHEMA = "array<struct<first_word int, end_word int, label string, template int, coverage double>>"


class Span(NamedTuple):
    """Word range [`first_word`, `end_word`) that matches a `coverage` fraction of a template."""

    first_word: int
    end_word: int
    label: str
    template: int
    coverage: float


class MatchChain(NamedTuple):
    """Chain of runs matching `covered` words of a template.

    `end` and `template_end` are the exclusive end offsets in the text and the template.
    """

    covered: int
    first_word: int
    end: int
    template_end: int


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, text_column: str = "text"
) -> DataFrame:
    """Scan each full text for licences and add `n_words`, `spans`, `labels` and `score`.

    Words are sequences of ASCII letters, digits and any non-ASCII characters, indexed from 0. Spans
    are in text order, labels are distinct and sorted, and the score is the maximum coverage. A null
    or empty text has no words, no spans and a score of 0. All rows are preserved, including
    duplicates. Existing columns with the same names as the output columns are overwritten.
    """
    scanner = scanner or LicenseScanner()
    scan_udf = make_rowwise_udf(
        docs.sparkSession, scanner.scan, f"n_words bigint, spans {SPANS_SCHEMA}"
    )
    spans = F.col("found.spans")
    return restore_columns(
        stash_columns(docs, found=scan_udf(text_or_empty(text_column))),
        docs,
        n_words=F.col("found.n_words"),
        spans=spans,
        labels=F.sort_array(F.array_distinct(spans["label"])),
        score=F.coalesce(F.array_max(spans["coverage"]), F.lit(0.0)),
    )


def tokenize_words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_TRANSLATION_TABLE).split()


class LicenseScanner:
    """Matches text against `templates`, given as (label, text) pairs and indexed from 0.

    Every exact template match produces a span. Approximate matches are chains of runs of at least
    `min_run` words, at most `max_gap` words apart, that cover at least `min_coverage` of a template.
    When chains overlap, as they do for related licences, only the best match is kept.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_run: int = 4,
        max_gap: int = 12,
        min_coverage: float = 0.7,
    ) -> None:
        self.labels = [label for label, _ in templates]
        self.words = [tokenize_words(text) for _, text in templates]
        if not self.words or not all(self.words):
            raise ValueError("there must be templates, and each must have a word")
        self.min_run = min_run
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self._automaton = SuffixAutomaton(self.words)
        self._completed = self._completed_templates()
        self._min_length = min(min_run, *map(len, self.words))

    def scan(self, text: str) -> tuple[int, list[Span]]:
        """Return the word count and the matched spans in text order."""
        words = tokenize_words(text)
        matches = list(self._automaton.matching_statistics(words, self._min_length))
        return len(words), sorted(
            {*self._verbatim_spans(matches), *self._chained_spans(matches)}
        )

    def _completed_templates(self) -> list[list[int]]:
        """Return, for each state, the templates that are a suffix of its longest run."""
        automaton = self._automaton
        completed: list[list[int]] = [[] for _ in automaton.longest]
        for state in sorted(
            range(1, len(completed)), key=automaton.longest.__getitem__
        ):
            length = automaton.longest[state]
            exact_matches = [
                n
                for n, end in automaton.ends[state]
                if end == length == len(self.words[n])
            ]
            completed[state] = exact_matches + completed[automaton.link[state]]
        return completed

    def _verbatim_spans(
        self, matches: Iterable[tuple[int, int, int]]
    ) -> Iterator[Span]:
        for end, length, state in matches:
            for template in self._completed[state]:
                if (template_length := len(self.words[template])) <= length:
                    yield Span(
                        end - template_length, end, self.labels[template], template, 1.0
                    )

    def _chained_spans(self, matches: Sequence[tuple[int, int, int]]) -> Iterator[Span]:
        candidates = []
        for template, runs in self._runs_by_template(matches).items():
            template_length = len(self.words[template])
            for chain in self._chains(runs):
                if chain.covered >= self.min_coverage * template_length:
                    label = self.labels[template]
                    coverage = chain.covered / template_length
                    span = Span(chain.first_word, chain.end, label, template, coverage)
                    candidates.append((-chain.covered, -coverage, span))
        covered_positions: set[int] = set()
        for *_, span in sorted(candidates):
            if covered_positions.isdisjoint(
                positions := range(span.first_word, span.end_word)
            ):
                covered_positions.update(positions)
                yield span

    def _runs_by_template(
        self, matches: Sequence[tuple[int, int, int]]
    ) -> dict[int, list[MatchChain]]:
        """Group all occurrences of maximal matches of at least `min_run` words by template.

        Templates too short to hold two runs are skipped, since they must match exactly.
        """
        runs = defaultdict(list)
        non_maximal = {(end - 1, length - 1) for end, length, _ in matches}
        for end, length, state in matches:
            if length >= self.min_run and (end, length) not in non_maximal:
                for template, template_end in self._automaton.ends[state]:
                    if len(self.words[template]) >= 2 * self.min_run:
                        runs[template].append(
                            MatchChain(length, end - length, end, template_end)
                        )
        return runs

    def _chains(self, runs: Iterable[MatchChain]) -> Iterator[MatchChain]:
        """Yield the best chain ending at each run, given one template's runs in text order."""
        active_chains: deque[MatchChain] = deque()
        for run in runs:
            while (
                active_chains and active_chains[0].end < run.first_word - self.max_gap
            ):
                active_chains.popleft()
            best = run
            for chain in active_chains:
                template_delta = run.template_end - chain.template_end
                if 0 < template_delta <= run.covered + self.max_gap:
                    covered = chain.covered + min(
                        run.covered, template_delta, run.end - chain.end
                    )
                    best = max(
                        best, run._replace(covered=covered, first_word=chain.first_word)
                    )
            active_chains.append(best)
            yield best
