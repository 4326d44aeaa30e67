"""Separate a message's original content from quoted text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

QUOTE_MARKS = re.compile(r"(?: {0,3}>)*")
CODE_FENCE = re.compile(r" {0,3}(```|~~~)")
# Matches the attribution line before a quote, in English, German, French and Spanish.
ATTRIBUTION = re.compile(
    r"\b(wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,100}:\s*\Z"
)
SENTENCE_END = re.compile(r"(?<=[.!?。！？])\s+")
WORD = re.compile(r"\w+")


class Passage(NamedTuple):
    """Quote depth, hash and word count of a normalised passage. Level 0 is unquoted text."""

    level: int
    key: int
    words: int


def own_text(text: str) -> str:
    """Return the message with quotes, attribution lines and leftover blank lines removed."""
    lines = _parse_quote_levels(text)
    if not any(level for level, _ in lines):
        return text
    unquoted_groups = (
        group for level, group in groupby(lines, lambda line: line[0]) if level == 0
    )
    parts = (
        "\n".join(line for _, line in group).strip("\r\n") for group in unquoted_groups
    )
    return "\n\n".join(part for part in parts if part.strip())


def extract_passages(text: str) -> list[Passage]:
    """Extract the lines and sentences at each quote level, deduplicated by case-folded words.

    Sentences still match when a client rewraps quoted lines, and lines still match when a quote is
    truncated mid-sentence.
    """
    passages = set()
    for level, segments in _split_lines_and_sentences(text):
        for words in filter(
            None, (WORD.findall(segment.casefold()) for segment in segments)
        ):
            passages.add(
                Passage(
                    level, xxh3_64_intdigest(" ".join(words).encode()) >> 1, len(words)
                )
            )
    return sorted(passages)


def _split_lines_and_sentences(text: str) -> Iterator[tuple[int, list[str]]]:
    paragraphs = groupby(
        _parse_quote_levels(text), lambda line: (line[0], bool(line[1].strip()))
    )
    for (level, _), paragraph in paragraphs:
        lines = [line for _, line in paragraph]
        yield level, lines + SENTENCE_END.split(" ".join(lines))


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and content, with attribution lines blanked.

    A `>` inside a fenced code block is not treated as a quote marker.
    """
    lines: list[tuple[int, str]] = []
    in_code_block, last_nonblank_index = False, None
    for line in text.split("\n"):
        quote_prefix = "" if in_code_block else QUOTE_MARKS.match(line)[0]
        level = quote_prefix.count(">")
        content = line[len(quote_prefix) :]
        in_code_block ^= bool(CODE_FENCE.match(line))
        if content.strip():
            if last_nonblank_index is not None:
                last_level, last_content = lines[last_nonblank_index]
                if last_level < level and ATTRIBUTION.search(last_content):
                    lines[last_nonblank_index] = (last_level, "")
            last_nonblank_index = len(lines)
        lines.append((level, content))
    return lines
