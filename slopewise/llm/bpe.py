"""Byte-level BPE encoding and decoding with the vocabulary of a `tokenizers` JSON file.

Both operations are row-wise and require no shuffle.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from slopewise.llm.frames import (
    make_rowwise_udf,
    restore_columns,
    stash_columns,
    text_or_empty,
)

TOKENIZER_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Maximum number of encoded pre-tokens in each task's LRU cache.
PRETOKEN_CACHE_SIZE = 2**18

# Sentinel for a symbol merged into its left neighbour, and for both ends of a pre-token.
NO_SYMBOL = -1


class MergeTable(NamedTuple):
    """BPE merges: `ranks[left][right]` is a pair's 1-based rank, `results[rank]` its merged id."""

    ranks: Sequence[dict[int, int]]
    results: Sequence[int]

    @classmethod
    def of(cls, model: dict) -> MergeTable:
        vocabulary = model["vocab"]
        merged_ids = [NO_SYMBOL]
        # The extra last entry is for NO_SYMBOL (index -1), which has no merges.
        ranks: list[dict[int, int]] = [{} for _ in range(max(vocabulary.values()) + 2)]
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            ranks[vocabulary[left]][vocabulary[right]] = len(merged_ids)
            merged_ids.append(vocabulary[left + right])
        return cls(ranks, merged_ids)


def load_default_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load `TOKENIZER_FILE` from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return BytePairTokenizer.from_file(Path(tokenizer_dir) / TOKENIZER_FILE)


def encode_texts(
    df: DataFrame,
    tokenizer: BytePairTokenizer,
    text_column: str = "text",
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each text into `token_ids` without truncation. Null or empty text yields no tokens.

    `round_trip` also adds `decoded`, as `decode_tokens` would, but in the same Python worker.
    All rows are preserved, including duplicates. Input columns with an output's name are replaced.
    """

    def encode_row(text: str) -> tuple[np.ndarray, str | None]:
        ids = tokenizer.encode(text)
        return ids, tokenizer.decode(ids) if round_trip else None

    encode_udf = make_rowwise_udf(
        df.sparkSession, encode_row, "token_ids array<int>, decoded string"
    )
    encoded_df = stash_columns(df, both=encode_udf(text_or_empty(text_column))).select(
        "*", "both.*"
    )
    return restore_columns(
        encoded_df, df, "token_ids", *(["decoded"] if round_trip else [])
    )


def decode_tokens(
    df: DataFrame, tokenizer: BytePairTokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids, including special tokens, into a `decoded` column.

    A null array yields an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. All rows are preserved, and an existing `decoded` column is replaced.
    """
    decode_udf = make_rowwise_udf(df.sparkSession, tokenizer.decode, "string")
    ids = F.coalesce(ids_column, F.array().cast("array<int>"))
    return restore_columns(stash_columns(df, decoded=decode_udf(ids)), df, "decoded")


class BytePairTokenizer:
    """A byte-level BPE tokenizer built from a JSON definition.

    Only the JSON string is serialized to tasks. The much larger lookup tables are built lazily.
    """

    def __init__(self, tokenizer_json: str) -> None:
        definition = json.loads(tokenizer_json)
        _require_byte_level(definition)
        self._content = tokenizer_json
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairTokenizer:
        """Load a tokenizer from a JSON file. Only the calling process needs access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Added tokens in the text map directly to their ids."""
        packed_ids = []
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                packed_ids.append(array("i", [self._added[segment]]).tobytes())
            else:
                packed_ids.extend(map(self._cached_piece, _pieces(segment)))
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Concatenate the bytes of each token and decode them as UTF-8, skipping unknown ids."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))].astype(np.intp)
        return b"".join(self._spellings[valid_ids].tolist()).decode(errors="replace")

    def __reduce__(self) -> tuple:
        return type(self), (self._content,)

    @cached_property
    def _spellings(self) -> np.ndarray:
        char_to_byte = {
            character: byte for byte, character in enumerate(_byte_alphabet())
        }
        vocabulary = json.loads(self._content)["model"]["vocab"] | self._added
        id_to_bytes = np.full(max(vocabulary.values()) + 1, b"", object)
        for token, token_id in vocabulary.items():
            is_added = token in self._added
            id_to_bytes[token_id] = (
                token.encode() if is_added else bytes(map(char_to_byte.get, token))
            )
        return id_to_bytes

    @cached_property
    def _cached_piece(self) -> Callable[[str], bytes]:
        model = json.loads(self._content)["model"]
        byte_ids = list(map(model["vocab"].get, _byte_alphabet()))
        merges = MergeTable.of(model)

        @lru_cache(PRETOKEN_CACHE_SIZE)
        def encode_pretoken(pretoken: str) -> bytes:
            return array(
                "i", merge([byte_ids[byte] for byte in pretoken.encode()], merges)
            ).tobytes()

        return encode_pretoken


def merge(tokens: Sequence[int], merges: MergeTable) -> list[int]:
    """Apply all BPE merges in O(n log n), lowest rank first, breaking ties left to right.

    Symbols form a doubly linked list, and a min-heap holds candidate merges. A heap entry is
    skipped as stale if the pair at its position has changed since it was pushed.
    """
    ranks, merged_ids = merges
    symbols = [NO_SYMBOL, *tokens, NO_SYMBOL]
    prev_links = [*range(-1, len(tokens) + 1)]
    next_links = [*range(1, len(tokens) + 3)]
    heap = [
        (rank, left)
        for left in range(1, len(tokens))
        if (rank := ranks[symbols[left]].get(symbols[left + 1]))
    ]
    heapq.heapify(heap)
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_links[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        merged_id = merged_ids[rank]
        prev_index = prev_links[left]
        next_index = next_links[right]
        symbols[left], symbols[right] = merged_id, NO_SYMBOL
        next_links[left], prev_links[next_index] = next_index, left
        if rank := ranks[symbols[prev_index]].get(merged_id):
            heapq.heappush(heap, (rank, prev_index))
        if rank := ranks[merged_id].get(symbols[next_index]):
            heapq.heappush(heap, (rank, left))
    return [symbol for symbol in symbols if symbol != NO_SYMBOL]


def _pieces(text: str) -> list[str]:
    if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
        return PRETOKENIZE_PATTERN.findall(text, concurrent=False)
    # Libraries disagree on which recently assigned code points are letters, so defer to the
    # slower `tokenizers` pre-tokenizer.
    pretokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pretokens]


def _byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: unchanged if visible, else the next unused code point."""
    unused_code_points = count(256)
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else chr(next(unused_code_points))
        for c in characters
    ]


def _require_byte_level(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE tokenizers are supported")
    options = {
        "normalizer": definition["normalizer"],
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "use_regex=false": not pre_tokenizer.get("use_regex", True),
    }
    for name in (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ):
        options[name] = model.get(name)
    for name in ("single_word", "lstrip", "rstrip"):
        options[name] = any(token.get(name) for token in definition["added_tokens"])
    if unsupported := [name for name, is_set in options.items() if is_set]:
        raise ValueError(
            f"the tokenizer uses options that are not supported: {unsupported}"
        )
