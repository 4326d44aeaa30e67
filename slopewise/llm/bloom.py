"""A blocked Bloom filter built from DataFrame operations, and joins that use it as a prefilter.

A key's first hash selects a block of eight 64-bit words, and its second selects one bit per word.
The filter is a table with one row per block, so a membership test takes a single lookup.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.sources.workspace import stage_to_parquet

WORDS = tuple(f"_word{i}" for i in range(8))

# 16 bits per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

# Cap the filter at 32 MiB because it is broadcast. Exceeding 16 million keys only raises the
# false positive rate.
MAX_BLOCKS = 2**19


class BloomFilter:
    """A Bloom filter over the `key` column of `keys_df`."""

    def __init__(
        self, keys_df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> None:
        self.key = key
        self.block_count = min(
            max(ceil(keys_df.count() / KEYS_PER_BLOCK), 1), max_blocks
        )
        one = F.lit(1).cast("long")
        words = (
            F.bit_or(F.call_function("shiftleft", one, _bit_position(w))).alias(w)
            for w in WORDS
        )
        self.blocks = (
            self._hashed(keys_df).groupBy(F.col("_block").alias("_number")).agg(*words)
        )

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives, without shuffling `df`."""
        all_bits_set = reduce(
            and_, (F.getbit(word, _bit_position(word)) == 1 for word in WORDS)
        )
        join_condition = (F.col("_block") == F.col("_number")) & all_bits_set
        candidates = self._hashed(df).join(
            F.broadcast(self.blocks), join_condition, "left_semi"
        )
        return candidates.drop("_block", "_bits")

    def _hashed(self, df: DataFrame) -> DataFrame:
        block_index = F.pmod(F.xxhash64(self.key), F.lit(self.block_count))
        return df.withColumns(
            {"_block": block_index, "_bits": F.xxhash64(F.lit(1), self.key)}
        )


def lookup_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Join one row of `df` to each key in `keys_df`, dropping most non-matches before shuffling."""
    keys_df = stage_to_parquet(keys_df, "wanted-keys")
    return (
        BloomFilter(keys_df, key)
        .possible_hits(df)
        .dropDuplicates([key])
        .join(keys_df, key)
    )


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate key. For nearly all other rows, only the key is shuffled."""
    duplicate_keys = stage_to_parquet(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key), "shared-keys"
    )
    return BloomFilter(duplicate_keys, key).possible_hits(df).join(duplicate_keys, key)


def _bit_position(word: str) -> Column:
    """Return a key's bit position within the given word of its block."""
    return (
        F.shiftrightunsigned("_bits", 6 * WORDS.index(word)).bitwiseAND(63).cast("int")
    )
