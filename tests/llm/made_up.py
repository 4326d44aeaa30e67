"""Helpers for generating synthetic test texts and columns."""

from collections import Counter
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus names that need escaping in Spark.
CONFLICTING_NAMES = (
    "doc",
    "key",
    "found",
    "lines",
    "blocks",
    "page",
    "_given0",
    "a.b",
    "x`y",
)


def words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return [f"w{rng.randrange(50_000)}" for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def apply_random_edits(tokens: list[str], num_edits: int, rng: Random) -> list[str]:
    """Return a copy of `tokens` with `num_edits` random insertions, deletions or substitutions."""
    tokens = list(tokens)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(tokens)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        tokens[pos : pos + num_deleted] = [f"new{rng.randrange(10**6)}"] * num_inserted
    return tokens


def add_conflicting_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Add a constant column for each of `CONFLICTING_NAMES` and the uppercased `result_columns`."""
    names = (*CONFLICTING_NAMES, *map(str.upper, result_columns))
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def check_and_drop_conflicting_columns(df: DataFrame, *result_columns: str) -> list:
    """Collect `df`, asserting that the extra columns are intact or replaced by `result_columns`."""
    assert df.columns[-len(CONFLICTING_NAMES) - len(result_columns) :] == [
        *CONFLICTING_NAMES,
        *result_columns,
    ]
    rows = df.collect()
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_NAMES)
    return rows


def count_row_values(rows, *columns: str) -> Counter:
    """Count the rows for each combination of values in `columns`."""
    return Counter(tuple(row[column] for column in columns) for row in rows)
