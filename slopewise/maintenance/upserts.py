"""Merge-on-read upserts that write only the changed rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.joins import null_safe_join
from slopewise.operators.snapshot import select_record_per_group
from slopewise.sources.stored import StoredTable

WRITE_NO = "write_no"


class KeyedTable:
    """A stored table with one current row per key. The keys must determine its partitioning.

    Upserts append rows tagged with a write version, and reads deduplicate to the latest row per
    key. Superseded rows are removed the next time their partition is compacted.
    """

    def __init__(self, stored: StoredTable, keys: Sequence[str]) -> None:
        self.stored, self.keys = stored, list(keys)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Return the current rows of the given partitions, or of all partitions by default."""
        return self._current(self.stored.read(partitions))

    def rows_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in `lookup_df`."""
        pruned_df = self.stored.read(self.stored.partitions_of(lookup_df))
        keys_df = lookup_df.select(*self.keys).distinct()
        return self._current(null_safe_join(pruned_df, keys_df, self.keys, "left_semi"))

    def upsert(self, rows: DataFrame, emptied: Iterable[object] = (), **notes) -> None:
        """Insert or replace `rows`, one per key, and drop the partitions in `emptied`."""
        self.stored.append(self._numbered(rows), emptied, compact=self._newest, **notes)

    def overwrite(self, rows: DataFrame, **notes) -> None:
        """Replace the whole table."""
        self.stored.overwrite(self._numbered(rows), **notes)

    def _numbered(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(WRITE_NO, F.lit(self.stored.version + 1))

    def _newest(self, rows: DataFrame) -> DataFrame:
        return select_record_per_group(rows, self.keys, [WRITE_NO], "last").select(
            rows.columns
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        return (rows if self.stored.is_compact() else self._newest(rows)).drop(WRITE_NO)
