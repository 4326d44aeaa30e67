"""Deduplicate events so each is aggregated exactly once, however late a duplicate arrives."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slopewise.sources.stored import StoredTable, by_week
from slopewise.sources.workspace import cached


class Ledger:
    """Track the IDs of events already aggregated into one table, partitioned by arrival week.

    A duplicate has the same arrival time as its original, so a batch is checked only against its
    own weekly partitions (usually the current one), however long the stream has been running.
    """

    def __init__(
        self, spark: SparkSession, path: str, id_column: str, time_column: str
    ) -> None:
        self._ids = StoredTable(spark, path, by_week(time_column))
        self._id_column = id_column
        self._time_column = time_column

    def count_once(
        self,
        events: DataFrame,
        target: StoredTable,
        merge_events: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Pass unseen events to `merge_events` and write the partitions it returns to `target`.

        The target is committed first, tagged with the ledger version that will record its events.
        If the job fails between the commits, the tag prevents double counting on replay.
        """
        next_version = self._ids.version + 1
        # Duplicates are identical rows, so distinct() lets each task drop its own by hashing.
        with cached(
            self._ids.lacking(events.distinct(), [self._id_column])
        ) as new_events:
            if target.notes().get("ledger_version") != next_version:
                target.replace_partitions(
                    merge_events(new_events), ledger_version=next_version
                )
            self._ids.append(new_events.select(self._id_column, self._time_column))
