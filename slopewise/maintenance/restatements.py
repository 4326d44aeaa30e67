"""Maintain the latest version of each source record across late-arriving and restated loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.snapshot import select_record_per_group
from slopewise.sources.stored import StoredTable


def merge_latest_versions(
    loads_df: DataFrame, table: StoredTable, keys: Sequence[str], load_column: str
) -> None:
    """Merge loads into a table, keeping the entire latest record for each key.

    `first_{load_column}` records when a key was first loaded. The merge takes the latest version
    and the earliest load date, so it is idempotent and independent of load order.
    Only affected partitions are read and rewritten, so the table's partitioning must be
    determined by the keys.
    """
    first_load_column = f"first_{load_column}"
    versions_df = table.with_stored_neighbours(
        loads_df.withColumn(first_load_column, F.col(load_column))
    )
    first_load_agg = {first_load_column: F.min(first_load_column)}
    table.replace_partitions(
        select_record_per_group(
            versions_df, keys, [load_column], "last", **first_load_agg
        )
    )
