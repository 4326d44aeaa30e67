"""Partitioned Parquet tables with atomic, crash-safe updates.

Overwriting a Parquet partition with rows read from that same partition loses data if the job
fails mid-write. Instead, each write goes to a new directory and is committed by a small manifest
listing the table's directories. Uncommitted writes are invisible and can safely be retried.

    <path>/data/<write id>/part=<partition>/*.parquet
    <path>/versions/<number>.json

Concurrent writers are not supported. This module never deletes files; see `obsolete_folders`.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slopewise.operators.joins import null_safe_join
from slopewise.sources.files import VersionedJsonStore, list_folder

log = logging.getLogger(__name__)

DEFAULT_PARTITION = "all"

# Maximum number of directories per partition before an append triggers compaction.
MAX_FOLDERS = 16


def by_month(column: str) -> str:
    """Partition by the calendar month of a date or timestamp column."""
    return f"trunc(`{column}`, 'MM')"


def by_week(column: str) -> str:
    """Partition by the week (starting Monday) of a date or timestamp column."""
    return f"trunc(`{column}`, 'WEEK')"


class StoredTable:
    """A table at `path`, partitioned by a date or integer.

    `partition_by` is SQL text, because it is stored with the table and checked at every write.
    Every write takes `notes`: JSON values, such as how far a job has come, that become visible
    together with the rows.

    `rebalance` spends a shuffle to get few files per partition, yet splits a large partition over
    many tasks. Without it, each task writes a file for every partition that it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.rebalance = rebalance
        self._versions = VersionedJsonStore(spark, f"{self.path}/versions")

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._versions.latest()

    def exists(self) -> bool:
        return self.version > 0

    def notes(self) -> dict:
        return self._state()["notes"]

    def partitions(self) -> list[str]:
        return sorted(self._state()["folders"])

    def is_compact(self) -> bool:
        """Return whether each partition is stored in a single directory."""
        return all(len(folders) == 1 for folders in self._state()["folders"].values())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        if self.partition_by is None:
            return [DEFAULT_PARTITION]
        return rows.select(F.collect_set(self._partition())).first()[0]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later writes."""
        manifest = self._state()
        if manifest["version"] == 0:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        folders = manifest["folders"]
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            f"{self.path}/data/{folder}/part={name}"
            for name in sorted(
                folders if partitions is None else set(map(str, partitions))
            )
            for folder in folders.get(name, ())
        ]
        if not paths:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns)
        return self.spark.read.schema(schema).parquet(*paths)

    def lacking(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys do not yet exist in their target partition."""
        if not self.exists():
            return rows
        return null_safe_join(
            rows, self.read(self.partitions_of(rows)).select(*keys), keys, "left_anti"
        )

    def with_stored_neighbours(self, rows: DataFrame) -> DataFrame:
        """Union `rows` with all existing rows in the same partitions, as input to a merge."""
        return (
            rows.unionByName(self.read(self.partitions_of(rows)))
            if self.exists()
            else rows
        )

    def overwrite(self, rows: DataFrame, **notes) -> None:
        """Replace the whole table."""
        self.replace_partitions(rows, self.partitions(), **notes)

    def replace_partitions(
        self, rows: DataFrame, emptied: Iterable[object] = (), **notes
    ) -> None:
        """Drop the partitions in `emptied` and overwrite those present in `rows`."""
        manifest = self._state()
        retained = _exclude_partitions(manifest["folders"], emptied)
        self._check_fit(rows, manifest, keeps_rows=bool(retained))
        self._commit(manifest, rows, retained | self._write(rows), notes)

    def append(
        self,
        rows: DataFrame,
        emptied: Iterable[object] = (),
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        **notes,
    ) -> None:
        """Append rows after dropping the partitions in `emptied`.

        Only partitions fragmented by repeated appends are rewritten, with `compact` applied.
        """
        manifest = self._state()
        retained = _exclude_partitions(manifest["folders"], emptied)
        self._check_fit(rows, manifest, keeps_rows=bool(retained))
        reused = {
            name: write_ids
            for name, write_ids in retained.items()
            if len(write_ids) < MAX_FOLDERS
        }
        if fragmented := retained.keys() - reused.keys():
            rows = compact(rows.unionByName(self.read(fragmented)))
        updated = {
            name: reused.get(name, []) + write_ids
            for name, write_ids in self._write(rows).items()
        }
        self._commit(manifest, rows, reused | updated, notes)

    def note(self, **notes) -> None:
        """Commit a metadata-only update to the notes of an existing table."""
        manifest = self._state()
        self._commit(manifest, self.read(()), manifest["folders"], notes)

    def insert_missing(self, rows: DataFrame, keys: Sequence[str], **notes) -> None:
        """Idempotently append the rows whose keys are not yet stored; see `lacking`."""
        self.append(self.lacking(rows, keys), **notes)

    def obsolete_folders(self) -> list[str]:
        """Return the directories that the current version does not reference.

        A retention job can delete them when no writer or reader of an older version is active.
        """
        folders = self._state()["folders"]
        referenced = {
            f"{folder}/part={name}" for name in folders for folder in folders[name]
        }
        data_dir = f"{self.path}/data"
        written = {
            f"{folder}/part={name}"
            for folder in list_folder(self.spark, data_dir)
            for name in self._partitions_in(folder)
        }
        return [f"{data_dir}/{partition}" for partition in sorted(written - referenced)]

    def _state(self) -> dict:
        if version := self.version:
            return json.loads(self._versions.read(version))
        return {
            "version": 0,
            "partition_by": self.partition_by,
            "folders": {},
            "notes": {},
        }

    def _partition(self) -> Column:
        if self.partition_by is None:
            return F.lit(DEFAULT_PARTITION)
        return F.coalesce(F.expr(self.partition_by).cast("string"), F.lit("null"))

    def _partitions_in(self, folder: str) -> list[str]:
        names = list_folder(self.spark, f"{self.path}/data/{folder}")
        return [
            name.removeprefix("part=") for name in names if name.startswith("part=")
        ]

    def _check_fit(self, rows: DataFrame, manifest: dict, keeps_rows: bool) -> None:
        if manifest["partition_by"] != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {manifest['partition_by']}"
            )
        if keeps_rows:
            stored_schema = StructType.fromJson(manifest["schema"]).simpleString()
            if rows.schema.simpleString() != stored_schema:
                raise ValueError(f"{self.path} has other columns: {stored_schema}")

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        write_id = uuid.uuid4().hex
        output_df = rows.select("*", self._partition().alias("part"))
        if self.rebalance and self.partition_by is not None:
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(f"{self.path}/data/{write_id}")
        return {name: [write_id] for name in self._partitions_in(write_id)}

    def _commit(
        self, manifest: dict, rows: DataFrame, folders: dict, notes: dict
    ) -> None:
        manifest = manifest | {
            "version": manifest["version"] + 1,
            "schema": rows.schema.jsonValue(),
            "folders": folders,
            "notes": manifest["notes"] | notes,
        }
        self._versions.publish(manifest["version"], json.dumps(manifest))
        log.info("Stored version %d of %s", manifest["version"], self.path)


def _exclude_partitions(
    folders: dict[str, list[str]], partitions: Iterable[object]
) -> dict[str, list[str]]:
    excluded = set(map(str, partitions))
    return {
        name: write_ids for name, write_ids in folders.items() if name not in excluded
    }
