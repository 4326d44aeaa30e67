"""Incremental exact deduplication against all previously ingested batches.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest. Each batch is
reduced to one row per digest, and a sort-merge anti-join finds the new digests to append. Only the
batch's digests are shuffled, not its texts or the index.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.frames import (
    document_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from slopewise.sources.files import VersionedJsonStore
from slopewise.sources.workspace import stage_to_parquet

# ASCII whitespace, which is ignored when comparing texts.
WHITE_SPACE = " \t\n\x0b\x0c\r"


class DigestIndex:
    """A persistent digest index stored at `path` and reusable across Spark sessions.

    `buckets` applies only when the index is created, and defaults to the session's number of
    shuffle partitions. It sets the number of tasks that read the index, so choose it for the
    index's eventual size. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._layout = VersionedJsonStore(spark, f"{self.path}/layout")
        self._table = (
            f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"
        )

    def add(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add a batch to the index and return a deduplication result for each row.

        Texts are duplicates if they are identical after removing `WHITE_SPACE`; null is treated as
        empty. A document already in the index takes precedence. Within a batch, the document with
        the most code points is retained, with ties going to the smallest id, nulls last.

        The result contains the id, the `keep_id` of the retained document, the `group_size` within
        this batch, `kept` and `text_sha256`; other input columns are not read. Rows with the same
        id and text each count toward the group size and get the same result. The operation is
        idempotent: re-adding a batch, even after an interruption, returns the same results and
        leaves the index unchanged.
        """
        return self._decide(docs, id_column, text_column).select(
            F.col("doc.id").alias(id_column),
            F.col("keeper.id").alias("keep_id"),
            "group_size",
            (F.col("doc") == F.col("keeper")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def add_and_keep(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Like `add`, but return one row per retained document with all its input columns."""
        retained = self._decide(docs, id_column, text_column).filter(
            F.col("doc") == F.col("keeper")
        )
        keyed_docs = stash_columns(
            docs, doc=document_key(id_column, text_column)
        ).dropDuplicates(["doc"])
        return restore_columns(
            keyed_docs.join(retained.select("doc").distinct(), "doc"), docs
        )

    def copy_to(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Copy all entries to the index at `path` and return it, leaving this index unchanged.

        Each batch adds a file to every bucket. Copying to a new index compacts each bucket into a
        single sorted file, and can increase the number of `buckets`. Rerunning the copy, even
        after an interruption, appends only the missing entries.
        """
        target = DigestIndex(
            self.spark, path, buckets or self._stored_layout()["buckets"]
        )
        target._append(self.entries())
        return target

    def entries(self) -> DataFrame:
        """Return every `digest` in the index with the key of its retained document (`keeper`)."""
        layout = self._stored_layout()
        location = f"{self.path}/entries".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({layout['columns']}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {layout['buckets']} BUCKETS "
            f"LOCATION '{location}'"
        )
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def lacking(self, entries: DataFrame) -> DataFrame:
        """Return the `entries` whose digest is not in the index, partitioned to match its buckets."""
        repartitioned = entries.repartition(self._stored_layout()["buckets"], "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", "left_anti")

    def _stored_layout(self) -> dict:
        return json.loads(self._layout.read(1))

    def _decide(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        text = text_or_empty(text_column)
        fingerprints = docs.select(
            document_key(id_column, text_column).alias("doc"),
            F.length(text).alias("length"),
            _digest(text).alias("digest"),
        )
        fingerprints = stage_to_parquet(fingerprints, "digests")
        best_doc = F.min(F.struct(-F.col("length"), "doc"))["doc"]
        group_size = F.count("*").alias("group_size")
        groups = stage_to_parquet(
            fingerprints.groupBy("digest").agg(best_doc.alias("keeper"), group_size),
            "copies",
        )
        self._append(groups.select("digest", "keeper"))

        resolved_groups = groups.drop("keeper").join(
            self.entries().hint("merge"), "digest"
        )
        return fingerprints.join(stage_to_parquet(resolved_groups, "keepers"), "digest")

    def _append(self, entries: DataFrame) -> None:
        if self._layout.latest() == 0:
            layout = {"buckets": self._buckets, "columns": entries.schema.toDDL()}
            self._layout.publish(1, json.dumps(layout))
        self.lacking(entries).write.insertInto(self._table)


def _digest(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return F.unhex(F.sha2(text, 256))
