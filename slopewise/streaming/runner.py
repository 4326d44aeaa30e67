"""Start streaming queries that process micro-batches with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamRunner:
    """Run streaming queries with shared checkpoint and trigger settings.

    Attributes:
        checkpoint_root: A directory on shared storage. A query restarted with the same directory
            resumes from its checkpoint.
        interval: Trigger interval, such as `"1 hour"`. If unset, the query processes all
            available data and then stops.
    """

    checkpoint_root: str
    interval: str | None = None

    def for_each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch. An interrupted batch is replayed unchanged."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: process_batch(batch_df)
            )
            .option("checkpointLocation", f"{self.checkpoint_root}/{name}")
            .trigger(**trigger)
            .start()
        )
