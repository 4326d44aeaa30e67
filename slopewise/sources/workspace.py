"""Stage intermediate data on shared storage so that it survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="slopewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging directory path on shared storage."""
    return f"{get_checkpoint_root(spark)}/slopewise/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def stage_to_parquet(frame: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write a DataFrame to a new staging directory with the writer `options` and read it back.

    Like a checkpoint, the result survives executor loss. Parquet is also several times
    smaller, supports column pruning, and gives the optimizer size statistics.
    """
    spark = frame.sparkSession
    path = new_workspace(spark, prefix)
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lost partitions are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
