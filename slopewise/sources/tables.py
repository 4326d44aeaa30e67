"""Read source tables, each stored as a `<name>.parquet` file or directory in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slopewise.sources.files import file_size

# Parquet's default row group size. A smaller file is most likely read by a single task.
ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for compute-heavy work, repartitioning a few small files across all cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) < parallelism and all(
        file_size(spark, uri) < ROW_GROUP_BYTES for uri in files
    ):
        return df.repartition(parallelism)
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, with up to `files_per_batch` new files per micro-batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob; the braces turn the path into a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
