"""Shared helpers for corpus operators: document keys, column pass-through and Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Return a struct that identifies a document and sorts by `id` (nulls last), then text hash.

    The struct is never null, so it is a safe join key even with missing or duplicate ids. Rows
    with the same id and text are treated as one document.
    """
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def stash_columns(rows: DataFrame, /, **inputs: Column) -> DataFrame:
    """Add `inputs` to `rows`, giving the original columns temporary names to avoid collisions."""
    temp_names = (f"_given{position}" for position in range(len(rows.columns)))
    return rows.select("*", *inputs.values()).toDF(*temp_names, *inputs)


def restore_columns(
    stashed_df: DataFrame, rows: DataFrame, /, *columns: str, **results: Column
) -> DataFrame:
    """Restore the columns of `rows` renamed by `stash_columns`, then append `columns` and `results`.

    An original column is dropped if an appended column has the same name (case-insensitive).
    """
    output_names = {name.lower() for name in (*columns, *results)}
    original_names = {
        f"_given{position}": name
        for position, name in enumerate(rows.columns)
        if name.lower() not in output_names
    }
    selected_df = stashed_df.select(*original_names, *columns, *results.values())
    return selected_df.toDF(*original_names.values(), *columns, *results)


def make_rowwise_udf(
    spark: SparkSession, function: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `function` on each row, passing arrays as NumPy arrays.

    If the session has no Arrow batch byte limit, this sets it to `BATCH_BYTES` for the rest of the
    session, so that worker memory does not grow with the number of consecutive long texts.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(function, *map(python_values, columns))), arrow_type)

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and run it twice.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()


def python_values(column: pa.Array) -> Iterable:
    """Return a column's values, replacing invalid UTF-8 (which Spark strings allow) with U+FFFD."""
    if pa.types.is_string(column.type):
        return (
            raw.decode(errors="replace")
            for raw in python_values(column.cast(pa.binary()))
        )
    return column.to_numpy(zero_copy_only=False)
