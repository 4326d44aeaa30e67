"""Null-safe joins and salting for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_key{i}" for i, key in enumerate(keys)}
    condition = reduce(
        and_, (F.equal_null(key, alias) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str,
) -> DataFrame:
    """Join with a salt to spread hot keys across tasks. `right` must have one row per key."""
    salted_left = with_salt(left, salt_columns)
    replicated_right = null_safe_join(
        salted_left.select(*keys, SALT).distinct(), right, keys
    )
    return null_safe_join(salted_left, replicated_right, [*keys, SALT], how).drop(SALT)


def full_outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that each have one row per key, using a single aggregation."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    value_columns = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )


def with_salt(df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    """Add a `SALT` column that spreads each key's rows across the shuffle partitions.

    The other side of the join is replicated only for the salts that occur for a key, so rare keys
    add no overhead. The salt is a hash of `salt_columns`, so it is stable across task retries.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SALT, F.pmod(F.xxhash64(*salt_columns), F.lit(num_salts)))
