"""Aggregate individual rated charges into source records for the feature jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.columns import alias_columns

UNKNOWN_GROUP = "unknown"
MAIN_GROUPS = ("voice", "data", "sms", "roaming")
LATENESS_THRESHOLD = timedelta(hours=72)


def deduplicate_charges(charges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per charge with `charge_id` and the given columns.

    Redelivered charges are exact duplicates, so deduplicating on all selected columns is equivalent
    to deduplicating on the ID, and lets each task drop duplicates locally with a hash aggregate.
    """
    return charges.select("charge_id", *columns).dropDuplicates()


def is_late() -> Column:
    """Flag charges first received more than `LATENESS_THRESHOLD` after the service was used."""
    return F.col("received_at") > F.col("charged_at") + LATENESS_THRESHOLD


def normalize_service_code(charges: DataFrame) -> DataFrame:
    """Trim spaces from `service_code` and uppercase ASCII letters only."""
    normalized_code = F.translate(
        F.trim("service_code"), ascii_lowercase, ascii_uppercase
    )
    return charges.withColumn("service_code", normalized_code)


def with_service_group(charges: DataFrame, services: DataFrame) -> DataFrame:
    """Add `service_group` from the catalogue, using `UNKNOWN_GROUP` for unmatched codes.

    No join hint is used: Spark auto-broadcasts the catalogue based on its size on disk.
    """
    catalogue = services.select("service_code", "service_group")
    joined = normalize_service_code(charges).join(catalogue, "service_code", "left")
    return joined.fillna({"service_group": UNKNOWN_GROUP})


def sum_amounts(condition: Column | None = None) -> Column:
    """Sum charge amounts, optionally filtered by `condition`. Return 0 if there are none."""
    amount = (
        F.col("amount") if condition is None else F.when(condition, F.col("amount"))
    )
    return F.coalesce(F.sum(amount), F.lit(0))


def monthly_amounts_by_group(
    charges: DataFrame,
    services: DataFrame,
    keys: Sequence[str],
    groups: Sequence[str] = MAIN_GROUPS,
) -> DataFrame:
    """Sum charges per entity and month into `{group}_amt` columns, with the rest in `other_amt`."""
    service_group = F.col("service_group")
    aggs = {f"{group}_amt": sum_amounts(service_group == group) for group in groups}
    aggs |= {
        "other_amt": sum_amounts(~service_group.isin(*groups)),
        "charge_count": F.count("*"),
    }
    deduplicated = deduplicate_charges(
        charges, [*keys, "service_code", "charged_at", "amount"]
    )
    return (
        with_service_group(deduplicated, services)
        .groupBy(*keys, F.trunc("charged_at", "MM").alias("month_id"))
        .agg(*alias_columns(aggs))
    )
