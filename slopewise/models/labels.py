"""Join binary outcome labels to the series that preceded them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.ranges import get_distinct_months
from slopewise.operators.resolve import FALLBACK_SCORING_DAY
from slopewise.plans.calendar import month_end
from slopewise.plans.names import SCORING_DATE
from slopewise.plans.spec import PanelSpec

CHURNED = "churned_count"
STAYED = "stayed_count"
# All key columns in one struct. Struct equality is null-safe at the field level.
ENTITY = "_entity"


def count_labels(
    labels_df: DataFrame, spec: PanelSpec, date_column: str, label_column: str
) -> DataFrame:
    """Count the `CHURNED` and `STAYED` labels per entity and scoring month.

    Pre-aggregating preserves every label's contribution while avoiding join skew.
    """
    return labels_df.groupBy(
        *spec.keys, F.trunc(date_column, "MM").alias(SCORING_DATE)
    ).agg(
        F.count_if(label_column).alias(CHURNED),
        F.count_if(~F.col(label_column)).alias(STAYED),
    )


def resolve_label_months[Spec: PanelSpec](
    spec: Spec, label_counts: DataFrame
) -> tuple[Spec, list[date]]:
    """Return the spec and scoring dates for a run that covers every month with labels."""
    months = get_distinct_months(label_counts, SCORING_DATE) or [FALLBACK_SCORING_DAY]
    return spec.but(scoring_day=month_end(months[-1])), months


def with_labels(df: DataFrame, spec: PanelSpec, label_counts: DataFrame) -> DataFrame:
    """Inner join the label counts on entity and scoring month, dropping unlabelled rows.

    Spark estimates the size of `df` from its compressed source, hundreds of times too low, and
    would broadcast it without the join hint. If `df` was grouped by `ENTITY` instead of the key
    columns, its partitioning is reused and only the labels are shuffled.
    """
    key_struct = F.struct(*spec.keys)
    labels_df = label_counts.select(
        key_struct.alias("_labelled"),
        F.col(SCORING_DATE).alias("_month"),
        CHURNED,
        STAYED,
    )
    join_key = F.col(ENTITY) if ENTITY in df.columns else key_struct
    # An equality would make the month a join key, which `df` is not partitioned by.
    join_condition = (join_key == F.col("_labelled")) & (
        F.datediff(SCORING_DATE, "_month") == 0
    )
    return df.join(labels_df.hint("shuffle_hash"), join_condition).drop(
        "_labelled", "_month"
    )
