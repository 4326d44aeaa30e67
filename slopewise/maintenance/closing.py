"""Close a month before all of its records are booked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators.resolve import resolve_spec
from slopewise.operators.series import SCORED_ON, reduce_by_age, with_age
from slopewise.operators.trend import fit_groups
from slopewise.plans.calendar import MONTHLY, first_day
from slopewise.plans.names import SCORING_DATE
from slopewise.plans.spec import TrendSpec
from slopewise.sources.stored import StoredTable


def close_month(
    booked: DataFrame,
    provisional: DataFrame,
    rank_column: str,
    spec: TrendSpec,
    table: StoredTable,
) -> DataFrame:
    """Overwrite the scoring month in a table partitioned by month, and return its stored rows.

    If an entity has no booked record for a period, the provisional record with the lowest
    `rank_column` is used as a fallback. `provisional_periods` counts these periods.
    """
    if spec.aggregate != "first":
        raise ValueError("a close takes the first record of each period")
    spec = resolve_spec(booked, spec)
    common_columns = [*spec.keys, spec.date_column, *spec.measures]
    fallbacks = provisional.select(
        rank_column,
        *(F.col(name).cast(booked.schema[name].dataType) for name in common_columns),
    )
    records = booked.select(spec.columns).unionByName(
        fallbacks, allowMissingColumns=True
    )

    # Booked records take precedence: their rank is null, and nulls sort first.
    spec, n_periods = (
        spec.but(order_by=(rank_column, *spec.order_by)),
        spec.feature_range,
    )
    periods = reduce_by_age(
        with_age(records, spec, n_periods), spec, n_periods, carry=[rank_column]
    )
    features = fit_groups(
        periods.withColumn(SCORED_ON, dates.literal(spec.scoring_day)),
        spec,
        [*spec.keys, SCORED_ON],
        provisional_periods=F.count(rank_column).cast("int"),
    )
    month = first_day(spec.scoring_day, MONTHLY)
    table.replace_partitions(
        features.withColumnRenamed(SCORED_ON, SCORING_DATE), emptied=[month]
    )
    return table.read([month])
