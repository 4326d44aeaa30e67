"""Compute features for requested entities, each as of its own scoring day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators.joins import null_safe_join, salted_join
from slopewise.operators.ranges import get_date_bounds
from slopewise.operators.resolve import FALLBACK_SCORING_DAY, resolve_measures
from slopewise.operators.series import AGE, with_age
from slopewise.operators.snapshot import reduce_records
from slopewise.operators.trend import fit_groups
from slopewise.plans.calendar import month_end
from slopewise.plans.spec import TrendSpec


def trend_features_on_request(
    records: DataFrame, spec: TrendSpec, requests: DataFrame, day_column: str
) -> DataFrame:
    """Join each request to its entity's wide features as of the requested day.

    Features are null if the request has no day or no records in range. In monthly mode a request
    includes its whole month. Duplicate requests share one fit, and the join back to them is salted
    to avoid skew from frequently repeated requests.
    """
    features = fit_requested(records, spec, requests, day_column)
    return salted_join(
        requests, features, [*spec.keys, day_column], requests.columns, "left"
    )


def fit_requested(
    records: DataFrame, spec: TrendSpec, requests: DataFrame, day_column: str
) -> DataFrame:
    """Compute wide features for each distinct requested entity and day with records in range.

    Only the date range that the requests need is read. Periods are binned by `feature_range`, so
    the range join becomes an equi-join in which each request matches at most two bins.
    """
    spec, request_day = resolve_measures(records, spec), dates.calendar_date(
        requests, day_column
    )
    min_date, max_date = get_date_bounds(requests, day_column) or (
        FALLBACK_SCORING_DAY,
        FALLBACK_SCORING_DAY,
    )
    spec = spec.but(scoring_day=spec.scoring_day or month_end(max_date))
    age, offset = F.col(AGE), F.col("_offset")

    def to_bin(period_age: Column) -> Column:
        return F.floor(period_age / spec.feature_range)

    records_with_age = with_age(
        records, spec, spec.span_of([min(min_date, spec.scoring_day)])
    )
    periods = reduce_records(records_with_age, spec, [*spec.keys, AGE]).withColumn(
        "_block", to_bin(age)
    )
    overlapping_bins = F.sequence(
        to_bin(offset), to_bin(offset + spec.feature_range - 1)
    )
    binned_requests = (
        requests.select(*spec.keys, day_column)
        .distinct()
        .withColumn(
            "_offset",
            dates.age(request_day, dates.literal(spec.scoring_day), spec.mode),
        )
        .withColumn("_block", F.explode(overlapping_bins))
    )
    series = (
        null_safe_join(binned_requests, periods, [*spec.keys, "_block"])
        .withColumn(AGE, age - offset)
        .filter(age.between(0, spec.feature_range - 1))
    )
    return fit_groups(series, spec, [*spec.keys, day_column])
