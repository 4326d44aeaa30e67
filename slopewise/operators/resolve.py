"""Validate a spec against its input table and resolve its defaults."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from slopewise.operators.ranges import get_date_bounds, latest_date
from slopewise.plans.spec import PanelSpec

# A table without dated records is scored as of this day, which gives empty results that still
# have the full schema.
FALLBACK_SCORING_DAY = date(1970, 1, 1)


def resolve_measures[Spec: PanelSpec](records: DataFrame, spec: Spec) -> Spec:
    """Validate the spec's columns against the schema and fill in the default measures."""
    types = {field.name: field.dataType for field in records.schema}
    if missing := [name for name in spec.columns if name not in types]:
        raise ValueError(f"columns {missing} are missing; the table has {list(types)}")

    numeric = [
        name for name, data_type in types.items() if isinstance(data_type, NumericType)
    ]
    if spec.measures is not None:
        if non_numeric := [name for name in spec.measures if name not in numeric]:
            raise TypeError(f"measures {non_numeric} are not numeric")
        return spec
    measures = [name for name in numeric if name not in (*spec.columns, *spec.exclude)]
    if not measures:
        raise ValueError("the table has no numeric column left to take as a measure")
    return spec.but(measures=measures)


def resolve_spec[Spec: PanelSpec](records: DataFrame, spec: Spec) -> Spec:
    """Fill in the measures and scoring day. Scans the table only if the scoring day is unset."""
    spec = resolve_measures(records, spec)
    scoring_day = (
        spec.scoring_day
        or latest_date(records, spec.date_column)
        or FALLBACK_SCORING_DAY
    )
    return spec.but(scoring_day=scoring_day)


def resolve_history[Spec: PanelSpec](
    records: DataFrame, spec: Spec
) -> tuple[Spec, int]:
    """Resolve the spec and count the periods from the earliest record through the scoring day."""
    spec = resolve_measures(records, spec)
    min_date, max_date = get_date_bounds(records, spec.date_column) or (
        FALLBACK_SCORING_DAY,
        FALLBACK_SCORING_DAY,
    )
    spec = spec.but(scoring_day=spec.scoring_day or max_date)
    return spec, max(spec.age_of(min_date) + 1, 0)
