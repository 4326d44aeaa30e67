"""Forecast the next period's value from velocity and acceleration features."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.analytics.forecast import TARGET, line_forecast, build_backtest_series
from slopewise.functions import dates
from slopewise.functions.columns import sum_columns, dot
from slopewise.operators.resolve import resolve_spec
from slopewise.operators.series import any_observed, value_at
from slopewise.operators.trend import fit_groups
from slopewise.plans.names import SCORING_DATE
from slopewise.plans.spec import TrendSpec
from slopewise.sources.workspace import materialize

# Acceleration is collinear with the velocities; a small ridge penalty keeps the fit well defined.
RIDGE_PENALTY = 1e-4
# Entities below this fraction of the mean magnitude all get roughly the same sample weight.
SMALL_SIZE = 0.1


def train_and_forecast(
    records: DataFrame, spec: TrendSpec, training_months: int = 12
) -> DataFrame:
    """Train on earlier scoring dates and predict the latest one, which is held out.

    Returns each entity's `actual` value, the `line_forecast` from its latest window alone and the
    `model_forecast`. Without usable training data, the model falls back to `line_forecast`.
    """
    spec = resolve_spec(records, spec.but(num_month=training_months + 1))
    series = build_backtest_series(records, spec)
    examples = fit_groups(
        series,
        spec,
        spec.labels,
        has_history=any_observed(0, spec.feature_range),
        actual=value_at(series, spec.measure, TARGET),
        line_forecast=line_forecast(series, spec.measure, spec.window_size),
    )
    examples = materialize(examples.filter(F.col("has_history")))
    is_holdout = F.col(SCORING_DATE) == dates.literal(spec.scoring_day)
    forecast = _fit_linear_forecast(examples.filter(~is_holdout), spec.defined_features)
    return examples.filter(is_holdout).select(
        *spec.keys, "actual", "line_forecast", forecast.alias("model_forecast")
    )


def _fit_linear_forecast(examples: DataFrame, features: list[str]) -> Column:
    """Fit a linear model and return its prediction, or `line_forecast` if all features are zero.

    Errors grow with an entity's magnitude, so each example is weighted by its inverse magnitude.
    This keeps a few very large bills from dominating the fit, and still takes only one pass.
    """
    magnitude = sum_columns([F.abs(name) for name in features])
    mean_magnitude = examples.select(F.avg(magnitude)).first()[0]
    if not mean_magnitude:
        return F.col("line_forecast")
    train_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("actual").cast("double").alias("label"),
        (1 / (magnitude / mean_magnitude + SMALL_SIZE)).alias("weight"),
    )
    model = LinearRegression(
        weightCol="weight", solver="normal", regParam=RIDGE_PENALTY
    ).fit(train_df)
    return model.intercept + dot(F.array(*features), model.coefficients)
