"""Compute velocity and acceleration features from time series records with Spark."""

from slopewise.operators.moments import acceleration_moments, velocity_moments
from slopewise.operators.panel import LagPanel, lag_panel, zero_filled
from slopewise.operators.ranges import latest_date, trailing_range
from slopewise.operators.requests import trend_features_on_request
from slopewise.operators.snapshot import snapshot, summarize_periods
from slopewise.operators.trend import panel_trend_features, trend_features
from slopewise.plans.names import Layout
from slopewise.plans.spec import PanelSpec, TrendSpec

__all__ = [
    "LagPanel",
    "Layout",
    "PanelSpec",
    "TrendSpec",
    "acceleration_moments",
    "lag_panel",
    "latest_date",
    "panel_trend_features",
    "snapshot",
    "summarize_periods",
    "trailing_range",
    "trend_features",
    "trend_features_on_request",
    "velocity_moments",
    "zero_filled",
]
