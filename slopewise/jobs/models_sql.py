"""DuckDB reference queries for the exactly reproducible outputs of the jobs in `models`."""

from __future__ import annotations

from slopewise.jobs.features_sql import INDICATOR_TRENDS_BY_MEASURE
from slopewise.jobs.shared_sql import (
    REVENUE_CELLS,
    SUBSCRIBER,
    lag,
    panel,
    null_safe_join_condition,
)

_SHAPES = ", ".join(
    f"coalesce(({lag('y', 2 * j)} - {lag('y', 2 * j + 2)}) / 2 / nullif(avg(abs(y)), 0), 0)"
    f" AS shape_wm{j}"
    for j in range(3)
)

_FEATURES = [f"velo_{coef}_wm{j}" for coef in "mb" for j in range(3)] + [
    "accel_m",
    "accel_b",
]

SCALED_INDICATOR_TRENDS = f"""
    WITH ranked AS (
        SELECT *, month_id < newest AS trains,
               row_number() OVER (PARTITION BY measure, feature, month_id = newest ORDER BY y) AS k,
               count(*) OVER (PARTITION BY measure, feature, month_id = newest) AS n
        FROM (SELECT *, max(month_id) OVER () AS newest FROM ({INDICATOR_TRENDS_BY_MEASURE}))
        UNPIVOT (y FOR feature IN ({", ".join(_FEATURES)}))),
    bounded AS (
        SELECT *, min(y) FILTER (trains AND k = ceil(n / 100)) OVER own AS low,
               min(y) FILTER (trains AND k = ceil(99 * n / 100)) OVER own AS high
        FROM ranked WINDOW own AS (PARTITION BY measure, feature)),
    scaled AS (
        SELECT *, if(high - low < 0.001, 0, (clipped - avg(clipped) FILTER (trains) OVER own)
                                            / stddev_pop(clipped) FILTER (trains) OVER own) AS z
        FROM (SELECT *, least(greatest(y, low), high) AS clipped FROM bounded)
        WINDOW own AS (PARTITION BY measure, feature))
    SELECT {SUBSCRIBER}, month_id, measure,
           {", ".join(f"min(z) FILTER (feature = '{name}') AS {name}" for name in _FEATURES)}
    FROM scaled GROUP BY ALL"""

TREND_SHAPES = f"""
    WITH {REVENUE_CELLS}, {panel(["data_rev"], "month", 7)}
    SELECT {SUBSCRIBER}, {_SHAPES} FROM points GROUP BY ALL"""

YEAR_OF_DATA_REVENUE = f"""
    WITH {REVENUE_CELLS}, {panel(["data_rev"], "month", 12)}
    SELECT {SUBSCRIBER}, list(y ORDER BY age DESC) AS oldest_first FROM points GROUP BY ALL"""

LINE_FORECASTS = f"""
    WITH {REVENUE_CELLS}, {panel(["data_rev"], "month", 8)}
    SELECT {SUBSCRIBER}, {lag("data_rev", 0)} AS actual_rev,
           regr_intercept(coalesce(data_rev, 0), -age) FILTER (age BETWEEN 1 AND 3) AS line_forecast
    FROM panel GROUP BY ALL HAVING bool_or(observed AND age > 0)"""

CHURN_SIGNAL = f"""
    WITH {REVENUE_CELLS},
    candidates AS (
        SELECT *, unnest([2, 3, 4, 5, 6, 7]) AS window_size
        FROM (SELECT unnest(['voice_rev', 'data_rev', 'sms_rev']) AS measure)),
    aged AS (
        SELECT label_id, churned, date_diff('month', period, churn_labels.month_id) AS age,
               voice_rev, data_rev, sms_rev
        FROM churn_labels JOIN cells ON {null_safe_join_condition("churn_labels", "cells")}
        WHERE age BETWEEN 0 AND 6),
    tilts AS (
        SELECT measure, window_size, label_id, churned,
               coalesce(sum((window_size - 1 - 2 * age) * y) FILTER (age < window_size), 0) AS tilt
        FROM (FROM aged UNPIVOT INCLUDE NULLS (y FOR measure IN (voice_rev, data_rev, sms_rev)))
        JOIN candidates USING (measure) GROUP BY ALL),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY measure, window_size ORDER BY tilt)
                  + (count(*) OVER (PARTITION BY measure, window_size, tilt) - 1) / 2 AS mid_rank
        FROM tilts)
    SELECT measure, window_size, count(*) FILTER (churned) AS churned_count,
           count(*) FILTER (NOT churned) AS stayed_count,
           (sum(mid_rank) FILTER (NOT churned) - stayed_count * (stayed_count + 1) / 2)
               / nullif(churned_count * stayed_count, 0) AS auc
    FROM candidates LEFT JOIN ranked USING (measure, window_size) GROUP BY measure, window_size"""
