"""DuckDB reference queries for the jobs in `features`."""

from __future__ import annotations

from slopewise.jobs.shared_sql import (
    CLEAN_CHARGES,
    CURRENT_USAGE,
    FIRST_LOADED,
    INDICATOR_CELLS,
    INDICATOR_MEASURES,
    NEWEST_MONTH,
    REVENUE,
    REVENUE_CELLS,
    REVENUE_MEASURES,
    SUBSCRIBER,
    USAGE,
    USAGE_CELLS,
    USAGE_MEASURES,
    first_cells,
    fits,
    panel,
    points,
    null_safe_join_condition,
    summed_cells,
    wide_features,
    wide_trends,
    windowed,
)

_FEATURES = ("velo_m", "velo_b", "accel_m", "accel_b")
_NEWEST_USAGE = "(SELECT max(day_id) FROM usage_daily)"
_VELOCITY_COLUMNS = ", ".join(
    f"max({feature}) FILTER (j = {j}) AS {feature}_wm{j}"
    for feature in _FEATURES[:2]
    for j in range(3)
)
_USAGE_COLUMNS = ", ".join(
    f"max({feature}) FILTER (measure = '{m}') AS {feature}_window_{m}"
    for feature in _FEATURES
    for m in USAGE_MEASURES
)
_ACCELERATION_COLUMNS = "max(accel_m) AS accel_m, max(accel_b) AS accel_b"
_NEWEST_REVENUE_FITS = (
    f"{REVENUE_CELLS}, {panel(REVENUE_MEASURES, 'month', 7)}, {fits()}"
)


def _moment_columns(prefix: str, spread_windows: int = 0) -> str:
    terms = {"xy": "x * y", "x": "x", "x2": "x * x", "y": "y", "y2": "y * y"}
    window_filters = {f"_pm{j}": f"j = {j}" for j in range(spread_windows)} or {
        "": "true"
    }
    return ", ".join(
        f"CAST(sum({term}) FILTER (measure = '{m}' AND {window_filter})"
        f" AS {'DOUBLE' if 'y' in term else 'INT'}) AS {prefix}_{moment}_window_{m}{suffix}"
        for moment, term in terms.items()
        for m in REVENUE_MEASURES
        for suffix, window_filter in window_filters.items()
    )


def _configured_runs_sql(source_sql: str, measure: str, mode: str, unit: str) -> str:
    return f"""
    WITH records AS ({source_sql}),
    runs AS (
        SELECT *, coalesce(scoring_day, (SELECT max(day) FROM records)) AS base_day,
               coalesce((feature_range - window_size) // nullif(stride_size, 0), 0) + 1 AS n
        FROM run_configs
        WHERE period_mode = '{mode}' AND window_size BETWEEN 2 AND feature_range
          AND stride_size >= 0 AND num_month >= 1),
    scoring AS (
        SELECT *, CAST(base_day - to_months(CAST(back AS INT)) AS DATE) AS scored
        FROM (SELECT *, unnest(range(num_month)) AS back FROM runs)),
    aged AS (
        SELECT run_id, scored, {SUBSCRIBER}, date_diff('{unit}', day, scored) AS age, {measure} AS y
        FROM records JOIN scoring
          ON day <= base_day AND date_diff('{unit}', day, scored) BETWEEN 0 AND feature_range - 1
        QUALIFY row_number() OVER (
            PARTITION BY run_id, scored, {SUBSCRIBER}, age ORDER BY {FIRST_LOADED}) = 1),
    windows AS (
        SELECT *, unnest(range(n)) AS j
        FROM (SELECT DISTINCT run_id, scored, {SUBSCRIBER} FROM aged) JOIN runs USING (run_id)),
    slots AS (SELECT *, j * stride_size + unnest(range(window_size)) AS age FROM windows),
    points AS (
        SELECT slots.*, feature_range - slots.age AS x, coalesce(y, 0) AS y
        FROM slots LEFT JOIN aged ON {null_safe_join_condition("slots", "aged", f"run_id, scored, {SUBSCRIBER}, age")}),
    velocities AS (
        SELECT run_id, {SUBSCRIBER}, scored AS month_id, n, n - j AS z,
               j + coalesce(start_period, 0) AS window_no,
               regr_slope(y, x) AS velo_m, regr_intercept(y, x) AS velo_b
        FROM points GROUP BY ALL)
    SELECT * EXCLUDE (n, z),
           if(n > 1, regr_slope(velo_m, z) OVER series, NULL) AS accel_m,
           if(n > 1, regr_intercept(velo_m, z) OVER series, NULL) AS accel_b
    FROM velocities WINDOW series AS (PARTITION BY run_id, {SUBSCRIBER}, month_id)"""


FOUR_MONTHS_OF_TRENDS = wide_trends(REVENUE_CELLS, REVENUE_MEASURES, months=4)

NEWEST_MONTH_TRENDS = wide_trends(REVENUE_CELLS, REVENUE_MEASURES)

PAST_DAY_TRENDS = wide_trends(
    first_cells(f"{REVENUE} WHERE day <= DATE '2019-04-20'", "month"),
    REVENUE_MEASURES,
    newest="DATE '2019-04-20'",
    first_no=1,
)

SINGLE_WINDOW_TRENDS = wide_trends(
    REVENUE_CELLS, REVENUE_MEASURES, shape=(7, 3, 0), months=4
)

QUARTERLY_TRENDS = wide_trends(REVENUE_CELLS, REVENUE_MEASURES, shape=(12, 3, 3))

YEAR_OVER_YEAR_TRENDS = wide_trends(REVENUE_CELLS, REVENUE_MEASURES, shape=(18, 3, 12))

POINT_IN_TIME_TRENDS = f"""
    WITH records AS ({REVENUE}),
    scoring AS (
        SELECT CAST({NEWEST_MONTH} - to_months(CAST(back AS INT)) AS DATE) AS scored
        FROM range(4) AS steps(back)),
    aged AS (
        SELECT {SUBSCRIBER}, scored AS month_id, date_diff('month', day, scored) AS age, data_rev
        FROM records JOIN scoring ON date_diff('month', day, scored) BETWEEN 0 AND 6
         AND ddate <= scored + INTERVAL 1 MONTH + INTERVAL 9 DAY
        QUALIFY row_number() OVER (
            PARTITION BY {SUBSCRIBER}, scored, age
            ORDER BY ddate DESC, crm_subscription_id, records.month_id) = 1),
    {points(["data_rev"], 7)}, {fits()}
    SELECT {SUBSCRIBER}, month_id, {wide_features(["data_rev"])} FROM fits GROUP BY ALL"""

DAILY_TRENDS_BY_WINDOW = f"""
    WITH {USAGE_CELLS}, {panel(USAGE_MEASURES, "day", 90)}, {fits(90)}
    SELECT {SUBSCRIBER}, month_id, j AS window_no, {_USAGE_COLUMNS} FROM fits GROUP BY ALL"""

DAILY_TRENDS = wide_trends(USAGE_CELLS, USAGE_MEASURES, "day", (90, 3, 2))

FOUR_MONTHS_OF_DAILY_TRENDS = wide_trends(
    USAGE_CELLS, USAGE_MEASURES, "day", (90, 30, 15), 4
)

WEEKLY_MOMENTUM = wide_trends(USAGE_CELLS, USAGE_MEASURES, "day", (14, 7, 1))

REQUESTED_TRENDS = f"""
    WITH {USAGE_CELLS},
    aged AS (
        SELECT request_id, scoring_day AS month_id, scoring_day - period AS age, data_kb
        FROM scoring_requests JOIN cells ON {null_safe_join_condition("scoring_requests", "cells")}
        WHERE scoring_day - period BETWEEN 0 AND 27),
    {points(["data_kb"], 28, "request_id")}, {fits(28, 14, 7, "request_id")}
    FROM (SELECT request_id, {SUBSCRIBER}, scoring_day FROM scoring_requests)
    LEFT JOIN (SELECT request_id, {wide_features(["data_kb"])} FROM fits GROUP BY ALL)
    USING (request_id)"""

BILLING_MONTH_TRENDS = wide_trends(
    summed_cells(
        f"""SELECT *, month_id AS day FROM ({CURRENT_USAGE})
            WHERE day_id > {_NEWEST_USAGE} - INTERVAL 7 MONTH""",
        SUBSCRIBER,
        USAGE_MEASURES,
    ),
    USAGE_MEASURES,
    newest=_NEWEST_USAGE,
)

INDICATOR_TRENDS_BY_MEASURE = f"""
    WITH {INDICATOR_CELLS}, {panel(INDICATOR_MEASURES, "month", 7, months=4)}, {fits()}
    SELECT {SUBSCRIBER}, month_id, measure, {_VELOCITY_COLUMNS}, {_ACCELERATION_COLUMNS}
    FROM fits GROUP BY ALL"""

LONG_INDICATOR_TRENDS = f"""
    WITH {INDICATOR_CELLS}, {panel(INDICATOR_MEASURES, "month", 7)}, {fits()}
    SELECT * RENAME (j AS window_no) FROM fits"""

SERVICE_TRENDS = wide_trends(
    summed_cells(CLEAN_CHARGES, f"{SUBSCRIBER}, service_code", ["amount"]),
    ["amount"],
    keys=f"{SUBSCRIBER}, service_code",
)

REVENUE_AND_TRAFFIC_TRENDS = f"""
    WITH both_fits AS (
        (WITH {first_cells(f"{REVENUE} WHERE day <= {_NEWEST_USAGE}", "month")},
              {panel(["data_rev"], "month", 7, newest=_NEWEST_USAGE)}, {fits()} FROM fits)
        UNION ALL
        (WITH {USAGE_CELLS}, {panel(["data_kb"], "day", 28)}, {fits(28, 14, 7)} FROM fits))
    SELECT {SUBSCRIBER}, month_id, {wide_features(["data_rev", "data_kb"])}
    FROM both_fits GROUP BY ALL"""

SHIPMENT_TRENDS = wide_trends(
    summed_cells(
        "SELECT *, CAST(l_shipdate AS DATE) AS day FROM lineitem",
        "l_suppkey, l_returnflag",
        ["l_quantity", "l_extendedprice"],
    ),
    ["l_quantity", "l_extendedprice"],
    months=4,
    keys="l_suppkey, l_returnflag",
)

ORDER_TRENDS = wide_trends(
    summed_cells(
        "SELECT *, CAST(o_orderdate AS DATE) AS day FROM orders",
        "o_custkey",
        ["o_totalprice"],
    ),
    ["o_totalprice"],
    months=4,
    keys="o_custkey",
)

REVENUE_VELOCITY = f"""
    WITH {_NEWEST_REVENUE_FITS}
    SELECT {SUBSCRIBER}, month_id, measure, {_VELOCITY_COLUMNS} FROM fits GROUP BY ALL"""

REVENUE_ACCELERATION = f"""
    WITH {_NEWEST_REVENUE_FITS}
    SELECT {SUBSCRIBER}, month_id, measure, {_ACCELERATION_COLUMNS} FROM fits GROUP BY ALL"""

VELOCITY_MOMENTS = f"""
    WITH {REVENUE_CELLS}, {panel(REVENUE_MEASURES, "month", 7)}, {windowed(7, 3, 2)}
    SELECT {SUBSCRIBER}, month_id, j AS window_no, {_moment_columns("sumv")}
    FROM windowed GROUP BY ALL"""

WIDE_VELOCITY_MOMENTS = f"""
    WITH {REVENUE_CELLS}, {panel(REVENUE_MEASURES, "month", 7)}, {windowed(7, 3, 2)}
    SELECT {SUBSCRIBER}, month_id, {_moment_columns("sumv", spread_windows=3)}
    FROM windowed GROUP BY ALL"""

ACCELERATION_MOMENTS = f"""
    WITH {_NEWEST_REVENUE_FITS}
    SELECT {SUBSCRIBER}, month_id, {_moment_columns("suma")}
    FROM (SELECT *, 3 - j AS x, velo_m AS y FROM fits) GROUP BY ALL"""

VALIDATED_SETTINGS = """
    WITH checked AS (
        SELECT *, CASE WHEN coalesce(period_mode, '') NOT IN ('monthly', 'daily') THEN 'mode'
                       WHEN coalesce(feature_range, 0) < 2 THEN 'feature_range'
                       WHEN coalesce(stride_size, -1) < 0 THEN 'stride_size'
                       WHEN coalesce(window_size, 0) < 2 THEN 'window_size'
                       WHEN window_size > feature_range THEN 'window_over_range'
                       WHEN coalesce(num_month, 0) < 1 THEN 'num_month' END AS failed_check
        FROM run_configs),
    starts AS (
        SELECT *, unnest(range(0, feature_range - window_size + 1,
                               if(stride_size = 0, feature_range, stride_size))) AS first_age
        FROM checked WHERE failed_check IS NULL),
    counted AS (
        SELECT run_id, CAST(count(DISTINCT first_age) AS INT) AS num_iterate,
               CAST(max(feature_range) - count(DISTINCT age) AS INT) AS unused_periods
        FROM (SELECT *, first_age + unnest(range(window_size)) AS age FROM starts) GROUP BY ALL)
    SELECT run_id, failed_check, num_iterate, unused_periods
    FROM checked LEFT JOIN counted USING (run_id)"""

CONFIGURED_MONTHLY_RUNS = _configured_runs_sql(REVENUE, "data_rev", "monthly", "month")

CONFIGURED_DAILY_RUNS = _configured_runs_sql(USAGE, "data_kb", "daily", "day")
