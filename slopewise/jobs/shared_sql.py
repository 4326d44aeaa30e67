"""Shared SQL fragments for the DuckDB reference queries that tests compare job output against.

The queries are deliberately naive: they rank the records, expand every series to one row per point,
and use DuckDB's built-in regression aggregates. They share no code with the Spark implementation.
"""

from __future__ import annotations

from collections.abc import Sequence

SUBSCRIBER = "analytic_id, register_date"
LINE = "crm_subscription_id"
FIRST_LOADED = "ddate, crm_subscription_id, month_id"
LAST_LOADED = "ddate DESC, crm_subscription_id, month_id"

REVENUE_MEASURES = ("voice_rev", "data_rev", "sms_rev", "roaming_rev")
USAGE_MEASURES = ("voice_sec", "data_kb", "sms_cnt")
INDICATOR_MEASURES = (".*_(cnt|mb|min|amt|bytes)",)

REVENUE = "SELECT *, CAST(month_id AS DATE) AS day FROM revenue_monthly"
USAGE = "SELECT *, day_id AS day FROM usage_daily"
INDICATORS = """
    SELECT *, try_cast(month_id AS DATE) AS day FROM kpi_monthly
    WHERE regexp_full_match(month_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND month_id >= '0001'"""
CURRENT_USAGE = """
    SELECT * FROM usage_daily WHERE day_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crm_subscription_id, day_id ORDER BY ddate DESC) = 1"""
CLEAN_CHARGES = """
    SELECT DISTINCT * REPLACE (
        translate(trim(service_code, ' '),
                  'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS service_code),
        CAST(charged_at AS DATE) AS day
    FROM charges"""

NEWEST_DAY = "(SELECT max(day) FROM records)"
NEWEST_MONTH = f"date_trunc('month', {NEWEST_DAY})"


def null_safe_join_condition(left: str, right: str, keys: str = SUBSCRIBER) -> str:
    """Build a null-safe equality condition on the join keys."""
    return " AND ".join(
        f"{left}.{k} IS NOT DISTINCT FROM {right}.{k}" for k in keys.split(", ")
    )


def first_cells(
    source_sql: str, unit: str, keys: str = SUBSCRIBER, order: str = FIRST_LOADED
) -> str:
    """Build the CTEs `records` and `cells` (the first record per entity and `period`)."""
    return f"""
    records AS (FROM ({source_sql}) WHERE day IS NOT NULL),
    cells AS (
        SELECT *, CAST(date_trunc('{unit}', day) AS DATE) AS period FROM records
        QUALIFY row_number() OVER (PARTITION BY {keys}, period ORDER BY {order}) = 1)"""


def summed_cells(source_sql: str, keys: str, measures: Sequence[str]) -> str:
    """Build the CTEs `records` and `cells` (measure sums per entity and monthly `period`)."""
    sum_exprs = ", ".join(
        f"sum({m}) FILTER (isfinite({m}::DOUBLE)) AS {m}" for m in measures
    )
    return f"""
    records AS (FROM ({source_sql}) WHERE day IS NOT NULL),
    cells AS (
        SELECT {keys}, CAST(date_trunc('month', day) AS DATE) AS period, {sum_exprs}
        FROM records GROUP BY ALL)"""


def panel(
    measures: Sequence[str],
    unit: str,
    periods: int,
    months: int = 1,
    keys: str = SUBSCRIBER,
    newest: str = NEWEST_DAY,
) -> str:
    """Build the CTEs `aged` (`cells` joined to monthly scoring dates), `panel` and `points`."""
    return f"""
    scoring AS (
        SELECT CAST({newest} - to_months(CAST(back AS INT)) AS DATE) AS month_id
        FROM range({months}) AS steps(back)),
    aged AS (
        SELECT {keys}, scoring.month_id, date_diff('{unit}', period, scoring.month_id) AS age,
               {_columns_matching(measures)}
        FROM cells JOIN scoring
          ON date_diff('{unit}', period, scoring.month_id) BETWEEN 0 AND {periods - 1}),
    {points(measures, periods, keys)}"""


def points(measures: Sequence[str], periods: int, keys: str = SUBSCRIBER) -> str:
    """Build the CTEs `panel` (a row per age) and `points` (unpivoted, zero-filled) from `aged`."""
    return f"""
    slots AS (
        SELECT *, CAST(unnest(range({periods})) AS INT) AS age
        FROM (SELECT DISTINCT {keys}, month_id FROM aged)),
    panel AS (
        SELECT slots.*, aged.age IS NOT NULL AS observed, aged.* EXCLUDE ({keys}, month_id, age)
        FROM slots LEFT JOIN aged ON {null_safe_join_condition("slots", "aged", f"{keys}, month_id, age")}),
    points AS (
        SELECT * EXCLUDE (value), if(isfinite(value), value, 0) AS y
        FROM (SELECT {keys}, month_id, age, CAST({_columns_matching(measures)} AS DOUBLE) FROM panel)
        UNPIVOT INCLUDE NULLS (value FOR measure IN ({_columns_matching(measures)})))"""


def windowed(periods: int, window_size: int, stride: int) -> str:
    """Build the `windowed` CTE: each row of `points`, at `x`, once per window `j` containing it."""
    return f"""
    windowed AS (
        SELECT points.*, CAST(j AS INT) AS j, {periods} - age AS x
        FROM points JOIN range({window_count(periods, window_size, stride)}) AS windows(j)
          ON age BETWEEN j * {stride} AND j * {stride} + {window_size - 1})"""


def fits(
    periods: int = 7, window_size: int = 3, stride: int = 2, keys: str = SUBSCRIBER
) -> str:
    """Build the `fits` CTE from `points`, with the four features per series and window `j`."""
    num_windows = window_count(periods, window_size, stride)
    return f"""
    {windowed(periods, window_size, stride)},
    velocities AS (
        SELECT {keys}, month_id, measure, j,
               regr_slope(y, x) AS velo_m, regr_intercept(y, x) AS velo_b
        FROM windowed GROUP BY ALL),
    fits AS (
        SELECT *,
               if({num_windows} > 1, regr_slope(velo_m, {num_windows} - j) OVER series, NULL) AS accel_m,
               if({num_windows} > 1, regr_intercept(velo_m, {num_windows} - j) OVER series, NULL) AS accel_b
        FROM velocities WINDOW series AS (PARTITION BY {keys}, month_id, measure))"""


def wide_features(
    measures: Sequence[str], num_windows: int = 3, first_no: int = 0
) -> str:
    """Build aggregate expressions that pivot each group's features in `fits` into columns."""
    velocity_exprs = [
        f"avg({feature}) FILTER (measure = '{m}' AND j = {j}) AS {feature}_window_{m}_wm{j + first_no}"
        for feature in ("velo_m", "velo_b")
        for m in measures
        for j in range(num_windows)
    ]
    acceleration_exprs = [
        f"avg({feature}) FILTER (measure = '{m}' AND j = 0) AS {feature}_window_{m}"
        for feature in ("accel_m", "accel_b")
        for m in measures
    ]
    return ", ".join(velocity_exprs + acceleration_exprs)


def wide_trends(
    cells_cte: str,
    measures: Sequence[str],
    unit: str = "month",
    shape: tuple[int, int, int] = (7, 3, 2),
    months: int = 1,
    keys: str = SUBSCRIBER,
    newest: str = NEWEST_DAY,
    first_no: int = 0,
) -> str:
    """Build a complete query for wide features. `shape` is (feature range, window size, stride)."""
    return f"""
    WITH {cells_cte}, {panel(measures, unit, shape[0], months, keys, newest)}, {fits(*shape, keys)}
    SELECT {keys}, month_id, {wide_features(measures, window_count(*shape), first_no)}
    FROM fits GROUP BY ALL"""


def newest_velocities(measures: Sequence[str], keys: str = SUBSCRIBER) -> str:
    """Build the `newest_velocities` CTE from `panel`: each measure's exact three-period slope."""
    finite_exprs = {m: f"if(isfinite({m}::DOUBLE), {m}, NULL)" for m in measures}
    slopes_sql = " UNION ALL ".join(
        f"""SELECT {keys}, CAST(date_trunc('month', month_id) AS DATE) AS month_id,
                   '{m}' AS measure, CAST({lag(expr, 0)} - {lag(expr, 2)} AS DOUBLE) / 2 AS velo_m
            FROM panel GROUP BY ALL""" for m, expr in finite_exprs.items()
    )
    return f"newest_velocities AS ({slopes_sql})"


def lag(expr: str, age: int) -> str:
    """Build an aggregate returning a `panel` or `points` series' value at `age`, or 0 if null."""
    return f"coalesce(max({expr}) FILTER (age = {age}), 0)"


def window_count(periods: int, window_size: int, stride: int) -> int:
    return (periods - window_size) // stride + 1 if stride else 1


def _columns_matching(measures: Sequence[str]) -> str:
    return f"COLUMNS('^({'|'.join(measures)})$')"


REVENUE_CELLS = first_cells(REVENUE, "month")
LINE_CELLS = first_cells(REVENUE, "month", LINE)
USAGE_CELLS = first_cells(USAGE, "day")
INDICATOR_CELLS = first_cells(INDICATORS, "month")
