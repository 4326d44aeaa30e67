"""DuckDB reference queries that compute exact results for the jobs in `reports`."""

from __future__ import annotations

from slopewise.jobs.shared_sql import (
    LINE,
    LINE_CELLS,
    NEWEST_DAY,
    NEWEST_MONTH,
    REVENUE_CELLS,
    REVENUE_MEASURES,
    SUBSCRIBER,
    USAGE_CELLS,
    fits,
    lag,
    newest_velocities,
    panel,
    points,
    null_safe_join_condition,
    wide_features,
)

_BILLED = "coalesce(voice_rev, 0) + coalesce(data_rev, 0) + coalesce(sms_rev, 0)"
_LINE_POINTS = (
    f"WITH {LINE_CELLS}, {panel(['data_rev'], 'month', 7, keys=LINE)} FROM points"
)
_SEGMENT = "grain, region_code, plan_code, line_count"

STEEPEST_DECLINES = f"""
    WITH {LINE_CELLS}, {panel(REVENUE_MEASURES, "month", 3, keys=LINE)},
    billed AS (
        SELECT {LINE}, CAST({lag(_BILLED, 0)} AS DECIMAL(14, 2)) AS current_rev,
               CAST({lag(_BILLED, 0)} - {lag(_BILLED, 2)} AS DOUBLE) / 2 AS velo_m
        FROM panel GROUP BY ALL HAVING bool_or(observed AND age = 0))
    SELECT region_code,
           CAST(row_number() OVER (PARTITION BY region_code ORDER BY velo_m, {LINE}) AS INT)
               AS decline_rank,
           billed.*
    FROM billed LEFT JOIN subscriptions USING ({LINE})
    WHERE velo_m < 0 QUALIFY decline_rank <= 100"""

STATE_TRANSITIONS = f"""
    WITH {REVENUE_CELLS}, {panel(["data_rev"], "month", 7, months=4, newest=NEWEST_MONTH)},
    states AS (
        SELECT {SUBSCRIBER}, month_id,
               CAST(sign({lag("data_rev", 0)} - {lag("data_rev", 2)}) AS INT) AS velocity,
               CAST(sign({lag("data_rev", 0)} - {lag("data_rev", 2)}
                         - {lag("data_rev", 4)} + {lag("data_rev", 6)}) AS INT) AS acceleration
        FROM panel GROUP BY ALL),
    earlier AS (
        SELECT * REPLACE (CAST(month_id + INTERVAL 1 MONTH AS DATE) AS month_id) FROM states),
    moves AS (
        SELECT coalesce(states.month_id, earlier.month_id) AS month_id,
               earlier.velocity AS from_velocity, earlier.acceleration AS from_acceleration,
               states.velocity AS to_velocity, states.acceleration AS to_acceleration
        FROM earlier FULL JOIN states ON {null_safe_join_condition("earlier", "states", f"{SUBSCRIBER}, month_id")})
    SELECT *, count(*) AS entity_count FROM moves
    WHERE date_diff('month', month_id, {NEWEST_DAY}) BETWEEN 0 AND 2 GROUP BY ALL"""

DECLINE_STREAKS = f"""
    WITH {REVENUE_CELLS},
    changes AS (
        SELECT {SUBSCRIBER}, period, data_rev AS change FROM cells
        UNION ALL
        SELECT {SUBSCRIBER}, CAST(period + INTERVAL 2 MONTH AS DATE), -data_rev FROM cells),
    falling AS (
        SELECT {SUBSCRIBER}, period, CAST(sum(change) AS DOUBLE) / 2 AS velocity FROM changes
        WHERE period BETWEEN (SELECT min(period) FROM cells) + INTERVAL 2 MONTH AND {NEWEST_MONTH}
        GROUP BY ALL HAVING velocity < 0),
    numbered AS (
        SELECT *, year(period) * 12 + month(period)
                  - row_number() OVER (PARTITION BY {SUBSCRIBER} ORDER BY period) AS streak
        FROM falling)
    SELECT {SUBSCRIBER}, min(period) AS start_month, max(period) AS end_month,
           CAST(count(*) AS INT) AS month_count, min(velocity) AS steepest_velocity,
           max(period) = {NEWEST_MONTH} AS ongoing
    FROM numbered GROUP BY {SUBSCRIBER}, streak HAVING count(*) >= 3"""

PEER_RANKS = f"""
    WITH {LINE_CELLS}, {panel(["data_rev"], "month", 7, keys=LINE)},
    {newest_velocities(["data_rev"], LINE)}
    SELECT {LINE}, plan_code, velo_m, count(*) OVER peers AS peer_count,
           (velo_m - avg(velo_m) OVER peers) / nullif(stddev_pop(velo_m) OVER peers, 0) AS z_score,
           percent_rank() OVER (peers ORDER BY velo_m) AS rank_share
    FROM newest_velocities LEFT JOIN subscriptions USING ({LINE})
    WINDOW peers AS (PARTITION BY plan_code)"""

SEGMENT_TRENDS = f"""
    WITH line_points AS ({_LINE_POINTS}),
    points AS (
        SELECT CASE grouping(region_code, plan_code)
                   WHEN 0 THEN 'plan' WHEN 1 THEN 'region' ELSE 'total' END AS grain,
               region_code, plan_code, count(*) AS line_count, month_id, measure, age, sum(y) AS y
        FROM line_points LEFT JOIN subscriptions USING ({LINE})
        GROUP BY month_id, measure, age, ROLLUP (region_code, plan_code)),
    {fits(keys=_SEGMENT)}
    SELECT {_SEGMENT}, {wide_features(["data_rev"])} FROM fits GROUP BY ALL"""

CHAIN_TRENDS = f"""
    WITH RECURSIVE links AS (
        SELECT {LINE} AS a, previous_subscription_id AS b FROM subscriptions
        WHERE previous_subscription_id IN (SELECT {LINE} FROM subscriptions)),
    reachable AS (
        SELECT {LINE}, {LINE} AS other FROM subscriptions
        UNION
        SELECT {LINE}, b
        FROM reachable JOIN (FROM links UNION SELECT b, a FROM links) ON a = other),
    chains AS (SELECT {LINE}, min(other) AS lowest, count(*) AS size FROM reachable GROUP BY ALL),
    line_points AS ({_LINE_POINTS}),
    points AS (
        SELECT coalesce(lowest, {LINE}) AS chain_id, coalesce(size, 1) AS line_count,
               month_id, measure, age, sum(y) AS y
        FROM line_points LEFT JOIN chains USING ({LINE}) GROUP BY ALL),
    {fits(keys="chain_id, line_count")}
    SELECT chain_id, line_count, {wide_features(["data_rev"])} FROM fits GROUP BY ALL"""

COHORT_TRENDS = f"""
    WITH {REVENUE_CELLS},
    dated AS (
        SELECT {SUBSCRIBER}, data_rev, 7 - date_diff('month', register_date, period) AS age,
               CAST(date_trunc('month', register_date) AS DATE) AS month_id
        FROM cells),
    aged AS (
        FROM dated
        WHERE age BETWEEN 0 AND 6 AND month_id + INTERVAL 7 MONTH <= {NEWEST_MONTH}
          AND month_id + INTERVAL 1 MONTH >= (SELECT min(period) FROM cells)),
    {points(["data_rev"], 7)}, {fits()}
    SELECT month_id AS cohort_month, count(*) FILTER (j = 0) AS entity_count,
           {wide_features(["data_rev"])}
    FROM fits GROUP BY ALL"""

REVENUE_PROJECTION = f"""
    WITH {REVENUE_CELLS}, {panel(["data_rev"], "month", 7, newest=NEWEST_MONTH)}, {fits()}
    SELECT {SUBSCRIBER}, horizon, CAST(month_id + to_months(horizon) AS DATE) AS target_month,
           velo_m * (7 + horizon) + velo_b AS linear_value,
           linear_value + accel_m * (horizon + 1) * (horizon + 1) / 4 AS curved_value
    FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM fits WHERE j = 0)"""

ROLLING_TRAFFIC_VELOCITY = f"""
    WITH {USAGE_CELLS},
    aged AS (
        SELECT {SUBSCRIBER}, period + age AS month_id, age, data_kb
        FROM (SELECT *, CAST(unnest(range(28)) AS INT) AS age FROM cells)
        WHERE period + age BETWEEN (SELECT min(day) FROM records) + 27 AND {NEWEST_DAY}),
    {points(["data_kb"], 28)}
    SELECT {SUBSCRIBER}, month_id AS scoring_day,
           CAST(count(*) FILTER (observed) AS INT) AS observed_days,
           regr_slope(coalesce(data_kb, 0), 28 - age) AS velo_m,
           regr_intercept(coalesce(data_kb, 0), 28 - age) AS velo_b
    FROM panel GROUP BY ALL"""

# For x = 1..28, the sum of x is 406, and 28 * sum(x * x) - 406 * 406 is 51156.
TRAFFIC_BREAKS = f"""
    WITH {USAGE_CELLS},
    pairs AS (
        SELECT tested.analytic_id, tested.register_date, tested.day_id, tested.data_kb,
               29 - (tested.day_id - past.day_id) AS x,
               CAST(coalesce(past.data_kb, 0) AS HUGEINT) AS y
        FROM cells AS tested JOIN cells AS past ON {null_safe_join_condition("tested", "past")}
        WHERE tested.day_id - past.day_id BETWEEN 1 AND 28),
    sums AS (
        SELECT {SUBSCRIBER}, day_id, data_kb, sum(y) AS total,
               28 * sum(x * y) - 406 * sum(y) AS sxy, 28 * sum(y * y) - sum(y) * sum(y) AS syy
        FROM pairs GROUP BY ALL HAVING count(*) >= 14)
    SELECT {SUBSCRIBER}, day_id, data_kb, total / 28 + sxy / 51156 * 14.5 AS expected_kb,
           sqrt((51156 * syy - sxy * sxy) / (51156 * 28 * 26)) AS residual_sd
    FROM sums WHERE residual_sd > 0 AND abs(data_kb - expected_kb) > 4 * residual_sd"""
