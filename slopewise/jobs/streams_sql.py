"""DuckDB reference queries that compute the final results of the `streams` jobs in batch."""

from __future__ import annotations

from slopewise.jobs.shared_sql import (
    CLEAN_CHARGES,
    NEWEST_DAY,
    SUBSCRIBER,
    USAGE_CELLS,
    USAGE_MEASURES,
    fits,
    points,
    wide_features,
)

_IS_LATE = "received_at > charged_at + INTERVAL 72 HOUR"
_COUNTED_SUBSCRIBER = f"{SUBSCRIBER}, observed_days"

DAILY_CHARGE_SNAPSHOT = f"""
    SELECT {SUBSCRIBER}, day AS day_id, count(*) AS charge_count,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount_sum,
           first(amount ORDER BY charged_at, charge_id) AS first_amount,
           count(*) FILTER ({_IS_LATE}) AS late_count
    FROM ({CLEAN_CHARGES}) GROUP BY ALL"""

SERVICE_GROUP_VELOCITY = f"""
    WITH records AS (
        SELECT coalesce(service_group, 'unknown') AS service_group, day, amount
        FROM ({CLEAN_CHARGES}) LEFT JOIN services USING (service_code) WHERE NOT ({_IS_LATE})),
    aged AS (
        SELECT service_group, day + age AS month_id, age, sum(amount) AS amount, count(*) AS n
        FROM (SELECT *, CAST(unnest(range(7)) AS INT) AS age FROM records)
        WHERE day + age <= {NEWEST_DAY} GROUP BY ALL),
    {points(["amount"], 7, "service_group")}
    SELECT service_group, month_id AS window_end, CAST(sum(n) AS BIGINT) AS charge_count,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount_sum,
           regr_slope(coalesce(amount, 0), 7 - age) AS velo_m,
           regr_intercept(coalesce(amount, 0), 7 - age) AS velo_b
    FROM panel GROUP BY ALL"""

LAST_ACTIVE_DAY_TRENDS = f"""
    WITH {USAGE_CELLS},
    dated AS (SELECT *, max(day) OVER (PARTITION BY {SUBSCRIBER}) AS own_day FROM cells),
    aged AS (
        SELECT {SUBSCRIBER}, own_day AS month_id, own_day - day AS age, {", ".join(USAGE_MEASURES)},
               CAST(count(*) OVER (PARTITION BY {SUBSCRIBER}) AS INT) AS observed_days
        FROM dated WHERE own_day - day < 28),
    {points(USAGE_MEASURES, 28, _COUNTED_SUBSCRIBER)}, {fits(28, 14, 7, _COUNTED_SUBSCRIBER)}
    SELECT {SUBSCRIBER}, month_id AS scoring_day, observed_days, {wide_features(USAGE_MEASURES)}
    FROM fits GROUP BY ALL"""

WEEKLY_DECLINE_ALERTS = f"""
    WITH {USAGE_CELLS},
    weeks AS (
        SELECT {SUBSCRIBER}, CAST(date_trunc('week', day) AS DATE) + 6 + 7 * age AS week_end,
               CAST(coalesce(sum(data_kb) FILTER (age = 2), 0) AS BIGINT) AS total_tm2,
               CAST(coalesce(sum(data_kb) FILTER (age = 1), 0) AS BIGINT) AS total_tm1,
               CAST(coalesce(sum(data_kb) FILTER (age = 0), 0) AS BIGINT) AS total_tm0
        FROM (SELECT *, unnest([0, 1, 2]) AS age FROM cells) GROUP BY ALL)
    SELECT *, (total_tm0 - total_tm2) / 2 AS velo_m FROM weeks
    WHERE week_end <= {NEWEST_DAY}
      AND total_tm2 > total_tm1 AND total_tm1 > total_tm0 AND total_tm0 <= total_tm2 / 2"""
