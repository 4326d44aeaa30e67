"""DuckDB reference queries that compute exact results for the jobs in `quality`."""

from __future__ import annotations

from slopewise.jobs.shared_sql import (
    INDICATOR_CELLS,
    INDICATOR_MEASURES,
    LAST_LOADED,
    NEWEST_DAY,
    NEWEST_MONTH,
    REVENUE,
    REVENUE_CELLS,
    REVENUE_MEASURES,
    SUBSCRIBER,
    USAGE_CELLS,
    fits,
    lag,
    newest_velocities,
    panel,
    null_safe_join_condition,
    windowed,
)

REVENUE_GRAIN = f"""
    WITH distinct_rows AS (
        SELECT *, CAST(date_trunc('month', month_id) AS DATE) AS period, count(*) AS copies
        FROM revenue_monthly GROUP BY ALL),
    sized AS (
        SELECT *, count(*) OVER entity AS entity_rows, row_number() OVER entity = 1 AS is_first
        FROM distinct_rows WINDOW entity AS (PARTITION BY period, {SUBSCRIBER}))
    SELECT period AS month_id, CAST(sum(copies) AS BIGINT) AS row_count,
           CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
           count(*) FILTER (is_first) AS entity_count,
           count(*) FILTER (is_first AND entity_rows > 1) AS crowded_entities,
           max(entity_rows) AS max_entity_rows,
           count(*) FILTER (analytic_id IS NULL OR register_date IS NULL) AS null_key_rows,
           4 * count(*) - count(voice_rev) - count(data_rev) - count(sms_rev)
               - count(*) FILTER (isfinite(roaming_rev)) AS missing_values,
           count(*) FILTER (ddate > period + INTERVAL 1 MONTH + INTERVAL 9 DAY) AS late_rows
    FROM sized GROUP BY period"""

DAILY_COVERAGE = f"""
    WITH days AS (
        SELECT (SELECT max(day_id) FROM usage_daily) - CAST(back AS INT) AS day_id,
               CAST(back AS INT) AS age
        FROM range(90) AS ages(back)),
    in_range AS (SELECT day_id, ({SUBSCRIBER}) AS entity FROM usage_daily JOIN days USING (day_id))
    SELECT days.*, count(in_range.day_id) AS record_count, count(DISTINCT entity) AS entity_count,
           (SELECT count(DISTINCT entity) FROM in_range) - entity_count AS absent_entities,
           record_count = 0 AS day_missing
    FROM days LEFT JOIN in_range USING (day_id)
    WHERE days.day_id IS NOT NULL GROUP BY days.day_id, age"""

ENTITIES_IN_RANGE = f"""
    WITH scoring AS (
        SELECT *, unnest([7, 28, 90]) AS feature_range
        FROM (SELECT DISTINCT day_id AS scoring_day FROM usage_daily))
    SELECT scoring.*, count(DISTINCT ({SUBSCRIBER})) AS entity_count
    FROM scoring JOIN usage_daily ON day_id > scoring_day - feature_range AND day_id <= scoring_day
    GROUP BY ALL"""

LATE_LOAD_EFFECTS = f"""
    WITH records AS ({REVENUE}),
    runs AS (
        SELECT CAST({NEWEST_DAY} - to_months(CAST(back AS INT)) AS DATE) AS scored,
               unnest([false, true]) AS is_rebuilt
        FROM range(4) AS steps(back)),
    aged AS (
        SELECT {SUBSCRIBER}, scored, is_rebuilt, date_diff('month', day, scored) AS age, data_rev
        FROM records JOIN runs ON date_diff('month', day, scored) BETWEEN 0 AND 6
         AND (is_rebuilt OR ddate <= last_day(scored) + 10)
        QUALIFY row_number() OVER (
            PARTITION BY {SUBSCRIBER}, scored, is_rebuilt, age ORDER BY {LAST_LOADED}) = 1),
    slopes AS (
        SELECT {SUBSCRIBER}, scored, is_rebuilt,
               ({lag("data_rev", 0)} - {lag("data_rev", 2)}) / 2 AS velo_m
        FROM aged GROUP BY ALL),
    pairs AS (
        SELECT {SUBSCRIBER}, scored, max(velo_m) FILTER (is_rebuilt) AS rebuilt,
               max(velo_m) FILTER (NOT is_rebuilt) AS original
        FROM slopes GROUP BY ALL)
    SELECT scored AS month_id, count(*) AS entity_count,
           count(*) FILTER (original IS NULL) AS missed_entities,
           count(*) FILTER (original <> rebuilt) AS changed_entities,
           count(*) FILTER (sign(original) <> sign(rebuilt)) AS changed_direction,
           avg(abs(rebuilt - original)) AS mean_abs_change
    FROM pairs GROUP BY ALL"""

INDICATOR_FEATURE_PROFILE = f"""
    WITH {INDICATOR_CELLS}, {panel(INDICATOR_MEASURES, "month", 7)}, {fits()},
    features AS (
        SELECT measure, if(kind LIKE 'velo%', kind || '_wm' || j, kind) AS feature, value
        FROM fits UNPIVOT (value FOR kind IN (velo_m, velo_b, accel_m, accel_b))
        WHERE kind LIKE 'velo%' OR j = 0)
    SELECT measure, feature, count(*) AS entity_count, avg(value) AS mean_value,
           stddev_pop(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
    FROM features GROUP BY ALL"""

INDICATOR_VELOCITIES = f"""
    WITH {INDICATOR_CELLS}, {panel(INDICATOR_MEASURES, "month", 7)}
    SELECT {SUBSCRIBER}, measure, ({lag("y", 0)} - {lag("y", 2)}) / 2 AS velo_m
    FROM points GROUP BY ALL"""

INDICATOR_CORRELATIONS = f"""
    WITH velocities AS ({INDICATOR_VELOCITIES}),
    measures AS (
        SELECT column_name AS measure FROM (DESCRIBE kpi_monthly)
        WHERE regexp_full_match(column_name, '{INDICATOR_MEASURES[0]}')),
    correlated AS (
        SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS entities,
               if(min(a.velo_m) < max(a.velo_m) AND min(b.velo_m) < max(b.velo_m),
                  corr(a.velo_m, b.velo_m), NULL) AS correlation
        FROM velocities AS a JOIN velocities AS b ON {null_safe_join_condition("a", "b")} GROUP BY ALL)
    SELECT a.measure AS measure_a, b.measure AS measure_b,
           coalesce(entities, 0) AS entity_count, correlation
    FROM measures AS a JOIN measures AS b ON a.measure < b.measure
    LEFT JOIN correlated AS c ON c.measure_a = a.measure AND c.measure_b = b.measure"""

REVENUE_VELOCITIES = f"""
    WITH {REVENUE_CELLS}, {panel(REVENUE_MEASURES, "month", 7, months=4)},
    {newest_velocities(REVENUE_MEASURES)}
    FROM newest_velocities"""

VELOCITY_DRIFT = f"""
    WITH velocities AS (
        SELECT *, month_id = (SELECT date_trunc('month', max(month_id)) - INTERVAL 3 MONTH
                              FROM revenue_monthly) AS is_baseline
        FROM ({REVENUE_VELOCITIES}) WHERE measure != 'roaming_rev'),
    cut_points AS (
        SELECT measure, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
        FROM (SELECT measure, list(velo_m ORDER BY velo_m) AS sorted
              FROM velocities WHERE is_baseline GROUP BY ALL)),
    binned AS (
        SELECT *, len([cut FOR cut IN cuts IF cut < velo_m]) AS own_bin, unnest(range(10)) AS bin
        FROM velocities JOIN cut_points USING (measure)),
    shares AS (
        SELECT measure, month_id, is_baseline, bin, count(*) AS entity_count,
               (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS portion
        FROM binned GROUP BY ALL)
    SELECT measure, p.month_id, p.entity_count,
           sum((p.portion - q.portion) * ln(p.portion / q.portion)) AS psi
    FROM shares AS p JOIN shares AS q USING (measure, bin)
    WHERE q.is_baseline AND NOT p.is_baseline GROUP BY ALL"""

TRAFFIC_FIT_QUALITY = f"""
    WITH {USAGE_CELLS}, {panel(["data_kb"], "day", 90)}, {windowed(90, 30, 15)},
    sums AS (
        SELECT {SUBSCRIBER}, month_id, j AS window_no,
               30 * sum(x * x) - sum(x) * sum(x) AS sxx,
               30 * sum(x * y) - sum(x) * sum(y) AS sxy,
               30 * sum(y * y) - sum(y) * sum(y) AS syy
        FROM (SELECT * REPLACE (CAST(y AS HUGEINT) AS y) FROM windowed) GROUP BY ALL)
    SELECT * EXCLUDE (sxx, sxy, syy), sxy / sxx AS velo_m,
           sxy * sxy / nullif(sxx * syy, 0) AS r_squared,
           sqrt((sxx * syy - sxy * sxy) / (28 * sxx * sxx)) AS slope_stderr
    FROM sums"""

TRAFFIC_VELOCITY_WITHOUT_GAPS = f"""
    WITH {USAGE_CELLS}, {panel(["data_kb"], "day", 28)}
    SELECT {SUBSCRIBER}, month_id, CAST(count(data_kb) AS INT) AS usable_days,
           regr_slope(coalesce(data_kb, 0), 28 - age) AS velo_m,
           if(count(data_kb) > 1, regr_slope(data_kb, 28 - age), NULL) AS observed_velo_m
    FROM panel GROUP BY ALL"""

BACKTEST_ERRORS = f"""
    WITH {REVENUE_CELLS}, {panel(["data_rev"], "month", 8, months=12, newest=NEWEST_MONTH)},
    errors AS (
        SELECT {SUBSCRIBER}, month_id AS target_month, window_size,
               regr_intercept(coalesce(data_rev, 0), -age) FILTER (age BETWEEN 1 AND window_size)
                   - {lag("data_rev", 0)} AS error,
               {lag("data_rev", 1)} - {lag("data_rev", 0)} AS naive_error
        FROM (SELECT *, unnest([2, 3, 4, 5, 6, 7]) AS window_size FROM panel)
        GROUP BY ALL HAVING bool_or(observed AND age > 0))
    SELECT target_month, window_size, count(*) AS entity_count, avg(error) AS bias,
           avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
           avg(abs(naive_error)) AS naive_mae
    FROM errors GROUP BY ALL"""
