"""DuckDB reference queries for the final contents of the tables maintained by the `tables` jobs."""

from __future__ import annotations

from slopewise.jobs.shared_sql import (
    CLEAN_CHARGES,
    FIRST_LOADED,
    LAST_LOADED,
    NEWEST_DAY,
    NEWEST_MONTH,
    REVENUE,
    REVENUE_CELLS,
    REVENUE_MEASURES,
    SUBSCRIBER,
    USAGE_CELLS,
    first_cells,
    fits,
    panel,
    points,
    null_safe_join_condition,
    wide_features,
    wide_trends,
)

_APRIL_LOADS = f"{REVENUE} WHERE ddate <= '2019-05-03'"
_NEWEST_REVENUE_MONTH = (
    "(SELECT date_trunc('month', max(month_id)) FROM revenue_monthly)"
)
_SERIES = f"SELECT {SUBSCRIBER}, month_id, list(y ORDER BY age) AS series FROM points GROUP BY ALL"


def _sum_amount_sql(condition: str) -> str:
    return f"CAST(coalesce(sum(amount) FILTER ({condition}), 0) AS DECIMAL(22, 2))"


def _feature_history_sql(cells_cte: str, last_month: str) -> str:
    """Build the feature query from the first month with a full lookback through `last_month`."""
    return f"""
    WITH {cells_cte},
    reached AS (
        SELECT {SUBSCRIBER}, CAST(period + to_months(CAST(age AS INT)) AS DATE) AS month_id, age,
               {", ".join(REVENUE_MEASURES)}
        FROM (SELECT *, unnest(range(7)) AS age FROM cells)),
    aged AS (
        FROM reached
        WHERE month_id BETWEEN (SELECT min(period) FROM cells) + INTERVAL 6 MONTH AND {last_month}),
    {points(REVENUE_MEASURES, 7)}, {fits()}
    SELECT {SUBSCRIBER}, month_id, {wide_features(REVENUE_MEASURES)} FROM fits GROUP BY ALL"""


PARSED_BILLING_LINES = r"""
    WITH split AS (
        SELECT line_id, [trim(piece, ' ') FOR piece IN string_split(raw_line, '|')] AS f
        FROM revenue_feed),
    judged AS (
        SELECT *, CASE
            WHEN f IS NULL OR len(f) != 8 THEN 'shape'
            WHEN f[1] = '' OR list_contains(
                [regexp_full_match(x, '[0-9]{0,18}') FOR x IN f[1:2]], false) THEN 'id'
            WHEN f[4] = '' OR list_contains(
                [x = '' OR (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND x >= '0001'
                            AND try_cast(x AS DATE) IS NOT NULL) FOR x IN f[3:4]], false)
                THEN 'date'
            WHEN list_contains(
                [regexp_full_match(x, '|NaN|-?[0-9]{1,10}(\.[0-9]{1,2})?') FOR x IN f[5:8]], false)
                THEN 'amount'
            END AS reject_reason
        FROM split)
    SELECT line_id, reject_reason,
           try_cast(f[1] AS BIGINT) AS crm_subscription_id, try_cast(f[2] AS BIGINT) AS analytic_id,
           try_cast(f[3] AS DATE) AS register_date, try_cast(f[4] AS DATE) AS month_id,
           try_cast(f[5] AS DECIMAL(12, 2)) AS voice_rev,
           try_cast(f[6] AS DECIMAL(12, 2)) AS data_rev,
           try_cast(f[7] AS DECIMAL(12, 2)) AS sms_rev,
           try_cast(nullif(f[8], 'NaN') AS DOUBLE) AS roaming_rev
    FROM (SELECT * REPLACE (if(reject_reason IS NULL, f, NULL) AS f) FROM judged)"""

MONTHLY_AMOUNTS_BY_GROUP = f"""
    SELECT {SUBSCRIBER}, CAST(date_trunc('month', day) AS DATE) AS month_id,
           {_sum_amount_sql("service_group = 'voice'")} AS voice_amt,
           {_sum_amount_sql("service_group = 'data'")} AS data_amt,
           {_sum_amount_sql("service_group = 'sms'")} AS sms_amt,
           {_sum_amount_sql("service_group = 'roaming'")} AS roaming_amt,
           {_sum_amount_sql("coalesce(service_group, '') NOT IN ('voice', 'data', 'sms', 'roaming')")}
               AS other_amt,
           count(*) AS charge_count
    FROM ({CLEAN_CHARGES}) LEFT JOIN services USING (service_code) GROUP BY ALL"""

CURRENT_REVENUE = f"""
    SELECT crm_subscription_id, month_id, {SUBSCRIBER}, ddate, register_status_date,
           {", ".join(REVENUE_MEASURES)}, min(ddate) OVER bill AS first_ddate
    FROM revenue_monthly WHERE month_id IS NOT NULL
    WINDOW bill AS (PARTITION BY crm_subscription_id, month_id)
    QUALIFY row_number() OVER (bill ORDER BY ddate DESC) = 1"""

FOUR_MONTH_WINDOW_TRENDS = wide_trends(
    REVENUE_CELLS, REVENUE_MEASURES, shape=(7, 4, 3), months=4
)

TRENDS_OF_EVERY_MONTH = _feature_history_sql(REVENUE_CELLS, NEWEST_MONTH)

REVISED_HISTORY = f"""
    WITH published AS (
        {_feature_history_sql(first_cells(_APRIL_LOADS, "month"), "DATE '2019-04-01'")}),
    latest AS (
        SELECT *, month_id BETWEEN (SELECT date_trunc('month', min(day)) FROM ({_APRIL_LOADS}))
                                   + INTERVAL 6 MONTH AND '2019-04-01' AS was_published
        FROM ({_feature_history_sql(REVENUE_CELLS, "DATE '2019-05-01'")})),
    revised AS (
        SELECT *, 'kept' AS month_state FROM published WHERE month_id != '2019-04-01'
        UNION ALL
        SELECT * EXCLUDE (was_published), if(was_published, 'rebuilt', 'added') FROM latest
        WHERE was_published IS NOT TRUE OR month_id = '2019-04-01')
    SELECT {SUBSCRIBER}, month_id, month_state, COLUMNS('^(velo|accel)_') FROM revised"""

_REVENUE_LAGS = ", ".join(
    f"first({measure}) FILTER (age = {lag}) AS {measure}_tm{lag}"
    for lag in reversed(range(7))
    for measure in REVENUE_MEASURES
)
_FRESH_REVENUE = (
    f"SELECT *, ddate > '2019-05-03' OR day > '2019-04-30' AS fresh FROM ({REVENUE})"
)
_REFRESH_DAY = f"greatest(DATE '2019-04-30', {NEWEST_DAY})"

REFRESHED_PANEL = f"""
    WITH {first_cells(_FRESH_REVENUE, "month")},
         {panel([*REVENUE_MEASURES, "fresh"], "month", 7, newest=_REFRESH_DAY)}
    SELECT {SUBSCRIBER}, month_id, CAST(count(*) FILTER (fresh) AS INT) AS fresh_months,
           {_REVENUE_LAGS}
    FROM aged GROUP BY ALL"""

_BILLS_AND_LINES = f"""
    {REVENUE} UNION ALL BY NAME
    SELECT *, month_id AS day FROM ({PARSED_BILLING_LINES}) WHERE reject_reason IS NULL"""

CLOSED_MONTH_TRENDS = f"""
    WITH {first_cells(_BILLS_AND_LINES, "month", order=f"line_id NULLS FIRST, {FIRST_LOADED}")},
    {panel(REVENUE_MEASURES, "month", 7, newest="DATE '2019-05-31'")}, {fits()},
    stand_ins AS (
        SELECT {SUBSCRIBER}, CAST(count(line_id) AS INT) AS provisional_months FROM cells
        WHERE period BETWEEN '2018-11-01' AND '2019-05-01' GROUP BY ALL)
    SELECT fits.analytic_id, fits.register_date, month_id, provisional_months,
           {wide_features(REVENUE_MEASURES)}
    FROM fits JOIN stand_ins ON {null_safe_join_condition("fits", "stand_ins")} GROUP BY ALL"""

NEWEST_TRAFFIC_TRENDS = f"""
    WITH {USAGE_CELLS}, {panel(["data_kb"], "day", 28)}, {fits(28, 14, 7)},
    seen AS (SELECT {SUBSCRIBER}, max(day) AS last_seen FROM records GROUP BY ALL)
    SELECT seen.analytic_id, seen.register_date, month_id, last_seen, {wide_features(["data_kb"])}
    FROM fits JOIN seen ON {null_safe_join_condition("fits", "seen")} GROUP BY ALL"""

REPAIRED_TRENDS = f"""
    WITH earlier AS (
        WITH {first_cells(f"{REVENUE} WHERE ddate <= '2019-06-04'", "month", order=LAST_LOADED)},
             {panel(["data_rev"], "month", 7, months=4, newest=_NEWEST_REVENUE_MONTH)}
        {_SERIES}),
    {first_cells(REVENUE, "month", order=LAST_LOADED)},
    {panel(["data_rev"], "month", 7, months=4, newest=NEWEST_MONTH)}, {fits()},
    changes AS (
        SELECT later.* EXCLUDE (series),
               CASE WHEN earlier.series IS NULL THEN 'inserted'
                    WHEN earlier.series = later.series THEN 'unchanged'
                    ELSE 'updated' END AS change_kind
        FROM ({_SERIES}) AS later
        LEFT JOIN earlier ON {null_safe_join_condition("later", "earlier", f"{SUBSCRIBER}, month_id")})
    SELECT changes.* EXCLUDE (change_kind), {wide_features(["data_rev"])}, change_kind
    FROM fits JOIN changes ON {null_safe_join_condition("fits", "changes", f"{SUBSCRIBER}, month_id")} GROUP BY ALL"""
