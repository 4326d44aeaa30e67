"""DuckDB reference queries for the jobs in `panels`."""

from __future__ import annotations

from collections.abc import Sequence

from slopewise.jobs.shared_sql import (
    CURRENT_USAGE,
    INDICATORS,
    REVENUE_CELLS,
    REVENUE_MEASURES,
    SUBSCRIBER,
    USAGE_CELLS,
    USAGE_MEASURES,
    panel,
)

_USAGE_SUMMARIES = ", ".join(
    f"""CAST(sum({m}) AS BIGINT) AS {m}_sum, avg({m}) AS {m}_avg, min({m}) AS {m}_min,
        max({m}) AS {m}_max, count({m}) AS {m}_count""" for m in USAGE_MEASURES
)


def _wide_panel(
    cells_cte: str, measures: Sequence[str], unit: str, periods: int, months: int
) -> str:
    ages = reversed(range(periods))
    lag_exprs = (
        f"max(if(age = {age}, {m}, NULL)) AS {m}_tm{age}"
        for age in ages
        for m in measures
    )
    return f"""
    WITH {cells_cte}, {panel(measures, unit, periods, months)}
    SELECT {SUBSCRIBER}, month_id, {", ".join(lag_exprs)} FROM panel GROUP BY ALL"""


LATEST_DATES = f"""
    SELECT 'revenue_monthly' AS source_table, CAST(max(month_id) AS DATE) AS latest_date
    FROM revenue_monthly
    UNION ALL SELECT 'usage_daily', max(day_id) FROM usage_daily
    UNION ALL SELECT 'kpi_monthly', max(day) FROM ({INDICATORS})
    UNION ALL SELECT 'charges', CAST(max(charged_at) AS DATE) FROM charges"""

SEVEN_MONTHS_OF_REVENUE = """
    FROM revenue_monthly
    WHERE CAST(month_id AS DATE) > DATE '2018-09-20'
      AND CAST(month_id AS DATE) <= DATE '2019-04-20'"""

NINETY_DAYS_OF_USAGE = (
    "FROM usage_daily WHERE day_id > (SELECT max(day_id) FROM usage_daily) - 90"
)

FIRST_DAILY_RECORDS = f"""
    SELECT {SUBSCRIBER}, day_id, voice_sec, data_kb, sms_cnt, count(*) OVER cell AS record_count
    FROM usage_daily WHERE day_id IS NOT NULL
    WINDOW cell AS (PARTITION BY {SUBSCRIBER}, day_id)
    QUALIFY row_number() OVER (cell ORDER BY ddate, crm_subscription_id) = 1"""

MONTHLY_USAGE_SUMMARY = f"""
    SELECT {SUBSCRIBER}, CAST(date_trunc('month', day_id) AS DATE) AS month_id, {_USAGE_SUMMARIES}
    FROM ({CURRENT_USAGE}) GROUP BY 1, 2, 3"""

MONTHLY_PANEL = _wide_panel(REVENUE_CELLS, REVENUE_MEASURES, "month", 7, months=1)

FOUR_MONTHLY_PANELS = _wide_panel(REVENUE_CELLS, REVENUE_MEASURES, "month", 7, months=4)

WIDE_DAILY_PANEL = _wide_panel(USAGE_CELLS, USAGE_MEASURES, "day", 90, months=1)

DAILY_PANEL = f"""
    WITH {USAGE_CELLS}, {panel(USAGE_MEASURES, "day", 90)}
    SELECT * EXCLUDE (observed) FROM panel"""

FOUR_DAILY_PANELS = f"""
    WITH {USAGE_CELLS}, {panel(USAGE_MEASURES, "day", 90, months=4)}
    SELECT * EXCLUDE (observed) FROM panel"""

ZERO_FILLED_REVENUE = f"""
    WITH {REVENUE_CELLS}, {panel(REVENUE_MEASURES, "month", 7)}
    SELECT {SUBSCRIBER}, age,
           CAST(date_trunc('month', month_id) - to_months(age) AS DATE) AS period_start,
           7 - age AS x, observed, coalesce(voice_rev, 0) AS voice_rev,
           coalesce(data_rev, 0) AS data_rev, coalesce(sms_rev, 0) AS sms_rev,
           if(isfinite(roaming_rev), roaming_rev, 0) AS roaming_rev
    FROM panel"""
