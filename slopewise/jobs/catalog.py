"""Keys, schemas and shared trend specs for the subscriber tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.snapshot import select_record_per_group
from slopewise.plans.calendar import DAILY
from slopewise.plans.spec import TrendSpec

# A subscriber is one registration; it may have several phone lines.
SUBSCRIBER = ("analytic_id", "register_date")
LINE = "crm_subscription_id"
LOAD_DATE = "ddate"

# Identifier and date columns of the source tables, which are never measures.
NON_MEASURES = (
    "analytic_id",
    "register_date",
    "crm_subscription_id",
    "day_id",
    "month_id",
    "ddate",
    "register_status_date",
)

# A month's records are due by this day of the next month, when the monthly run starts.
CLOSING_DAY = 10

# Default historical scoring day for the rerun jobs.
RERUN_DAY = date(2019, 4, 20)

# Default spec: range 7, window 3, stride 2, four scoring months, earliest loaded record per period.
FOUR_MONTHS = TrendSpec(
    keys=SUBSCRIBER,
    date_column="month_id",
    exclude=NON_MEASURES,
    order_by=(LOAD_DATE, LINE, "month_id"),
)
NEWEST_MONTH = FOUR_MONTHS.but(num_month=1)
DATA_REVENUE = NEWEST_MONTH.but(measures=["data_rev"])
DATA_REVENUE_BY_LINE = DATA_REVENUE.but(keys=[LINE], order_by=(LOAD_DATE, "month_id"))
RESTATED_DATA_REVENUE = DATA_REVENUE.but(
    num_month=4, order_by=(f"-{LOAD_DATE}", LINE, "month_id")
)
BILLED_MEASURES = ("voice_rev", "data_rev", "sms_rev")

NINETY_DAYS = NEWEST_MONTH.but(
    date_column="day_id", mode=DAILY, feature_range=90, order_by=(LOAD_DATE, LINE)
)
THIRTY_DAY_WINDOWS = NINETY_DAYS.but(window_size=30, stride_size=15)
FOUR_WEEKS = NINETY_DAYS.but(feature_range=28, window_size=14, stride_size=7)
DATA_TRAFFIC = FOUR_WEEKS.but(measures=["data_kb"])

# Streaming sources need explicit schemas because their input files may not exist yet.
REVENUE_SCHEMA = """
    crm_subscription_id bigint, analytic_id bigint, register_date date, month_id timestamp_ntz,
    ddate date, register_status_date date, voice_rev decimal(12,2), data_rev decimal(12,2),
    sms_rev decimal(12,2), roaming_rev double"""
USAGE_SCHEMA = """
    crm_subscription_id bigint, analytic_id bigint, register_date date, day_id date,
    month_id date, ddate date, voice_sec int, data_kb int, sms_cnt int"""
CHARGES_SCHEMA = """
    charge_id bigint, analytic_id bigint, register_date date, service_code string,
    charged_at timestamp_ntz, received_at timestamp_ntz, amount decimal(12,2)"""


def get_latest_usage(usage_df: DataFrame) -> DataFrame:
    """Deduplicate usage to the latest record per line and day to avoid double counting."""
    return select_record_per_group(
        usage_df.filter(F.isnotnull("day_id")), [LINE, "day_id"], [LOAD_DATE], "last"
    )
