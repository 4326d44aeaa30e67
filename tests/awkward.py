"""Generate small synthetic subscriber tables with a high rate of edge cases.

The test data covers null keys, ties, duplicates, restatements under different keys, gaps, extreme
values, outlier dates and malformed strings.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

SUBSCRIBERS = [
    {"analytic_id": analytic_id, "register_date": register_date}
    for analytic_id in (None, 0, 1, 2, -3)
    for register_date in (None, date(1970, 1, 1), date(2018, 3, 31), date(2018, 10, 15))
]
LINES = range(1, 41)
AMOUNTS = [
    None,
    *map(Decimal, ("0", "0.10", "0.20", "0.30", "19.99", "-5.25", "120", "99999.99")),
]
COUNTS = [None, 0, 1, 5, 5, 40, 700, 900, -2]
DOUBLES = [None, float("nan"), 0.0, -0.0, 1.5, -2.25, 1e5]
INVALID_DATES = [
    None,
    "",
    "N/A",
    "2019-13-31",
    "2019-02-30",
    "31/03/2019",
    "2019-9-1",
    "0000-01-01",
]
INVALID_DATES += [
    "2019-09-30 ",
    "2019-09-30\n",
    "2019-09-30T00:00",
    "２０１９-09-30",
    "2020",
]
SERVICES = {
    "VOI": "voice",
    "DAT": "data",
    "SMS": "sms",
    "ROA": "roaming",
    "FEE": "fee",
    "SS": "x",
}
SERVICE_CODES = [*SERVICES, None, "", " dat ", "voi", "\tSMS", "ß", "ſms", "NEW"]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "revenue_monthly": _generate_revenue(rng),
        "usage_daily": _generate_usage(rng),
        "kpi_monthly": _generate_kpis(rng),
        "charges": _generate_charges(rng),
        "subscriptions": _generate_subscriptions(rng),
        "churn_labels": _generate_labels(rng),
        "scoring_requests": _generate_requests(rng),
        "revenue_feed": _generate_feed(rng),
        "services": [
            {"service_code": code, "service_group": group, "service_name": code}
            for code, group in SERVICES.items()
        ],
        "run_configs": _generate_settings(rng),
        "lineitem": _generate_shipments(rng),
        "orders": _generate_orders(rng),
    }


def _random_date(rng: Random, start: date, end: date) -> date:
    return start + timedelta(days=rng.randint(0, (end - start).days))


def _random_timestamp(rng: Random, start: date, end: date) -> datetime:
    return datetime.combine(
        _random_date(rng, start, end), rng.choice([time.min, time(2), time.max])
    )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_loads(rng: Random, subscription_id: int, due_date: date) -> list[dict]:
    """Generate 1-3 versions of a subscription period, occasionally under another subscriber key."""
    delays = rng.sample([1, 2, 4, 9, 10, 11, 45, 200], rng.choice([1, 1, 2, 3]))
    subscribers = [SUBSCRIBERS[subscription_id % len(SUBSCRIBERS)]] * 19 + [
        SUBSCRIBERS[0]
    ]
    return [
        {
            "crm_subscription_id": subscription_id,
            "ddate": due_date + timedelta(days=delay),
            **rng.choice(subscribers),
        }
        for delay in delays
    ]


def _sample_active_periods(rng: Random, periods: list, fraction: float) -> list:
    """Sample periods from a random subrange that may start late or end early."""
    start = rng.choice([0, rng.randrange(len(periods))])
    end = rng.choice([len(periods), rng.randint(start, len(periods))])
    return [period for period in periods[start:end] if rng.random() < fraction]


def _month_ranges() -> list[tuple[date, date]]:
    """Return the first and last day of each month from 2018-01 to 2019-05, excluding 2019-01."""
    month_starts = [date(2018 + i // 12, i % 12 + 1, 1) for i in range(18)]
    months = [
        (start, next_start - timedelta(1))
        for start, next_start in zip(month_starts, month_starts[1:])
    ]
    return [month for month in months if month[0] != date(2019, 1, 1)]


def _generate_revenue(rng: Random) -> list[dict]:
    record_keys = {(1, datetime(2019, 5, 31, 23, 59)), (2, datetime(2001, 1, 1))}
    record_keys |= {
        (3, datetime(2019, 4, 20, 23, 59)),
        (3, datetime(2018, 9, 20, 23, 59)),
    }
    for subscription_id in LINES:
        for start, end in _sample_active_periods(rng, _month_ranges(), 0.8):
            record_keys.add((subscription_id, datetime.combine(start, time.min)))
            if rng.random() < 0.3:
                record_keys.add((subscription_id, _random_timestamp(rng, start, end)))
    rows = [
        {**load, "month_id": timestamp}
        for subscription_id, timestamp in sorted(record_keys)
        for load in _generate_loads(
            rng, subscription_id, timestamp.date().replace(day=1) + timedelta(30)
        )
    ]
    rows += [
        load
        for subscription_id in LINES[:4]
        for load in _generate_loads(rng, subscription_id, date(2019, 5, 31))
    ]
    for row in rows:
        row |= {
            name: rng.choice(AMOUNTS) for name in ("voice_rev", "data_rev", "sms_rev")
        }
        row["roaming_rev"] = rng.choice(DOUBLES)
    return _add_duplicates(rng, rows)


def _generate_usage(rng: Random) -> list[dict]:
    max_date = _random_date(rng, date(2019, 5, 15), date(2019, 5, 31))
    days = [
        max_date - timedelta(age) for age in reversed(range(225)) if age not in (2, 30)
    ]
    rows = [
        {**load, "day_id": day}
        for day in (None, max_date)
        for load in _generate_loads(rng, 0, max_date)
    ]
    for subscription_id in LINES:
        for day in _sample_active_periods(rng, days, rng.choice([0.05, 0.5, 0.95])):
            billing_date = rng.choice([day] * 8 + [day + timedelta(20), None])
            month = billing_date and billing_date.replace(day=1)
            date_fields = {"day_id": day, "month_id": month}
            rows += [
                load | date_fields
                for load in _generate_loads(rng, subscription_id, day)
            ]
    for row in rows:
        row |= {name: rng.choice(COUNTS) for name in ("voice_sec", "sms_cnt")}
        row["data_kb"] = 2**31 - 1 if rng.random() < 0.01 else rng.choice(COUNTS)
    return _add_duplicates(rng, rows)


def _generate_kpis(rng: Random) -> list[dict]:
    rows = []
    for subscription_id in LINES:
        due_dates = {
            end.isoformat(): end
            for _, end in _sample_active_periods(rng, _month_ranges(), 0.8)
        }
        due_dates[INVALID_DATES[subscription_id % len(INVALID_DATES)]] = date(
            2019, 5, 31
        )
        for month_id, due_date in due_dates.items():
            rows += [
                {**load, "month_id": month_id}
                for load in _generate_loads(rng, subscription_id, due_date)
            ]
    for row in rows:
        row |= {
            name: rng.choice(DOUBLES)
            for name in ("data_down_mb", "accelerator_pack_amt")
        }
        row |= {
            "developer_api_cnt": rng.choice([*COUNTS, 2**31 - 1]),
            "day_id": 20190531,
        }
        row |= {"data_total_bytes": rng.randrange(10**11), "fax_page_cnt": 0}
    return _add_duplicates(rng, rows)


def _generate_charges(rng: Random) -> list[dict]:
    delays = [
        timedelta(0),
        timedelta(hours=72),
        timedelta(hours=72, microseconds=1),
        timedelta(30),
    ]
    rows = []
    for charge_id in rng.sample(range(10_000), 1500):
        start = rng.choice([date(2018, 9, 1), date(2019, 5, 10)])
        charged_at = _random_timestamp(rng, start, date(2019, 5, 20))
        rows.append(
            {
                "charge_id": charge_id,
                **rng.choice(SUBSCRIBERS),
                "service_code": rng.choice(SERVICE_CODES),
                "charged_at": charged_at,
                "received_at": charged_at + rng.choice(delays),
                "amount": rng.choice(AMOUNTS),
            }
        )
    return _add_duplicates(rng, rows)


def _generate_subscriptions(rng: Random) -> list[dict]:
    subscription_ids = range(4, 60)
    return [
        {
            "crm_subscription_id": subscription_id,
            "plan_code": (
                "LONE"
                if subscription_id == 20
                else rng.choice([None, "", "A", "a", "B"])
            ),
            "region_code": rng.choice([None, "", "R1", "R2"]),
            "previous_subscription_id": rng.choice(
                [None, subscription_id, 1, 999, *rng.sample(subscription_ids, 4)]
            ),
        }
        for subscription_id in subscription_ids
    ]


def _generate_labels(rng: Random) -> list[dict]:
    known_subscribers = [
        subscriber
        for subscriber in SUBSCRIBERS
        if subscriber["analytic_id"] is not None
    ]
    return [
        {
            "label_id": label_id,
            **rng.choice([*known_subscribers, {"analytic_id": 99}]),
            "month_id": _random_date(rng, date(2017, 10, 1), date(2020, 1, 31)),
            "churned": rng.random() < 0.3,
        }
        for label_id in range(500)
    ]


def _generate_requests(rng: Random) -> list[dict]:
    days = [_random_date(rng, date(2018, 9, 20), date(2019, 7, 10)) for _ in range(150)]
    return [
        {
            "request_id": request_id,
            **rng.choice([*SUBSCRIBERS, {"analytic_id": 99}]),
            "scoring_day": rng.choice([None, date(2019, 5, 1), *rng.sample(days, 4)]),
            "campaign": "retention",
        }
        for request_id in range(600)
    ]


def _generate_feed(rng: Random) -> list[dict]:
    valid_fields = [
        "70",
        "41",
        "2018-02-28",
        "2019-03-01",
        "1.5",
        "-20.25",
        "0",
        "3.10",
    ]
    edge_cases = [text for text in INVALID_DATES if text is not None]
    edge_cases += [
        "NaN",
        "nan",
        " 7 ",
        "+3",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "١٢",
        "a|b",
        "\t1",
        "-0.00",
    ]
    edge_cases += [
        "9" * 10,
        "9" * 11,
        "9" * 18,
        "9" * 19,
        " 2020-02-29 ",
        "1000-01-01",
        "  ",
        "1\n",
    ]
    lines = [
        None,
        "",
        "|" * 7,
        "|".join(valid_fields[:7]),
        "|".join(valid_fields * 400),
        "|".join(valid_fields) + "|",
    ]
    for position in range(len(valid_fields)):
        lines += [
            "|".join([*valid_fields[:position], text, *valid_fields[position + 1 :]])
            for text in edge_cases
        ]
    lines += [
        "|".join(rng.choice([field, field, ""]) for field in valid_fields)
        for _ in range(40)
    ]
    return [
        {"line_id": i, "file_name": "a.txt", "raw_line": line}
        for i, line in enumerate(lines)
    ]


def _generate_settings(rng: Random) -> list[dict]:
    days = [date(2019, 3, 30), date(2019, 4, 9), date(2019, 7, 31), date(1990, 1, 1)]
    return [
        {
            "run_id": run_id,
            "period_mode": rng.choice(
                ["monthly"] * 5 + ["daily"] * 3 + [None, "monthly "]
            ),
            "feature_range": rng.choice([None, 1, 2, 5, 7, 7, 12, 12, 25, 40]),
            "window_size": rng.choice([None, 1, 2, 2, 3, 3, 4, 7]),
            "stride_size": rng.choice([None, -1, 0, 1, 2, 2, 5, 2**31 - 1]),
            "start_period": rng.choice([None, 0, -4, 2**31 - 1]),
            "num_month": rng.choice([None, 0, 1, 1, 2, 3, 5, 14]),
            "scoring_day": rng.choice([None, None, *days]),
        }
        for run_id in range(80)
    ]


def _generate_shipments(rng: Random) -> list[dict]:
    rows = [
        {
            "l_orderkey": i,
            "l_suppkey": rng.choice([None, 0, 1, 2]),
            "l_returnflag": rng.choice([None, "", "A", "a"]),
            "l_shipdate": (
                _random_timestamp(rng, date(1999, 1, 1), date(2000, 3, 30))
                if i % 20
                else None
            ),
            "l_quantity": rng.choice([*DOUBLES, float("inf")]),
            "l_extendedprice": rng.choice([*DOUBLES, float("-inf")]),
        }
        for i in range(300)
    ]
    return _add_duplicates(rng, rows)


def _generate_orders(rng: Random) -> list[dict]:
    return [
        {
            "o_orderkey": i,
            "o_custkey": rng.choice([None, *range(20)]),
            "o_orderdate": (
                _random_timestamp(rng, date(1999, 1, 1), date(2000, 3, 30))
                if i % 20
                else None
            ),
            "o_totalprice": rng.choice(DOUBLES),
        }
        for i in range(60)
    ]
