"""Small hand-built feeds with known answers (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mrrflow.sources.feeds import FEED_SCHEMAS


def ts(month: int, day: int, hour: int = 0, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, hour)


def d(month: int, day: int, year: int = 2024) -> dt.date:
    return dt.date(year, month, day)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.000000001"))


# Subscription versions of three made-up customers A, B and C.
SUBSCRIPTION_ROWS = [
    ("s1", "A", "basic", "Trialing", ts(1, 1), ts(1, 2), 0, ts(1, 1)),
    ("s1", "A", "basic", "active", ts(1, 3), ts(1, 4), 49, ts(1, 3)),
    ("s1", "A", "basic", "active", ts(1, 3), ts(1, 4), 49, ts(1, 4)),
    ("s1", "A", "pro", "active", ts(1, 5), ts(1, 6), 99, ts(1, 5)),
    ("s1", "A", "pro", "cancelled", ts(1, 7), ts(1, 7), 0, ts(1, 7)),
    ("s2", "A", "basic", "active", ts(1, 10), None, 49, ts(1, 10)),
    ("s3", "B", "pro", "active", ts(1, 2), ts(1, 4), 99, ts(1, 2)),
    ("s3", "B", "pro", "cancelled", ts(1, 2), ts(1, 4), 0, ts(1, 3)),
    ("s3", "B", "basic", "active", ts(1, 5), ts(1, 6), 49, ts(1, 5)),
    ("s4", "C", "basic", "active", ts(1, 6), ts(1, 4), 49, ts(1, 6)),
    (None, "C", "basic", "active", ts(1, 1), ts(1, 10), 49, ts(1, 1)),
]

# Web hits of made-up users.
EVENT_ROWS = [
    (ts(1, 1, 9), "A", "signup", "google", "cpc", "spring"),
    (ts(1, 1, 9), "A", "SIGNUP", "Google", "CPC", "Spring"),
    (ts(1, 1, 10), "A", "start_trial", "", "", ""),
    (ts(1, 3, 8), "A", "signup", "newsletter", "email", None),
    (ts(1, 2, 9), "B", "signup", "blog", "referral", "paid_search"),
    (ts(11, 1, 9, 2023), "D", "signup", "facebook", "social", None),
    (ts(12, 6, 12, 2023), "E", "signup", "bing", None, None),
    (ts(1, 4, 9), "E", "signup", "blog", "referral", None),
]

# Payments: t1 is A's purchase, reversed later by a refund with the same id.
TRANSACTION_ROWS = [
    (1, "A", ts(1, 3, 12), 49, "Purchase"),
    (1, "A", ts(1, 4, 12), 49, "refund"),
    (2, "A", ts(1, 5, 12), 49, "purchase"),
    (3, "D", ts(1, 5, 12), 49, "purchase"),
    (4, "E", ts(1, 5, 12), 49, "purchase"),
    (5, "F", ts(1, 5, 12), 49, "purchase"),
]

# Daily spend; the second brand_search row on 01-01 is a restatement with a lower cost.
SPEND_ROWS = [
    (d(1, 1), "brand_search", 100, 10, 400),
    (d(1, 1), "brand_search", 80, 8, 320),
    (d(1, 1), "newsletter", 20, 2, 80),
    (d(1, 2), "paid_search", 60, 6, 240),
    (d(1, 8), "brand_search", 500, 50, 2000),
]


def subscriptions_df(spark, rows=None):
    rows = SUBSCRIPTION_ROWS if rows is None else rows
    data = [r[:6] + (money(r[6]), r[7]) for r in rows]
    return spark.createDataFrame(data, FEED_SCHEMAS["raw_subscriptions"])


def events_df(spark, rows=None):
    return spark.createDataFrame(EVENT_ROWS if rows is None else rows, FEED_SCHEMAS["raw_web_events"])


def transactions_df(spark, rows=None):
    rows = TRANSACTION_ROWS if rows is None else rows
    return spark.createDataFrame([r[:3] + (money(r[3]), r[4]) for r in rows], FEED_SCHEMAS["raw_transactions"])


def spend_df(spark, rows=None):
    rows = SPEND_ROWS if rows is None else rows
    return spark.createDataFrame([(r[0], r[1], money(r[2]), r[3], r[4]) for r in rows], FEED_SCHEMAS["raw_marketing_spend"])
