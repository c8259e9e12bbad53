"""Helpers to compare a Spark result with a DuckDB statement over the same feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

FEED_TABLES = (
    "raw_subscriptions",
    "subscription_extracts",
    "raw_transactions",
    "raw_web_events",
    "raw_marketing_spend",
    "raw_customers",
    "raw_devices",
    "raw_payment_instruments",
    "raw_sessions",
    "raw_subscription_events",
)


def duckdb_rows(feeds_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feeds_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    return v


def spark_rows(df):
    import os

    os.environ.setdefault("TZ", "UTC")
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, feeds_dir: str, sql: str, limit: int = 5):
    """Return a description of the differences, or '' when the row multisets match."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(feeds_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"spark rows={len(s_rows)} duckdb rows={len(d_rows)}\nonly spark: {only_s}\nonly duckdb: {only_d}"
