"""Approximate answers within their budgets, model quality on held-out months, and fits against brute force."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from mrrflow.operators import accounts, approx
from mrrflow.plans.build import Build


@pytest.fixture(scope="module")
def build(spark, data_dir):
    return Build(spark, f"{data_dir}/sf0.01")


def test_approx_active_customers_within_two_percent(build):
    est = {r.date: r.active_customers_estimate for r in approx.approx_daily_active_customers(build.customer_days).collect()}
    exact = {
        r.date: r.n
        for r in build.customer_days.groupBy("date")
        .agg(F.count_distinct(F.when(F.col("is_active"), F.col("customer_id"))).alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert (n == 0 and est[day] == 0) or abs(est[day] - n) <= 0.02 * n, day


def test_approx_quantiles_within_one_percent_of_rank(build):
    out = approx.approx_mrr_quantiles(build.customer_days).collect()
    values = (
        build.customer_days.filter(F.col("is_active") & F.col("mrr").isNotNull())
        .groupBy("date")
        .agg(F.collect_list(F.col("mrr").cast("double")).alias("v"))
        .collect()
    )
    by_day = {r.date: np.array(r.v) for r in values}
    for r in out:
        v = by_day[r.date]
        assert r.active_rows == len(v)
        for q, x in ((0.5, r.mrr_p50), (0.9, r.mrr_p90), (0.99, r.mrr_p99)):
            assert x in set(v)
            assert (v < x).mean() <= q + 0.01 and (v <= x).mean() >= q - 0.01


def test_top_campaigns_and_reach(build):
    events = build.stg_web_events
    top = approx.top_campaigns(events, 20).collect()
    exact = events.filter(F.col("utm_campaign").isNotNull()).groupBy("utm_campaign").count().collect()
    counts = {r.utm_campaign: r["count"] for r in exact}
    n = sum(counts.values())
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r.hits_estimate - counts[r.utm_campaign]) <= 0.001 * n
    reach = approx.approx_campaign_reach(events).collect()
    users = {
        r.utm_campaign: r.n
        for r in events.filter(F.col("utm_campaign").isNotNull())
        .groupBy("utm_campaign")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    for r in reach:
        assert r.hits == counts[r.utm_campaign]
        assert abs(r.users_estimate - users[r.utm_campaign]) <= 0.02 * users[r.utm_campaign]


def _auc(y, p):
    order = np.argsort(p, kind="mergesort")
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    for v in np.unique(p):
        tie = p == v
        ranks[tie] = ranks[tie].mean()
    n1 = y.sum()
    n0 = len(y) - n1
    return (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_heavy_hitter_summary_bounds_with_few_counters(spark):
    """With few tracked tags among many made-up ones, estimates stay within N / 11 and the big tags survive."""
    import random

    rnd = random.Random(5)
    rows = [("big",)] * 400 + [("mid",)] * 200 + [(f"junk{rnd.randrange(5000)}",) for _ in range(1400)]
    rnd.shuffle(rows)
    events = spark.createDataFrame(rows, "utm_campaign string").repartition(4)
    top = {r.utm_campaign: r.hits_estimate for r in approx.top_campaigns(events, 20, tracked=64).collect()}
    n = len(rows)
    assert "big" in top and "mid" in top
    assert 400 - n / 11 <= top["big"] <= 400 and 200 - n / 11 <= top["mid"] <= 200


def test_accounts_sharing_counts_each_account_once(spark):
    rows = [("A", 1), ("A", 1), ("B", 1), ("B", 2), ("C", 2), ("D", 2), ("E", None), (None, 1), ("F", 3)]
    uses = spark.createDataFrame(rows, "customer_id string, device_id long")
    found = accounts.accounts_sharing(uses, "device_id", "n").collect()
    assert {r.customer_id: r.n for r in found} == {"A": 2, "B": 3, "C": 3, "D": 3, "F": 1}


def _rounded(df):
    columns = [F.round(c, 9).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes]
    return sorted(map(str, df.select(columns).collect()))
