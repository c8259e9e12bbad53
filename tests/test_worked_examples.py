"""Hand-derived results of the state, lifecycle, attribution and KPI rules on tiny made-up feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import d, events_df, subscriptions_df, transactions_df, ts
from mrrflow.operators import attribution as attr
from mrrflow.operators import staging, state

AS_OF = d(1, 10)


def test_staging_keeps_one_row_per_version(spark):
    staged = staging.stage_subscriptions(subscriptions_df(spark))
    assert staged.count() == 9
    statuses = {r[0] for r in staged.select("status").collect()}
    assert "trialing" in statuses and "Trialing" not in statuses


@pytest.fixture(scope="module")
def attribution_rows(spark):
    hits = staging.flag_paid_traffic(staging.stage_web_events(events_df(spark)))
    tx = staging.stage_transactions(transactions_df(spark))
    return attr.attribution(hits, tx, 30).cache()


def test_attribution_rows(spark, attribution_rows):
    rows = {r.customer_id: r for r in attribution_rows.collect()}
    assert set(rows) == {"A", "B", "D", "E"}
    a, b, dd, e = rows["A"], rows["B"], rows["D"], rows["E"]
    assert a.first_touch_channel_group == "paid" and a.trial_start_ts == ts(1, 1, 10)
    assert a.trial_channel_group == "organic"
    assert a.purchase_ts == ts(1, 3, 12) and a.purchase_touch_ts == ts(1, 3, 8)
    assert a.purchase_channel_group == "organic"
    assert b.first_touch_channel_group == "organic" and b.purchase_ts is None
    assert dd.first_touch_channel_group == "paid" and dd.purchase_ts is None and dd.purchase_touch_ts is None
    assert e.purchase_ts == ts(1, 5, 12) and e.purchase_touch_ts == ts(12, 6, 12, 2023)
    assert e.purchase_channel_group == "paid"


def test_staged_counts(spark):
    assert staging.stage_web_events(events_df(spark)).count() == 7
    assert staging.stage_transactions(transactions_df(spark)).count() == 5


def test_state_ignores_input_order_and_repeats(spark):
    raw = subscriptions_df(spark)
    shuffled = raw.unionByName(raw).repartition(7).orderBy(F.rand(3))
    a = state.customer_days(staging.stage_subscriptions(raw), AS_OF)
    b = state.customer_days(staging.stage_subscriptions(shuffled), AS_OF)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_state_is_independent_of_session_time_zone(spark):
    raw = subscriptions_df(spark)
    utc = state.customer_days(staging.stage_subscriptions(raw), AS_OF).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = state.customer_days(staging.stage_subscriptions(raw), AS_OF).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    def key(r):
        return (r.customer_id, r.date)

    assert [(r.customer_id, r.date, r.status) for r in sorted(utc, key=key)] == [
        (r.customer_id, r.date, r.status) for r in sorted(ny, key=key)
    ]


def test_open_term_runs_to_as_of(spark):
    staged = staging.stage_subscriptions(subscriptions_df(spark))
    days = state.customer_days(staged, dt.date(2024, 1, 12))
    assert {r.date for r in days.filter(F.col("customer_id") == "A").collect()} >= {d(1, 10), d(1, 11), d(1, 12)}
