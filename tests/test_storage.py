"""Refresh, backfill, version history and freshness through real writes and reads."""

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import SUBSCRIPTION_ROWS, d, subscriptions_df, ts
from mrrflow.operators import  staging, state
from mrrflow.sources.feeds import FEED_SCHEMAS
from mrrflow.sources.tables import write_partitioned

LATE_TERM = ("s5", "B", "basic", "active", ts(1, 7), ts(1, 9), 49, ts(1, 10))


def _stored_state(spark, tmp_path, rows, as_of):
    target = str(tmp_path / "customer_day_state")
    days = state.customer_days(staging.stage_subscriptions(subscriptions_df(spark, rows)), as_of)
    write_partitioned(days, target, "date", ("customer_id", "subscription_id"))
    return target


def _keys(df):
    return {(r.customer_id, r.date) for r in df.select("customer_id", "date").collect()}


def _failing(df, after):
    """``df`` with a task that fails once some rows were written, as a lost cluster would."""

    def rows(batches):
        for i, batch in enumerate(batches):
            if i >= after:
                raise RuntimeError("stopped on purpose")
            yield batch

    return df.repartition(1).mapInArrow(rows, df.schema)


def test_full_replacement_does_not_depend_on_the_session_mode(spark, tmp_path):
    target = _stored_state(spark, tmp_path, SUBSCRIPTION_ROWS, d(1, 10))
    one_day = spark.createDataFrame(spark.read.parquet(target).where("date = '2024-01-05'").collect(), spark.read.parquet(target).schema)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_partitioned(one_day, target, "date")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(target).select("date").distinct().count() == 1


def _extract(spark, at, rows):
    data = [(at,) + r[:6] + (Decimal(r[6]), r[7]) for r in rows]
    return spark.createDataFrame(data, FEED_SCHEMAS["subscription_extracts"])
