"""Distinct visitors of any period from one small summary per day.

A summary is the day's exact number of hits and a HyperLogLog sketch of its signed-in users.  Sketches of several days
merge into that of all of them, in which a user counts once, so a period is answered without reading a hit again.
Their standard error is 0.4%, whatever the number of days merged; days with few users are counted exactly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrflow.sources.tables import publish_table
from mrrflow.sources.versions import StoredTable

PRECISION = 16  # at most 64 KB a day


def summarize_days(hits: DataFrame) -> DataFrame:
    """``event_date``, ``hits`` and the ``users`` sketch of every day, from staged hits; hits without a user don't count."""
    # A prefix, as the sketch ignores empty texts.
    user = F.concat(F.lit("u"), "user_id")
    return hits.where(F.col("user_id").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("hits"), F.hll_sketch_agg(user, PRECISION).alias("users")
    )


def add_days(summaries: StoredTable, hits: DataFrame) -> None:
    """Store the summaries of the days in ``hits``, which holds all hits of these days; other days stay as they are."""
    new = summarize_days(hits)
    if not summaries.exists():
        summaries.replace(new)
        return
    summaries.replace_days(publish_table(new, f"{summaries.versions}/added-{uuid.uuid4().hex}"))


def visitors_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` with the exact ``hits`` and the ``users_estimate`` from ``first_day`` to ``last_day``."""
    days = periods.withColumn("event_date", F.explode(F.sequence("first_day", "last_day")))
    covered = days.join(summaries, "event_date")
    found = covered.groupBy(*periods.columns).agg(
        F.sum("hits").alias("hits"), F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_estimate")
    )
    return periods.join(found, periods.columns, "left").select(
        *periods.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("hits", "users_estimate")]
    )


def by_month(summaries: DataFrame) -> DataFrame:
    """The summaries merged to one per month, under its first day."""
    return summaries.groupBy(F.trunc("event_date", "month").alias("event_date")).agg(
        F.sum("hits").alias("hits"), F.hll_union_agg("users").alias("users")
    )
