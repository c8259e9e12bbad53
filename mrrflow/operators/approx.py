"""Approximate aggregates for dashboards: sketches combined map-side, no exact distinct.

HyperLogLog++ (``approx_count_distinct``) with a 0.5% relative standard error
keeps every estimate well inside a 2% error budget; ``percentile_approx`` with
accuracy 10,000 places each quantile within 0.01% of its rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 10_000


def approx_daily_active_customers(days: DataFrame) -> DataFrame:
    """Estimated distinct active customers per state date (0 when none)."""
    active_id = F.when(F.col("is_active"), F.col("customer_id"))
    return days.groupBy("date").agg(
        F.approx_count_distinct(active_id, DISTINCT_RSD).cast("double").alias("active_customers_estimate")
    )


def approx_mrr_quantiles(days: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile MRR of active rows per day (values present in the data)."""
    active = days.filter(F.col("is_active") & F.col("mrr").isNotNull())
    q = F.percentile_approx(F.col("mrr").cast("double"), list(quantiles), QUANTILE_ACCURACY)
    per_day = active.groupBy("date").agg(F.count(F.lit(1)).alias("active_rows"), q.alias("q"))
    return per_day.select(
        "date",
        "active_rows",
        F.col("q")[0].alias("mrr_p50"),
        F.col("q")[1].alias("mrr_p90"),
        F.col("q")[2].alias("mrr_p99"),
    )


def approx_campaign_reach(events: DataFrame) -> DataFrame:
    """Exact hits and estimated distinct signed-in users per campaign tag."""
    tagged = events.filter(F.col("utm_campaign").isNotNull())
    return tagged.groupBy("utm_campaign").agg(
        F.count(F.lit(1)).alias("hits"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users_estimate"),
    )


def top_campaigns(events: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` campaign tags with the most hits, estimated in one pass over the hits.

    Each task keeps one sketch of at most ``tracked`` tags, however many distinct
    tags there are; an estimate is off by a few hits in ``tracked`` at most.
    """
    found = events.where(F.col("utm_campaign").isNotNull()).select(F.expr(f"approx_top_k(utm_campaign, {k}, {tracked})").alias("top"))
    listed = found.select(F.inline("top"))
    ranked = Window.orderBy(F.col("count").desc(), F.col("item").asc())  # k rows
    return listed.select(
        F.row_number().over(ranked).cast("int").alias("rank"),
        F.col("item").alias("utm_campaign"),
        F.col("count").cast("double").alias("hits_estimate"),
    )
