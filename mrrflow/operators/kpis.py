"""Daily subscription, spend and unit-economics metrics.

Distinct subscription counts are exact and computed in two aggregation steps,
first per (month, subscription) and then per date, instead of three
``count(distinct)`` that would each replicate the rows.  The per-date sides
(spend, acquisitions) hold one row per calendar day, a size bounded by the
length of the history, so joining them to the daily metrics is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrflow.functions import LIVE_STATUSES, is_paid_campaign, ratio

KPI_COLUMNS = (
    "date",
    "daily_active_subscriptions",
    "new_subscriptions",
    "churned_subscriptions",
    "net_mrr_change",
    "trial_starts",
    "trial_to_paid_conversions",
    "trial_to_paid_conversion_rate",
    "total_spend",
    "paid_spend",
    "new_customers",
    "paid_new_customers",
    "cac_blended",
    "cac_paid_only",
    "arpu_30d",
    "churn_rate_30d",
    "ltv_estimate",
)


def mrr_delta():
    return F.coalesce(F.col("mrr"), F.lit(0)) - F.coalesce(F.col("prev_mrr"), F.lit(0))


def is_trial_start():
    return (F.col("status") == F.lit("trialing")) & (
        F.col("prev_status").isNull() | (F.col("prev_status") != F.lit("trialing"))
    )


def is_trial_conversion():
    return (F.col("prev_status") == F.lit("trialing")) & (F.col("status") == F.lit("active"))


def subscriptions_per_day(rows: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Per date of ``rows``, how many subscriptions have a row on which each of ``flags`` holds.

    A subscription's days of a month are bits of one number.  Neighbouring days of a subscription mostly come from
    the same task, so little more than a row per subscription and month is shuffled.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("date") - 1)
    counted = {name: F.bit_or(F.when(F.col("subscription_id").isNotNull() & flag, bit).otherwise(0)) for name, flag in flags.items()}
    months = rows.groupBy(F.trunc("date", "month").alias("month"), "subscription_id").agg(
        F.bit_or(bit).alias("_days"), *[c.alias(name) for name, c in counted.items()]
    )
    days = months.withColumn("_day", F.explode(F.sequence(F.lit(0), F.lit(30)))).where(F.getbit("_days", "_day") == 1)
    return days.groupBy(F.date_add("month", F.col("_day")).alias("date")).agg(
        *[F.sum(F.getbit(name, "_day")).cast("long").alias(name) for name in flags]
    )


def daily_subscription_metrics(life: DataFrame) -> DataFrame:
    """Per lifecycle date: active, new and churned subscriptions, MRR change, trial starts and conversions."""
    is_new = (F.col("new_vs_returning_customer_flag") == F.lit("new_customer")) & F.col("status").isin(*LIVE_STATUSES)
    subscriptions = subscriptions_per_day(
        life,
        {
            "daily_active_subscriptions": F.col("is_active"),
            "new_subscriptions": is_new,
            "churned_subscriptions": F.col("churn_flag") == 1,
        },
    )
    changes = life.groupBy("date").agg(
        F.sum(mrr_delta()).cast("decimal(38,9)").alias("net_mrr_change"),
        F.count_if(is_trial_start()).alias("trial_starts"),
        F.count_if(is_trial_conversion()).alias("trial_to_paid_conversions"),
    )
    return subscriptions.join(changes, "date")


def daily_spend(spend: DataFrame) -> DataFrame:
    """Total and paid spend per staged spend day; unpaid rows add 0 to paid spend."""
    paid = is_paid_campaign(F.col("campaign"))
    return spend.groupBy("spend_date").agg(
        F.sum("cost").alias("total_spend"),
        F.sum(F.when(paid, F.col("cost")).otherwise(F.lit(0))).cast("decimal(38,9)").alias("paid_spend"),
    )


def daily_new_customers(attribution: DataFrame) -> DataFrame:
    """First-touch customers per first-touch day, overall and first-touch paid.

    The attribution table holds one row per customer, so counting rows counts
    distinct customers without a distinct aggregate.
    """
    known = attribution.filter(F.col("customer_id").isNotNull())
    return known.groupBy("first_touch_date").agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.count_if(F.col("first_touch_is_paid")).alias("paid_new_customers"),
    )


def daily_kpis(life: DataFrame, spend: DataFrame, attribution: DataFrame, window_rows: int = 30) -> DataFrame:
    """The daily KPI table: one row per lifecycle date; spend and acquisitions on other days are lost."""
    metrics = daily_subscription_metrics(life)
    spend_d = daily_spend(spend).withColumnRenamed("spend_date", "date")
    acquired = daily_new_customers(attribution).withColumnRenamed("first_touch_date", "date")
    combined = metrics.join(F.broadcast(spend_d), "date", "left").join(F.broadcast(acquired), "date", "left")
    trailing = Window.orderBy("date").rowsBetween(-(window_rows - 1), Window.currentRow)
    mean_active = F.avg("daily_active_subscriptions").over(trailing)
    arpu = ratio(F.sum("net_mrr_change").over(trailing), mean_active)
    churn_rate = ratio(F.sum("churned_subscriptions").over(trailing), mean_active)
    out = combined.select(
        "date",
        "daily_active_subscriptions",
        "new_subscriptions",
        "churned_subscriptions",
        "net_mrr_change",
        "trial_starts",
        "trial_to_paid_conversions",
        ratio(F.col("trial_to_paid_conversions"), F.col("trial_starts")).alias("trial_to_paid_conversion_rate"),
        "total_spend",
        "paid_spend",
        "new_customers",
        "paid_new_customers",
        ratio(F.col("total_spend"), F.col("new_customers")).alias("cac_blended"),
        ratio(F.col("paid_spend"), F.col("paid_new_customers")).alias("cac_paid_only"),
        arpu.alias("arpu_30d"),
        churn_rate.alias("churn_rate_30d"),
    )
    return out.withColumn("ltv_estimate", ratio(F.col("arpu_30d"), F.col("churn_rate_30d")))


def daily_active_subscriptions(days: DataFrame) -> DataFrame:
    """Distinct active subscriptions per date of the state table (0 when none)."""
    return subscriptions_per_day(days, {"daily_active_subscriptions": F.col("is_active")})
