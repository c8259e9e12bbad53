"""Marketing reports: spend, funnels, campaign returns, acquisition cost, web volume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrflow.functions import (
    channel_group,
    is_paid_campaign,
    keep_best,
    month_start,
    months_between_starts,
    ratio,
    utc_day_number,
)
from mrrflow.functions.ordering import sequence_number
from mrrflow.operators import attribution as attr


def campaign_spend_monthly(spend: DataFrame) -> DataFrame:
    """Monthly spend, delivery, cost per click and click-through rate per campaign."""
    monthly = spend.groupBy(month_start(F.col("spend_date")).alias("month"), "campaign").agg(
        F.sum("cost").alias("cost"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.count(F.lit(1)).alias("spend_days"),
    )
    return monthly.select(
        "month",
        "campaign",
        "cost",
        "clicks",
        "impressions",
        "spend_days",
        ratio(F.col("cost"), F.col("clicks")).alias("cpc"),
        ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        is_paid_campaign(F.col("campaign")).alias("is_paid"),
    )


def channel_funnel(attribution: DataFrame) -> DataFrame:
    """Users, trials and buyers per first-touch campaign and channel group."""
    known = attribution.filter(F.col("customer_id").isNotNull())
    out = known.groupBy("first_touch_campaign", "first_touch_channel_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("trial_start_ts").alias("trials"),
        F.count("purchase_ts").alias("buyers"),
    )
    return out.withColumn("trial_rate", ratio(F.col("trials"), F.col("users"))).withColumn(
        "purchase_rate", ratio(F.col("buyers"), F.col("users"))
    )


def campaign_purchase_attribution(attribution: DataFrame, spend: DataFrame) -> DataFrame:
    """Buyers won by each purchase-touch campaign against its total staged spend."""
    buyers = (
        attribution.filter(F.col("customer_id").isNotNull() & F.col("purchase_campaign").isNotNull())
        .groupBy("purchase_campaign")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("purchase_is_paid")).alias("paid_buyers"))
    )
    cost = spend.groupBy(F.col("campaign").alias("purchase_campaign")).agg(F.sum("cost").alias("spend"))
    out = buyers.join(cost, "purchase_campaign", "left")
    return out.select(
        "purchase_campaign",
        "buyers",
        "paid_buyers",
        F.col("spend").cast("decimal(38,9)").alias("spend"),
        ratio(F.col("spend"), F.col("buyers")).alias("cost_per_buyer"),
    )


def cac_by_month(spend: DataFrame, attribution: DataFrame) -> DataFrame:
    """Monthly acquisition cost over all spend and all first touches."""
    paid = is_paid_campaign(F.col("campaign"))
    monthly_spend = spend.groupBy(month_start(F.col("spend_date")).alias("month")).agg(
        F.sum("cost").alias("total_spend"),
        F.sum(F.when(paid, F.col("cost"))).alias("paid_spend_raw"),
        F.count(F.lit(1)).alias("spend_rows"),
    )
    known = attribution.filter(F.col("customer_id").isNotNull())
    acquired = known.groupBy(month_start(F.col("first_touch_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers"), F.count_if(F.col("first_touch_is_paid")).alias("paid_new_customers")
    )
    out = monthly_spend.join(acquired, "month", "full").filter(F.col("month").isNotNull())
    paid_spend = F.when(
        F.col("spend_rows").isNotNull(), F.coalesce(F.col("paid_spend_raw"), F.lit(0))
    ).cast("decimal(38,9)")
    new = F.coalesce(F.col("new_customers"), F.lit(0)).cast("long")
    paid_new = F.coalesce(F.col("paid_new_customers"), F.lit(0)).cast("long")
    return out.select(
        "month",
        F.col("total_spend").cast("decimal(38,9)").alias("total_spend"),
        paid_spend.alias("paid_spend"),
        new.alias("new_customers"),
        paid_new.alias("paid_new_customers"),
        ratio(F.col("total_spend"), new).alias("cac_blended"),
        ratio(paid_spend, paid_new).alias("cac_paid_only"),
    )


def spend_gaps(spend: DataFrame) -> DataFrame:
    """Pauses of more than one day between consecutive spend days of each campaign."""
    by_campaign = Window.partitionBy("campaign").orderBy("spend_date")
    seq = spend.select(
        "campaign",
        F.col("spend_date").alias("next_spend_date"),
        F.lag("spend_date").over(by_campaign).alias("last_spend_date"),
    )
    return seq.filter(F.datediff("next_spend_date", "last_spend_date") > 1).select(
        "campaign",
        "last_spend_date",
        "next_spend_date",
        (F.datediff("next_spend_date", "last_spend_date") - 1).cast("int").alias("missing_days"),
    )


def event_volume_daily(events: DataFrame) -> DataFrame:
    """Hits, signed-in users and anonymous hits per (day, event name)."""
    return events.groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_hits"),
    )


def refund_summary_monthly(raw_transactions: DataFrame, tz: str = "UTC") -> DataFrame:
    """Monthly volume per payment type, refunds and chargebacks included."""
    from mrrflow.functions import local_date

    typed = raw_transactions.filter(F.col("type").isNotNull()).withColumn("type", F.lower("type"))
    kept = keep_best(
        typed,
        ["transaction_id", "type"],
        [F.col("transaction_date"), F.col("amount")],
        ["transaction_date", "amount"],
    )
    monthly = kept.groupBy(month_start(local_date(F.col("transaction_date"), tz)).alias("month"), "type").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(38,9)").alias("amount")
    )
    per_month = Window.partitionBy("month")
    purchases = F.sum(F.when(F.col("type") == "purchase", F.col("transactions"))).over(per_month)
    return monthly.withColumn("share_of_purchases", ratio(F.col("transactions"), purchases))


def unmatched_spend_days(spend: DataFrame, life_dates: DataFrame) -> DataFrame:
    """Spend days with no lifecycle row, which the daily KPI table never shows."""
    daily = spend.groupBy("spend_date").agg(
        F.sum("cost").cast("decimal(38,9)").alias("total_spend"), F.count_distinct("campaign").alias("campaigns")
    )
    dates = life_dates.select(F.col("date").alias("spend_date")).distinct()
    return daily.join(F.broadcast(dates), "spend_date", "left_anti")


def revenue_by_first_touch_cohort(attribution: DataFrame, transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly and cumulative purchase revenue of each first-touch month cohort."""
    users = attribution.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", month_start(F.col("first_touch_date")).alias("cohort_month")
    )
    sizes = users.filter(F.col("cohort_month") <= F.lit(as_of)).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    pay = transactions.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", month_start(F.col("transaction_date")).alias("month"), "amount"
    )
    revenue = (
        pay.join(users, "customer_id")
        .withColumn(
            "months_since", F.greatest(F.lit(0), months_between_starts(F.col("month"), F.col("cohort_month")))
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.sum("amount").alias("revenue"))
    )
    grid = sizes.withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), months_between_starts(F.lit(as_of), F.col("cohort_month"))))
    )
    out = grid.join(revenue, ["cohort_month", "months_since"], "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,9)")
    )
    running = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return out.select(
        "cohort_month",
        F.col("months_since").cast("int"),
        "cohort_users",
        "revenue",
        F.sum("revenue").over(running).cast("decimal(38,9)").alias("cumulative_revenue"),
    )


def mrr_by_acquisition_channel(days: DataFrame, attribution: DataFrame, as_of: dt.date) -> DataFrame:
    """Month-end active customers and MRR per first-touch channel group and source."""
    from mrrflow.operators.reports import is_month_end

    active = days.filter(
        F.col("customer_id").isNotNull() & F.col("is_active") & is_month_end(F.col("date"), as_of)
    ).select(F.col("date").alias("month_end"), "customer_id", "mrr")
    touch = attribution.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "first_touch_channel_group", "first_touch_source"
    )
    joined = active.join(touch, "customer_id", "left").withColumn(
        "first_touch_channel_group", F.coalesce(F.col("first_touch_channel_group"), F.lit("unknown"))
    )
    out = joined.groupBy("month_end", "first_touch_channel_group", "first_touch_source").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("mrr").cast("decimal(38,9)").alias("mrr")
    )
    return out.withColumn("arpa", ratio(F.col("mrr"), F.col("active_customers")))


def multi_purchase_attribution(transactions: DataFrame, hits: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Every staged purchase with its best touch in the lookback and its position per customer.

    Repeated hits change no best touch, so ``hits`` may hold them.
    """
    numbered = sequence_number(
        transactions,
        ["customer_id"],
        [F.col("transaction_timestamp"), F.col("transaction_id")],
        utc_day_number(F.col("transaction_timestamp")),
        "purchase_number",
    )
    best = attr.touches_as_of(transactions, hits, lookback_days)
    out = numbered.join(best, "transaction_id", "left")
    return out.select(
        "transaction_id",
        "customer_id",
        "transaction_timestamp",
        F.col("purchase_number").cast("long"),
        "amount",
        F.col("event_timestamp").alias("touch_ts"),
        F.col("utm_source").alias("touch_source"),
        F.col("utm_medium").alias("touch_medium"),
        F.col("utm_campaign").alias("touch_campaign"),
        F.col("is_paid").alias("touch_is_paid"),
        channel_group(F.col("is_paid")).alias("channel_group"),
    )


def lookback_sensitivity(first_purchases: DataFrame, hits: DataFrame, lookbacks=(7, 14, 30, 60)) -> DataFrame:
    """Buyers attributed, paid-attributed and same-day under several lookbacks.

    One as-of merge finds each buyer's latest paid and unpaid hit before the purchase; every lookback picks its
    best touch from these two.
    """
    buyers = first_purchases.filter(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
    latest = attr.latest_touches(buyers.withColumn("buyer", F.col("customer_id")), hits, "buyer", "purchase_ts")

    def judged(lookback: int) -> Column:
        best, is_paid, is_same_day = attr.best_touch(lookback)
        return F.struct(
            F.lit(lookback).alias("lookback_days"), best.isNotNull().alias("found"), is_paid.alias("is_paid"), is_same_day.alias("is_same_day")
        )

    winners = latest.select(F.inline(F.array(*[judged(lookback) for lookback in lookbacks]))).where("found")
    stats = winners.groupBy("lookback_days").agg(
        F.count(F.lit(1)).alias("attributed"),
        F.count_if("is_paid").alias("paid_attributed"),
        F.count_if("is_same_day").alias("same_day"),
    )
    n_buyers = buyers.agg(F.count(F.lit(1)).alias("buyers"))
    grid = n_buyers.withColumn("lookback_days", F.explode(F.array(*[F.lit(x) for x in lookbacks])))
    out = grid.join(stats, "lookback_days", "left")
    return out.select(
        F.col("lookback_days").cast("int"),
        F.col("buyers").cast("long"),
        F.coalesce("attributed", F.lit(0)).cast("long").alias("attributed"),
        F.coalesce("paid_attributed", F.lit(0)).cast("long").alias("paid_attributed"),
        F.coalesce("same_day", F.lit(0)).cast("long").alias("same_day"),
    )
