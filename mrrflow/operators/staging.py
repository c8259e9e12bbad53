"""Staging: type, normalize and de-duplicate the raw feeds.

Every staged relation is a lazy DataFrame; de-duplication is an aggregate, so
repeated rows are combined map-side before the shuffle on the relation's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrflow.functions import is_paid_campaign, is_paid_traffic, keep_best, local_date

SUBSCRIPTION_VERSION_KEY = (
    "subscription_id",
    "customer_id",
    "plan_id",
    "status",
    "current_term_start",
    "current_term_end",
    "mrr",
)
STAGED_SUBSCRIPTION_COLUMNS = SUBSCRIPTION_VERSION_KEY + (
    "updated_at",
    "current_term_start_date",
    "current_term_end_date",
    "updated_date",
)
EVENT_KEY = ("event_timestamp", "user_id", "event_name", "utm_source", "utm_medium", "utm_campaign")


def _with_days(versions: DataFrame, tz: str) -> DataFrame:
    return versions.select(
        *SUBSCRIPTION_VERSION_KEY,
        "updated_at",
        local_date(F.col("current_term_start"), tz).alias("current_term_start_date"),
        local_date(F.col("current_term_end"), tz).alias("current_term_end_date"),
        local_date(F.col("updated_at"), tz).alias("updated_date"),
    )


def normalize_subscriptions(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Subscription versions as written, repeats included, with lower-cased status and days in ``tz``."""
    return _with_days(raw.filter(F.col("subscription_id").isNotNull()).withColumn("status", F.lower("status")), tz)


def stage_subscriptions(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per subscription version, with the latest ``updated_at`` that wrote it.

    A version is the subscription, customer, plan, lower-cased status, term and
    mrr; NULLs compare equal.  Rows without a subscription id are dropped.
    """
    versions = (
        raw.filter(F.col("subscription_id").isNotNull())
        .withColumn("status", F.lower("status"))
        .groupBy(*SUBSCRIPTION_VERSION_KEY)
        .agg(F.max("updated_at").alias("updated_at"))
    )
    return _with_days(versions, tz)


def stage_transactions(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Purchase payments, one row per transaction id.

    The type filter comes before de-duplication, so a later refund never hides
    a purchase.  Among rows of one id the latest wins, then the greatest
    customer and amount.
    """
    purchases = raw.filter(F.lower("type") == F.lit("purchase")).withColumn(
        "transaction_id", F.col("transaction_id").cast("string")
    )
    best = keep_best(
        purchases,
        ["transaction_id"],
        [F.col("transaction_date"), F.col("customer_id"), F.col("amount")],
        ["customer_id", "transaction_date", "amount"],
    )
    return best.select(
        "transaction_id",
        "customer_id",
        F.col("transaction_date").alias("transaction_timestamp"),
        local_date(F.col("transaction_date"), tz).alias("transaction_date"),
        "amount",
        F.lit("purchase").alias("type"),
    )


def normalize_web_events(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Lower-cased names and tags, empty tags as NULL, day in ``tz``; repeated hits stay."""

    def tag(name: str):
        lowered = F.lower(F.col(name))
        return F.nullif(lowered, F.lit("")).alias(name)

    return raw.select(
        "event_timestamp",
        "user_id",
        F.lower("event_name").alias("event_name"),
        tag("utm_source"),
        tag("utm_medium"),
        tag("utm_campaign"),
        local_date(F.col("event_timestamp"), tz).alias("event_date"),
    )


def stage_web_events(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Normalized hits, repeated ones once."""
    return normalize_web_events(raw, tz).distinct()


def stage_marketing_spend(raw: DataFrame) -> DataFrame:
    """One row per (day, case-sensitive campaign); a restated key keeps its greatest cost."""
    renamed = raw.withColumnRenamed("date", "spend_date")
    best = keep_best(
        renamed,
        ["spend_date", "campaign"],
        [F.col("cost"), F.col("clicks"), F.col("impressions")],
        ["cost", "clicks", "impressions"],
    )
    return best.select("spend_date", "campaign", "cost", "clicks", "impressions")


def flag_paid_traffic(events: DataFrame) -> DataFrame:
    """Staged hits with ``is_paid`` by their campaign tags."""
    return events.withColumn(
        "is_paid", is_paid_traffic(F.col("utm_source"), F.col("utm_medium"), F.col("utm_campaign"))
    )


def campaign_paid_flags(raw_spend: DataFrame) -> DataFrame:
    """One row per distinct spend campaign (case-sensitive) with its paid flag."""
    return raw_spend.select("campaign").distinct().withColumn("is_paid", is_paid_campaign(F.col("campaign")))


def load_customers(raw: DataFrame) -> DataFrame:
    """The customer list typed, with every row and value exactly as delivered."""
    return raw.select(
        F.col("customer_id").cast("string"),
        F.col("signup_date").cast("date"),
        F.col("acquisition_channel").cast("string"),
        F.col("country").cast("string"),
    )
