"""Business classifications: status ranks, paid traffic, paid spend, flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Billing statuses in winning order when several versions cover one day;
# any other value, and NULL, ranks 99.
STATUS_RANKS = {"active": 1, "trialing": 2, "non_renewing": 3, "cancelled": 4}
UNKNOWN_STATUS_RANK = 99

# Statuses that count as a paying (active) day, and as any live subscription.
ACTIVE_STATUSES = ("active", "non_renewing")
LIVE_STATUSES = ("active", "trialing", "non_renewing")

# Declared event names of staged web hits.
STAGED_EVENT_NAMES = ("signup", "start_trial", "purchase")

# Customer classes of the lifecycle table and the attribution channel groups.
CUSTOMER_CLASSES = ("new_customer", "returning_customer", "existing_customer")
CHANNEL_GROUPS = ("paid", "organic")

# Paid web traffic: substrings of the lower-cased utm_medium, utm_source and
# utm_campaign tags that mark a hit as paid.
PAID_TRAFFIC_MEDIUM_TERMS = ("cpc", "ppc", "paid", "display", "affiliate")
PAID_TRAFFIC_SOURCE_TERMS = ("google_ads", "facebook", "instagram", "linkedin", "tiktok", "bing")
PAID_TRAFFIC_CAMPAIGN_TERMS = ("brand", "retarget", "acq", "prospecting")

# Paid spend: substrings of the lower-cased spend campaign name.
PAID_SPEND_CAMPAIGN_TERMS = ("paid", "brand", "retarget", "acq", "prospecting")


def _contains_any(col: Column, terms) -> Column:
    lowered = F.lower(F.coalesce(col, F.lit("")))
    return reduce(lambda acc, term: acc | lowered.contains(term), terms[1:], lowered.contains(terms[0]))


def is_paid_traffic(source: Column, medium: Column, campaign: Column) -> Column:
    """True when any tag carries a paid marker; NULL tags match nothing; never NULL."""
    return (
        _contains_any(medium, PAID_TRAFFIC_MEDIUM_TERMS)
        | _contains_any(source, PAID_TRAFFIC_SOURCE_TERMS)
        | _contains_any(campaign, PAID_TRAFFIC_CAMPAIGN_TERMS)
    )


def is_paid_campaign(campaign: Column) -> Column:
    """True when a spend campaign name carries a paid marker; never NULL."""
    return _contains_any(campaign, PAID_SPEND_CAMPAIGN_TERMS)


def status_rank(status: Column) -> Column:
    expr = F.lit(UNKNOWN_STATUS_RANK)
    for name, rank in reversed(list(STATUS_RANKS.items())):
        expr = F.when(status == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def channel_group(is_paid: Column) -> Column:
    return F.when(is_paid, F.lit("paid")).otherwise(F.lit("organic"))
