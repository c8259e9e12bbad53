"""Column expressions shared by the operators (all JVM-side built-ins)."""

from mrrflow.functions.classify import (
    ACTIVE_STATUSES,
    CHANNEL_GROUPS,
    CUSTOMER_CLASSES,
    LIVE_STATUSES,
    STAGED_EVENT_NAMES,
    STATUS_RANKS,
    channel_group,
    flag,
    is_paid_campaign,
    is_paid_traffic,
    status_rank,
)
from mrrflow.functions.dates import (
    DAY_MICROS,
    add_days_micros,
    date_as_utc_midnight,
    local_date,
    month_end,
    month_start,
    months_between_starts,
    utc_day_number,
)
from mrrflow.functions.ordering import keep_best, ratio

__all__ = [
    "ACTIVE_STATUSES",
    "CHANNEL_GROUPS",
    "CUSTOMER_CLASSES",
    "DAY_MICROS",
    "LIVE_STATUSES",
    "STAGED_EVENT_NAMES",
    "STATUS_RANKS",
    "add_days_micros",
    "channel_group",
    "date_as_utc_midnight",
    "flag",
    "is_paid_campaign",
    "is_paid_traffic",
    "keep_best",
    "local_date",
    "month_end",
    "month_start",
    "months_between_starts",
    "ratio",
    "status_rank",
    "utc_day_number",
]
