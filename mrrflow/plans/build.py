"""The deliverables of one build, derived lazily from the raw feeds.

``Build`` wires the operators together exactly once per relation, so a job that
needs several deliverables shares one plan for each of them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mrrflow.operators import attribution as attr
from mrrflow.operators import kpis, staging, state
from mrrflow.settings import REPORTING_CLOSE, Settings
from mrrflow.sources.feeds import Feeds
from mrrflow.sources.tables import publish_table


class Build:
    """Lazily built relations of the nightly build over one feed location."""

    def __init__(self, spark: SparkSession, feeds_dir: str | None, settings: Settings = REPORTING_CLOSE):
        self.spark = spark
        self.feeds = Feeds(spark, feeds_dir)
        self.settings = settings

    def store(self, root: str, *relations: str) -> Build:
        """Write ``relations`` under ``root``, in this order; what is built from them later reads the stored ones."""
        for name in relations:
            setattr(self, name, publish_table(getattr(self, name), f"{root}/{name}", compact=True))
        return self

    @property
    def tz(self) -> str:
        return self.settings.reporting_timezone

    @property
    def as_of(self) -> dt.date:
        return self.settings.resolved_as_of()

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stage_subscriptions(self.feeds.subscriptions(), self.tz)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stage_transactions(self.feeds.transactions(), self.tz)

    @cached_property
    def stg_web_events(self) -> DataFrame:
        return staging.stage_web_events(self.feeds.web_events(), self.tz)

    @cached_property
    def stg_marketing_spend(self) -> DataFrame:
        return staging.stage_marketing_spend(self.feeds.spend())

    @cached_property
    def hits(self) -> DataFrame:
        return staging.flag_paid_traffic(self.stg_web_events)

    @cached_property
    def web_hits(self) -> DataFrame:
        """``hits`` with repeated ones kept, for jobs whose result repeats cannot change."""
        return staging.flag_paid_traffic(staging.normalize_web_events(self.feeds.web_events(), self.tz))

    @cached_property
    def customer_spans(self) -> DataFrame:
        return state.customer_spans(self.stg_subscriptions, self.as_of)

    @cached_property
    def customer_days(self) -> DataFrame:
        return state.spans_to_days(self.customer_spans)

    @cached_property
    def lifecycle(self) -> DataFrame:
        return lifecycle.lifecycle_of_spans(self.customer_spans, self.settings.reactivation_window_days)

    @cached_property
    def lifecycle_spans(self) -> DataFrame:
        """The lifecycle rows of the first day of each span, with its last day in ``until``."""
        return lifecycle.lifecycle_of_spans(self.customer_spans, self.settings.reactivation_window_days, every_day=False)

    @cached_property
    def known_spans(self) -> DataFrame:
        return state.spans_as_known(staging.normalize_subscriptions(self.feeds.subscriptions(), self.tz), self.as_of)

    @cached_property
    def known_lifecycle(self) -> DataFrame:
        """The lifecycle as each day's records told it, for models that may not look ahead."""
        return lifecycle.lifecycle_of_spans(self.known_spans, self.settings.reactivation_window_days)

    @cached_property
    def known_lifecycle_spans(self) -> DataFrame:
        """``known_lifecycle`` by spans, as ``lifecycle_spans``."""
        return lifecycle.lifecycle_of_spans(self.known_spans, self.settings.reactivation_window_days, every_day=False)

    @cached_property
    def first_purchases(self) -> DataFrame:
        return attr.first_purchase(self.stg_transactions, self.tz)

    @cached_property
    def attribution(self) -> DataFrame:
        return attr.attribution(
            self.web_hits, self.stg_transactions, self.settings.attribution_lookback_days, self.tz
        )

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return kpis.daily_kpis(
            self.lifecycle, self.stg_marketing_spend, self.attribution, self.settings.ltv_window_rows
        )
