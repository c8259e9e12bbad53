"""mrrflow: subscription and marketing analytics as Spark DataFrame jobs.

From raw billing versions, payments, web analytics hits and daily ad spend the
library derives each customer's end-of-day subscription state, lifecycle
transitions (churn, reactivation, upgrades, downgrades), campaign attribution
and daily unit economics, plus incremental refresh, version history, streaming
upkeep and data-quality checks.

Operators are pure ``DataFrame -> DataFrame`` functions (``mrrflow.operators``);
jobs that read feeds from a location and store results live in
``mrrflow.plans``; continuous variants live in ``mrrflow.streaming``.
"""

from mrrflow.settings import Settings

__all__ = ["Settings"]
