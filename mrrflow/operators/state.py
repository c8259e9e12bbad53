"""End-of-day subscription state: one winning version per customer per covered day.

Terms are clipped to the build window and swept by interval: the borders of a
customer's terms cut time into spans in which the same versions compete, one of
them wins each span, and only the winners are expanded to days.  Days outside
every term get no row.

Versions with the same days are reduced to the best of them map-side, so what is left
of a customer is bounded by the length of the history, however many versions there are.
It goes to one task, which sweeps a month at a time: a month has at most 496 different
stretches of days, so a group stays small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrflow.functions import ACTIVE_STATUSES, keep_best, status_rank

STATE_COLUMNS = (
    "customer_id",
    "date",
    "subscription_id",
    "plan_id",
    "status",
    "mrr",
    "is_active",
    "is_trial",
    "current_term_start_date",
    "current_term_end_date",
    "updated_at",
)
_VERSION_PAYLOAD = (
    "subscription_id",
    "plan_id",
    "status",
    "mrr",
    "current_term_start_date",
    "current_term_end_date",
    "updated_at",
)


def earliest_term_start(staged: DataFrame):
    """The smallest term start day of the staged versions (a one-value action)."""
    return staged.agg(F.min("current_term_start_date")).first()[0]


def clip_terms(staged: DataFrame, start, as_of) -> DataFrame:
    """Versions that overlap [start, as_of], with ``valid_from``/``valid_to`` clamped to it.

    Without ``start`` terms begin where they begin.  A NULL term start, a start after ``as_of`` or an end before ``start`` is
    not eligible; an open term runs to ``as_of``.  ``start``/``as_of`` may be
    dates or columns.
    """
    first = F.col("current_term_start_date")
    start_c = first if start is None else start if isinstance(start, Column) else F.lit(start)
    as_of_c = as_of if isinstance(as_of, Column) else F.lit(as_of)
    end = F.coalesce(F.col("current_term_end_date"), as_of_c)
    eligible = staged.filter(
        first.isNotNull()
        & (first <= as_of_c)
        & (end >= start_c)
    )
    return eligible.withColumn("valid_from", F.greatest(first, start_c)).withColumn(
        "valid_to", F.least(end, as_of_c)
    )


def expand_terms(clipped: DataFrame) -> DataFrame:
    """One row per version per day it covers; inverted terms cover nothing."""
    return clipped.filter(F.col("valid_from") <= F.col("valid_to")).withColumn(
        "date", F.explode(F.sequence(F.col("valid_from"), F.col("valid_to")))
    )


def winner_order() -> list[Column]:
    """Winning order of versions competing for one customer-day.

    Status rank ascending, then greatest mrr, updated_at, subscription_id,
    plan_id, term start and end (NULLs last); status breaks any remaining tie.
    """
    return [
        -status_rank(F.col("status")),
        F.col("mrr"),
        F.col("updated_at"),
        F.col("subscription_id"),
        F.col("plan_id"),
        F.col("current_term_start_date"),
        F.col("current_term_end_date"),
        F.col("status"),
    ]


def resolve_customer_days(expanded: DataFrame) -> DataFrame:
    """The winning version of each (customer_id, date), with activity flags."""
    return _with_flags(keep_best(expanded, ["customer_id", "date"], winner_order(), list(_VERSION_PAYLOAD)))


def _with_flags(days: DataFrame) -> DataFrame:
    return days.select(
        "customer_id",
        "date",
        "subscription_id",
        "plan_id",
        "status",
        "mrr",
        F.col("status").isin(*ACTIVE_STATUSES).alias("is_active"),
        (F.col("status") == F.lit("trialing")).alias("is_trial"),
        "current_term_start_date",
        "current_term_end_date",
        "updated_at",
    )


def cut_by_month(clipped: DataFrame) -> DataFrame:
    """Each version once per ``month`` it covers, with the days it covers there (``from`` to ``to``)."""
    first, last = F.col("valid_from"), F.col("valid_to")
    return (
        clipped.where(first <= last)
        .withColumn("month", F.explode(F.sequence(F.trunc(first, "month"), last, F.expr("INTERVAL 1 MONTH"))))
        .withColumns({"from": F.greatest(first, "month"), "to": F.least(last, F.last_day("month"))})
    )


def best_by_term(clipped: DataFrame) -> DataFrame:
    """The best ``version`` of each customer for every term (``valid_from`` to ``valid_to``)."""
    names = ["_rank", "mrr", "updated_at", "subscription_id", "plan_id", "current_term_start_date", "current_term_end_date", "status"]
    version = F.struct(*[c.alias(name) for c, name in zip(winner_order(), names, strict=True)])
    terms = clipped.where(F.col("valid_from") <= F.col("valid_to"))
    return terms.groupBy("customer_id", "valid_from", "valid_to").agg(F.max(version).alias("version"))


def best_by_stretch(clipped: DataFrame) -> DataFrame:
    """The best ``version`` of each customer for every stretch of days (``from`` to ``to``) that a term has in a month.

    Terms are dealt to tasks by customer before they are cut, so nothing that is made of them has to be shuffled again.
    """
    terms = best_by_term(clipped).repartition("customer_id")
    return cut_by_month(terms).groupBy("customer_id", "month", "from", "to").agg(F.max("version").alias("version"))


def winning_spans(clipped: DataFrame) -> DataFrame:
    """Per customer, spans of days (``from`` to ``to``) within a month and the ``version`` that wins them.

    Spans of a customer don't overlap; together they cover the days of all terms.
    """
    terms = F.collect_list(F.struct("from", "to", "version"))
    competing = best_by_stretch(clipped).groupBy("customer_id", "month").agg(terms.alias("terms"))

    def best(day: Column) -> Column:
        return F.array_max(F.transform(F.filter("terms", lambda t: (t["from"] <= day) & (t["to"] >= day)), lambda t: t["version"]))

    borders = F.concat(F.transform("terms", lambda t: t["from"]), F.transform("terms", lambda t: F.date_add(t["to"], 1)))
    cut = competing.withColumn("_borders", F.array_sort(F.array_distinct(borders)))
    spans = F.transform(
        F.slice("_borders", 1, F.size("_borders") - 1),
        lambda day, i: F.struct(day.alias("from"), F.date_sub(F.get("_borders", i + 1), 1).alias("to"), best(day).alias("version")),
    )
    return cut.select("customer_id", "month", F.inline(F.filter(spans, lambda s: s["version"].isNotNull())))


def spans_to_days(spans: DataFrame) -> DataFrame:
    """End-of-day state from spans of days: one row per customer and day."""
    return _with_flags(spans.select("customer_id", F.explode(F.sequence("from", "to")).alias("date"), "version.*"))


def customer_spans(staged: DataFrame, as_of: dt.date, start: dt.date | None = None) -> DataFrame:
    """End-of-day state over [start, as_of], or over all days up to ``as_of``, as spans of days with one winner.

    There are far fewer spans than days, so what has to be shuffled or sorted by customer is cheaper on these.
    """
    return winning_spans(clip_terms(staged, start, as_of))


def customer_days(staged: DataFrame, as_of: dt.date, start: dt.date | None = None) -> DataFrame:
    """Build end-of-day state from staged versions over [start, as_of], or over all days up to ``as_of``."""
    return spans_to_days(customer_spans(staged, as_of, start))


def spans_as_known(versions: DataFrame, as_of: dt.date) -> DataFrame:
    """Spans of end-of-day state in which each day rests only on ``versions`` written by that day.

    ``versions`` are normalized but not de-duplicated, for a repeated version is known
    from its first writing on.  Days that no version covered yet have no span.
    """
    clipped = clip_terms(versions, None, as_of)
    return winning_spans(clipped.withColumn("valid_from", F.greatest("valid_from", "updated_date")))


def customer_days_as_known(versions: DataFrame, as_of: dt.date) -> DataFrame:
    """The days of ``spans_as_known``."""
    return spans_to_days(spans_as_known(versions, as_of))


# Days that one task writes: they are sorted in memory.
DAYS_PER_TASK = 1_500_000


def deal_by_month(spans: DataFrame) -> DataFrame:
    """The days of stored ``spans``, dealt to tasks so that each day's rows are in few of them.

    The spans are dealt, not their days.  Each task gets the customers of a range within a month.
    """
    days = spans.agg(F.sum(F.datediff("to", "from") + 1)).first()[0] or 0
    tasks = max(days // DAYS_PER_TASK + 1, spans.sparkSession.sparkContext.defaultParallelism)
    return spans_to_days(spans.repartitionByRange(tasks, "month", "customer_id"))
