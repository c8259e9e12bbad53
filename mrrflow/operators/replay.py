"""Replay of the daily incremental state refresh, as a scheduler would have run it.

Day ``d``'s run sees the versions written up to the end of ``d`` and recomputes
``[w_d, d]``, where ``w_d`` is the stored table's latest day minus the lookback
(an empty table uses the earliest known term start minus the lookback).

The stored table's latest day after run ``d`` is the latest day up to ``d``
covered by any version known at ``d``.  It depends on the feed only, so every
window start is known before any run.  Window starts never move back, so what
run ``d`` can change is little: the new day ``d``, and the days of its window
covered by versions written on ``d``.  Each run stores just the versions written
on its day with the first day they claim, in a folder of its own.  A customer-day's
state after run ``d`` is the best claim of the runs up to ``d``, so every day's table
can be read back at any time, and a stopped replay goes on with the runs that have
no complete folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrflow.functions import local_date
from mrrflow.operators import state
from mrrflow.operators.incremental import state_schema
from mrrflow.sources.tables import complete_partitions, publish_table

FAR_FUTURE = dt.date(9999, 12, 31)


def known_versions(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Raw versions as staging types them, with the day each became known."""
    return raw.filter(F.col("subscription_id").isNotNull()).select(
        "customer_id",
        "subscription_id",
        "plan_id",
        F.lower("status").alias("status"),
        "mrr",
        "updated_at",
        local_date(F.col("current_term_start"), tz).alias("current_term_start_date"),
        local_date(F.col("current_term_end"), tz).alias("current_term_end_date"),
        local_date(F.col("updated_at"), tz).alias("known_date"),
    )


def run_calendar(versions: DataFrame, first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date | None]]:
    """(run day, base day) for every scheduled day: the stored table's latest day before the run,
    or the earliest known term start while the table is empty; None when nothing is known yet.

    Works on two per-day aggregates of the feed (one row per calendar day), so
    the list collected to the driver is as long as the schedule, whatever the
    data volume.
    """
    floor = first - dt.timedelta(days=1)
    valid = versions.filter(
        F.col("current_term_start_date").isNotNull()
        & (F.col("current_term_end_date").isNull() | (F.col("current_term_end_date") >= F.col("current_term_start_date")))
    )
    reach = (
        valid.select(
            F.greatest(F.col("known_date"), F.col("current_term_start_date"), F.lit(floor)).alias("day"),
            F.coalesce(F.col("current_term_end_date"), F.lit(FAR_FUTURE)).alias("reach"),
        )
        .groupBy("day")
        .agg(F.max("reach").alias("reach"))
        .collect()
    )
    starts = (
        versions.filter(F.col("current_term_start_date").isNotNull())
        .select(F.greatest(F.col("known_date"), F.lit(floor)).alias("day"), "current_term_start_date")
        .groupBy("day")
        .agg(F.min("current_term_start_date").alias("start"))
        .collect()
    )
    reach_by_day = {r["day"]: r["reach"] for r in reach}
    start_by_day = {r["day"]: r["start"] for r in starts}
    out, run_max, run_min, covered_prev = [], None, None, None
    day = floor
    while day <= last:
        if day in reach_by_day:
            run_max = reach_by_day[day] if run_max is None else max(run_max, reach_by_day[day])
        if day in start_by_day:
            run_min = start_by_day[day] if run_min is None else min(run_min, start_by_day[day])
        if day >= first:
            # A stored table's window hangs on its latest day; an empty one on the earliest term start.
            out.append((day, covered_prev if covered_prev is not None else run_min))
        covered_prev = None if run_max is None or day < first else min(day, run_max)
        day += dt.timedelta(days=1)
    return out


def window_starts(calendar, lookback_days: int):
    """Turn (run day, base day) pairs into (run day, window start)."""
    shift = dt.timedelta(days=lookback_days)
    return [(d, None if base is None else base - shift) for d, base in calendar]


def run_claims(versions: DataFrame, run: dt.date, window_start: dt.date, first: dt.date) -> DataFrame:
    """The versions that became known by ``run`` (on the first run: up to it), with the first day each may win.

    They claim their days of the run's window.  Every later run adds its own day while their term lasts, so a
    version's claim is one span of days, which only grows at its end and need not be stored again.
    """
    is_new = F.col("known_date") <= F.lit(run) if run == first else F.col("known_date") == F.lit(run)
    claimed = versions.filter(is_new).withColumn("claimed_from", F.greatest("current_term_start_date", F.lit(window_start)))
    ends = F.col("current_term_end_date")
    return claimed.filter(F.col("current_term_start_date").isNotNull() & (ends.isNull() | (ends >= F.col("claimed_from"))))


def table_after(spark: SparkSession, target: str, run: dt.date | None = None) -> DataFrame:
    """The state table as it stood after ``run`` (default: after the last stored run)."""
    added = [T.StructField("claimed_from", T.DateType()), T.StructField("run", T.DateType())]
    kept = [field for field in state_schema(spark) if field.name not in ("date", "is_active", "is_trial")]
    claims = spark.read.schema(T.StructType(kept + added)).parquet(target)
    run = run or max(dt.date.fromisoformat(day) for day in complete_partitions(spark, target, "run"))
    known = claims.filter((F.col("run") <= F.lit(run)) & (F.col("claimed_from") <= F.lit(run)))
    last = F.least(F.coalesce("current_term_end_date", F.lit(run)), F.lit(run))
    return state.spans_to_days(state.winning_spans(known.withColumns({"valid_from": F.col("claimed_from"), "valid_to": last})))


def replay_daily_refresh(
    spark: SparkSession,
    raw_subscriptions: DataFrame,
    target: str,
    first: dt.date,
    last: dt.date,
    lookback_days: int = 60,
    runs_at_once: int = 8,
    tz: str = "UTC",
) -> list[dt.date]:
    """Apply the daily refresh for every day from ``first`` to ``last`` to ``target``.

    Runs whose folder is complete are skipped.  What a run stores does not
    depend on the runs before it, so several are submitted at once.  Returns the
    days run by this call; read the table with ``table_after``.
    """
    done = complete_partitions(spark, target, "run")
    # Ordered by day, so that a run reads little more than its own versions.
    by_day = known_versions(raw_subscriptions, tz).repartitionByRange("known_date", "subscription_id").sortWithinPartitions("known_date")
    versions = publish_table(by_day, f"{target.rstrip('/')}_versions-{uuid.uuid4().hex[:12]}")
    pending = [
        (run, start or run)
        for run, start in window_starts(run_calendar(versions, first, last), lookback_days)
        if run.isoformat() not in done
    ]

    def store(step: tuple[dt.date, dt.date]) -> dt.date:
        run, window_start = step
        claims = run_claims(versions, run, window_start, first)
        claims.write.mode("overwrite").parquet(f"{target.rstrip('/')}/run={run}")
        return run

    with ThreadPoolExecutor(runs_at_once) as pool:
        return list(pool.map(store, pending))
