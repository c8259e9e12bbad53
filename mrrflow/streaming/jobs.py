"""Streaming jobs over the raw feeds.

Each job runs its stream until the input available now is processed (a
scheduled or continuous deployment would use a processing-time trigger on the
same query) and returns the stored table.  Stores live under ``root``; the
checkpoints under ``root/_checkpoints`` carry the progress across restarts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrflow.functions import channel_group, date_as_utc_midnight, keep_best
from mrrflow.operators import attribution as attr
from mrrflow.operators import kpis, marketing, quality, staging, state
from mrrflow.operators.staging import EVENT_KEY
from mrrflow.session import new_workspace
from mrrflow.sources.feeds import FEED_SCHEMAS
from mrrflow.settings import REPORTING_CLOSE, Settings
from mrrflow.sources.tables import complete_partitions, replace_partitions
from mrrflow.streaming.sinks import append_partitioned, materialize, new_rows
from mrrflow.streaming.sources import read_feed_stream, run_to_end

# --- web hits -------------------------------------------------------------------------------


def stage_events_continuously(
    spark: SparkSession,
    location: str,
    root: str,
    tz: str = "UTC",
    max_files_per_trigger: int | None = None,
    with_daily_counts: bool = False,
) -> str:
    """Append newly seen normalized hits to ``root/stg_web_events`` (partitioned by day).

    A hit already stored, from this batch or any earlier one, is not appended
    again; late hits of any age are kept.  With ``with_daily_counts`` the daily
    counts of every day the batch touches are recomputed and swapped into
    ``root/event_volume_daily``.
    """
    staged_path = f"{root}/stg_web_events"
    counts_path = f"{root}/event_volume_daily"

    def merge(batch: DataFrame, batch_id: int) -> None:
        staged = staging.stage_web_events(batch, tz)
        fresh = materialize(spark, new_rows(staged, staged_path, EVENT_KEY, "event_date"), f"{root}/_work/hits-{batch_id}")
        append_partitioned(fresh, staged_path, "event_date")
        if with_daily_counts:
            days = staged.select("event_date").distinct()
            hits = spark.read.parquet(staged_path).join(F.broadcast(days), "event_date", "left_semi")
            replace_partitions(marketing.event_volume_daily(hits), counts_path, "event_date")

    stream = read_feed_stream(spark, "raw_web_events", location, max_files_per_trigger)
    name = "event_counts" if with_daily_counts else "stg_web_events"
    run_to_end(stream.writeStream.foreachBatch(merge), f"{root}/_checkpoints/{name}")
    return counts_path if with_daily_counts else staged_path


def event_stream_staging(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE, root: str | None = None
) -> DataFrame:
    """Staged web hits maintained from the hit stream."""
    root = root or new_workspace(spark, "event_stream_staging")
    path = stage_events_continuously(spark, feeds_dir, root, settings.reporting_timezone)
    return spark.read.parquet(path).select(*EVENT_KEY, "event_date")


def event_counts_stream(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE, root: str | None = None
) -> DataFrame:
    """Daily hit counts per event name kept current from the hit stream."""
    root = root or new_workspace(spark, "event_counts_stream")
    path = stage_events_continuously(spark, feeds_dir, root, settings.reporting_timezone, with_daily_counts=True)
    return spark.read.parquet(path).select("event_date", "event_name", "hits", "users", "anonymous_hits")


_TOUCH_COLUMNS = ["event_timestamp", "event_date", "utm_source", "utm_medium", "utm_campaign", "is_paid"]
# Every so many batches, a batch also takes over what the ones before it stored.
FOLD_EVERY = 50


def _current_folders(spark: SparkSession, store: str, before: int | None = None) -> list[str]:
    """The folders that together hold what ``store`` knows: the newest fold and the batches after it."""
    done = sorted(int(n) for n in complete_partitions(spark, store, "batch") if before is None or int(n) < before)
    start = max((n for n in done if n % FOLD_EVERY == 0), default=0)
    return [f"{store}/batch={n}" for n in done if n >= start]


def maintain_first_touch(
    spark: SparkSession, location: str, root: str, tz: str = "UTC", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep each user's first touch under ``root/first_touch`` and return the current table.

    Each batch stores its own users' first touches in its own folder, and the best
    of all folders is the touch, so a late but earlier hit corrects it.  Nothing
    stored is ever replaced by other content: a batch that is stopped and replayed writes
    the same folder again.
    """
    store = f"{root}/first_touch"

    def best(touches: DataFrame) -> DataFrame:
        return keep_best(touches, ["customer_id"], attr.earliest_hit_order(), _TOUCH_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        touches = attr.first_touch(staging.flag_paid_traffic(staging.normalize_web_events(batch, tz)))
        earlier = _current_folders(spark, store, batch_id) if batch_id % FOLD_EVERY == 0 else []
        if earlier:
            touches = best(touches.unionByName(spark.read.parquet(*earlier)))
        touches.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")

    stream = read_feed_stream(spark, "raw_web_events", location, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(merge), f"{root}/_checkpoints/first_touch")
    return best(spark.read.parquet(*_current_folders(spark, store))).select(
        "customer_id",
        F.col("event_timestamp").alias("first_touch_ts"),
        F.col("event_date").alias("first_touch_date"),
        F.col("utm_source").alias("first_touch_source"),
        F.col("utm_medium").alias("first_touch_medium"),
        F.col("utm_campaign").alias("first_touch_campaign"),
        F.col("is_paid").alias("first_touch_is_paid"),
        channel_group(F.col("is_paid")).alias("first_touch_channel_group"),
    )


def first_touch_stream(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE, root: str | None = None
) -> DataFrame:
    """Each user's first touch kept current from the hit stream."""
    root = root or new_workspace(spark, "first_touch_stream")
    return maintain_first_touch(spark, feeds_dir, root, settings.reporting_timezone)


# --- spend ----------------------------------------------------------------------------------


def maintain_daily_spend(spark: SparkSession, location: str, root: str, max_files_per_trigger: int | None = None) -> str:
    """Keep daily total and paid spend in ``root/daily_spend``, resolving restated rows."""
    seen_path = f"{root}/raw_spend"
    target = f"{root}/daily_spend"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("date").parquet(f"{seen_path}/batch={batch_id}")
        days = batch.select("date").distinct()
        seen = spark.read.parquet(seen_path).join(F.broadcast(days), "date", "left_semi").drop("batch")
        totals = kpis.daily_spend(staging.stage_marketing_spend(seen))
        replace_partitions(totals, target, "spend_date")

    stream = read_feed_stream(spark, "raw_marketing_spend", location, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(merge), f"{root}/_checkpoints/daily_spend")
    return target


def spend_stream_daily_totals(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE, root: str | None = None
) -> DataFrame:
    """Daily total and paid spend kept current from the spend stream."""
    root = root or new_workspace(spark, "spend_stream")
    path = maintain_daily_spend(spark, feeds_dir, root)
    return spark.read.parquet(path).select(
        "spend_date", F.col("total_spend").cast("decimal(38,9)"), F.col("paid_spend").cast("decimal(38,9)")
    )


# --- freshness ------------------------------------------------------------------------------


def track_freshness(spark: SparkSession, location: str, root: str) -> str:
    """Keep the newest record time of each feed (streaming state) in ``root/freshness``."""
    target = f"{root}/freshness"
    parts = []
    for feed, column, warn, error in quality.FRESHNESS_RULES:
        s = read_feed_stream(spark, feed, location)
        ts = F.col(column)
        if column == "date":
            ts = date_as_utc_midnight(ts)
        parts.append(s.select(F.lit(feed).alias("feed"), ts.alias("ts")))
    newest = reduce(lambda a, b: a.unionByName(b), parts).groupBy("feed").agg(F.max("ts").alias("newest"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    run_to_end(newest.writeStream.outputMode("complete").foreachBatch(merge), f"{root}/_checkpoints/freshness")
    return target


def graded_freshness(spark: SparkSession, target: str, now: dt.datetime | None = None) -> DataFrame:
    """How stale each tracked feed is at ``now``: graded on reading, so a feed that stalls turns stale by itself."""
    rules = spark.createDataFrame(
        [(f, c, w, e) for f, c, w, e in quality.FRESHNESS_RULES],
        "feed string, loaded_at_field string, warn_after_hours int, error_after_hours int",
    )
    newest = spark.read.parquet(target)
    return quality.grade_freshness(rules.join(newest, "feed", "left"), now or dt.datetime.now(dt.timezone.utc))


def feed_freshness_stream(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE, root: str | None = None
) -> DataFrame:
    """Feed staleness tracked from the four feed streams."""
    from mrrflow.plans.quality import FRESHNESS_CHECKED_AT

    root = root or new_workspace(spark, "feed_freshness_stream")
    return graded_freshness(spark, track_freshness(spark, feeds_dir, root), FRESHNESS_CHECKED_AT)


# --- subscription state ---------------------------------------------------------------------


def current_customer_days(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The end-of-day state stored by the batches so far; None if there are none.

    A customer's days are those of the last batch that had a version of theirs.
    """
    folders = _current_folders(spark, f"{root}/customer_day_state", before)
    if not folders:
        return None
    days = spark.read.option("basePath", f"{root}/customer_day_state").parquet(*folders)
    arrived = spark.read.option("basePath", f"{root}/versions").parquet(*[f.replace("/customer_day_state/", "/versions/") for f in folders])
    last = arrived.groupBy(F.col("customer_id").alias("_customer")).agg(F.max("batch").alias("_batch"))
    return days.join(last, days["customer_id"].eqNullSafe(F.col("_customer")) & (days["batch"] == F.col("_batch")), "left_semi").drop("batch")


def maintain_customer_days(
    spark: SparkSession,
    location: str,
    root: str,
    as_of: dt.date,
    tz: str = "UTC",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep end-of-day state under ``root`` from version arrivals and return the current table.

    A late version can change any past day of its customer, so a batch computes the
    customers it touches anew, from all their versions seen so far, and no others.  It
    stores its versions and these customers' days in folders of its own, which
    replace the days that earlier batches stored for them.  A batch that is stopped and replayed
    writes the same folders again.  Staging the union of batches resolves a version seen in
    several to its latest ``updated_at``.
    """
    versions_store = f"{root}/versions"
    raw_columns = [f.name for f in FEED_SCHEMAS["raw_subscriptions"].fields]

    def merge(batch: DataFrame, batch_id: int) -> None:
        fold = batch_id % FOLD_EVERY == 0
        arrived = staging.stage_subscriptions(batch, tz).select(*raw_columns)
        touched = materialize(spark, arrived.select(F.col("customer_id").alias("_touched")).distinct(), f"{root}/_work/touched-{batch_id}")
        of_touched = F.col("customer_id").eqNullSafe(F.col("_touched"))
        earlier = _current_folders(spark, versions_store, batch_id)
        seen = arrived.unionByName(spark.read.parquet(*earlier).select(*raw_columns)) if earlier else arrived
        (staging.stage_subscriptions(seen, tz).select(*raw_columns) if fold else arrived).write.mode("overwrite").parquet(
            f"{versions_store}/batch={batch_id}"
        )
        days = state.customer_days(staging.stage_subscriptions(seen.join(touched, of_touched, "left_semi"), tz), as_of)
        stored = current_customer_days(spark, root, batch_id) if fold else None
        if stored is not None:
            days = days.unionByName(stored.join(touched, of_touched, "left_anti"))
        days.write.mode("overwrite").parquet(f"{root}/customer_day_state/batch={batch_id}")

    stream = read_feed_stream(spark, "raw_subscriptions", location, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(merge), f"{root}/_checkpoints/customer_day_state")
    return current_customer_days(spark, root)


def subscription_change_stream_refresh(
    spark: SparkSession, feeds_dir: str, settings: Settings = REPORTING_CLOSE, root: str | None = None
) -> DataFrame:
    """End-of-day state kept current from the subscription version stream."""
    root = root or new_workspace(spark, "subscription_change_stream")
    days = maintain_customer_days(spark, feeds_dir, root, settings.resolved_as_of(), settings.reporting_timezone)
    return days.select(*state.STATE_COLUMNS)
