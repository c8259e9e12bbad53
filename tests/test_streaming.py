"""Streams over feeds split into several files: any batch split and a restart give the batch result."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from mrrflow.operators import kpis, marketing, staging, state
from mrrflow.operators import attribution as attr
from mrrflow.plans.build import Build
from mrrflow.streaming import jobs


def _split_feed(src_dir, dst_dir, name, parts, seed=7):
    """Write the feed as ``parts`` files of randomly chosen rows, so later files hold earlier rows."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    import numpy as np

    order = np.random.default_rng(seed).permutation(table.num_rows)
    folder = dst_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    paths = []
    for i, chunk in enumerate(np.array_split(order, parts)):
        path = folder / f"part-{i:03d}.parquet"
        paths.append((path, table.take(chunk)))
    return folder, paths


def _write(paths, which):
    for path, table in [paths[i] for i in which]:
        pq.write_table(table, str(path))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def split_events(small_feeds, tmp_path):
    feeds = tmp_path / "feeds"
    _, paths = _split_feed(small_feeds, feeds, "raw_web_events", 4)
    return feeds, paths


def test_event_staging_survives_restart(spark, small_feeds, split_events, tmp_path):
    feeds, paths = split_events
    root = str(tmp_path / "store")
    _write(paths, [0, 1])
    jobs.stage_events_continuously(spark, str(feeds), root, max_files_per_trigger=1)
    _write(paths, [2, 3])
    path = jobs.stage_events_continuously(spark, str(feeds), root, max_files_per_trigger=1)
    expected = Build(spark, small_feeds).stg_web_events
    got = spark.read.parquet(path).select(*expected.columns)
    assert _same(got, expected)


def test_event_counts_and_first_touch_streams(spark, small_feeds, split_events, tmp_path, monkeypatch):
    feeds, paths = split_events
    _write(paths, range(4))
    build = Build(spark, small_feeds)
    counts = spark.read.parquet(
        jobs.stage_events_continuously(spark, str(feeds), str(tmp_path / "c"), max_files_per_trigger=1, with_daily_counts=True)
    )
    expected = marketing.event_volume_daily(build.stg_web_events)
    assert _same(counts.select(*expected.columns), expected)
    monkeypatch.setattr(jobs, "FOLD_EVERY", 2)
    touch = jobs.maintain_first_touch(spark, str(feeds), str(tmp_path / "f"), max_files_per_trigger=1)
    assert len(jobs._current_folders(spark, str(tmp_path / "f" / "first_touch"))) == 2
    first = attr.first_touch(build.hits)
    assert touch.count() == first.count()
    got = {(r.customer_id, r.first_touch_ts, r.first_touch_campaign) for r in touch.collect()}
    want = {(r.customer_id, r.event_timestamp, r.utm_campaign) for r in first.collect()}
    assert got == want


def test_spend_stream_resolves_restatements(spark, small_feeds, tmp_path):
    feeds = tmp_path / "feeds"
    _, paths = _split_feed(small_feeds, feeds, "raw_marketing_spend", 3)
    _write(paths, range(3))
    got = spark.read.parquet(jobs.maintain_daily_spend(spark, str(feeds), str(tmp_path / "s"), max_files_per_trigger=1))
    expected = kpis.daily_spend(Build(spark, small_feeds).stg_marketing_spend)
    assert _same(got.select(*expected.columns), expected)


@pytest.mark.parametrize("fold_every", [2, 50])
def test_subscription_stream_equals_full_build(spark, small_feeds, tmp_path, monkeypatch, fold_every):
    monkeypatch.setattr(jobs, "FOLD_EVERY", fold_every)
    feeds = tmp_path / "feeds"
    _, paths = _split_feed(small_feeds, feeds, "raw_subscriptions", 4)
    root = str(tmp_path / "state")
    build = Build(spark, small_feeds)
    _write(paths, [0])
    jobs.maintain_customer_days(spark, str(feeds), root, build.as_of, max_files_per_trigger=1)
    _write(paths, [1, 2, 3])
    got = jobs.maintain_customer_days(spark, str(feeds), root, build.as_of, max_files_per_trigger=1)
    assert _same(got.select(*state.STATE_COLUMNS), build.customer_days)
    # A batch that does not fold stores the days of its own customers only.
    customers = [{r[0] for r in spark.read.parquet(f"{root}/{t}/batch=3").select("customer_id").collect()} for t in ("versions", "customer_day_state")]
    assert customers[1] <= customers[0] and len(customers[0]) < build.customer_days.select("customer_id").distinct().count()


def test_freshness_stream_equals_batch_check(spark, small_feeds, tmp_path):
    from mrrflow.plans.quality import source_freshness_check

    got = jobs.feed_freshness_stream(spark, small_feeds, root=str(tmp_path / "fresh"))
    expected = source_freshness_check(spark, small_feeds)
    assert _same(got.select(*expected.columns), expected)
    # Weeks later, with nothing new delivered, every feed is stale.
    later = jobs.graded_freshness(spark, str(tmp_path / "fresh" / "freshness"), dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc))
    assert {r.status for r in later.collect()} == {"error"}


def test_staging_of_split_feed_is_unchanged(spark, small_feeds, split_events):
    feeds, paths = split_events
    _write(paths, range(4))
    raw = spark.read.parquet(str(feeds / "raw_web_events.parquet"))
    assert _same(staging.stage_web_events(raw), Build(spark, small_feeds).stg_web_events)
