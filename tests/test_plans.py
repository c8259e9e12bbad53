"""Physical plans: pushed-down scans, no Python UDFs, no cartesian products, shuffles where expected."""

import re

import pytest

from mrrflow.plans.build import Build


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def build(spark, small_feeds):
    return Build(spark, small_feeds)


@pytest.mark.parametrize("name", ["customer_days", "lifecycle", "attribution", "daily_kpis"])
def test_no_python_or_cartesian_operators(build, name):
    plan = _plan(getattr(build, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_scans_read_only_needed_columns(build):
    plan = _plan(build.stg_marketing_spend.select("spend_date", "cost"))
    assert "ReadSchema" in plan
    assert "PushedFilters" in plan


def test_lifecycle_windows_share_one_customer_shuffle(build):
    plan = _plan(build.lifecycle)
    assert len(re.findall(r"hashpartitioning\(customer_id#\d+, \d+\)", plan)) == 1
    assert "month" not in "".join(re.findall(r"hashpartitioning\([^)]*\)", plan))
    assert "date" not in "".join(re.findall(r"hashpartitioning\([^)]*\)", plan))


@pytest.mark.parametrize("name", ["lifecycle", "customer_days"])
def test_days_are_made_from_spans_after_every_shuffle_and_sort(build, name):
    plan = _plan(getattr(build, name))
    assert plan.index("Generate explode(sequence(from") < min(plan.index("Exchange"), plan.index("Sort "))


def test_competing_spans_become_days_last(build):
    from mrrflow.operators import reports, state

    plan = _plan(reports.competing_terms(state.clip_terms(build.stg_subscriptions, None, build.as_of)))
    assert plan.index("Generate explode(sequence(span") < min(plan.index("Exchange"), plan.index("Sort "))


def test_state_is_dealt_to_writers_as_spans(build, tmp_path):
    from mrrflow.operators import state
    from mrrflow.sources.tables import publish_table

    spans = publish_table(build.customer_spans, str(tmp_path / "spans"))
    dealt = state.deal_by_month(spans)
    plan = _plan(dealt)
    assert plan.index("Generate explode(sequence(from") < plan.index("rangepartitioning(month")
    assert dealt.exceptAll(build.customer_days).isEmpty() and build.customer_days.exceptAll(dealt).isEmpty()


def test_subscriptions_are_counted_by_month_before_they_are_shuffled(build):
    from mrrflow.operators import kpis

    for counted in (kpis.daily_active_subscriptions(build.customer_days), kpis.daily_subscription_metrics(build.lifecycle)):
        assert not re.search(r"hashpartitioning\(date#\d+, subscription_id", _plan(counted))


def test_lookbacks_pair_no_purchase_with_its_hits(build, monkeypatch):
    from mrrflow.operators import attribution, marketing

    def pairing(*_):
        raise AssertionError("pairs every purchase with all hits before it")

    monkeypatch.setattr(attribution, "touches_before", pairing)
    rows = marketing.lookback_sensitivity(build.first_purchases, build.hits).orderBy("lookback_days").collect()
    assert [r.lookback_days for r in rows] == [7, 14, 30, 60] and 0 < rows[0].attributed <= rows[3].attributed <= rows[3].buyers


def test_purchase_lookback_join_is_keyed_by_customer_and_day(build):
    from mrrflow.operators import attribution as attr

    plan = _plan(attr.purchase_touch_candidates(build.first_purchases, build.hits, 30))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "_day" in plan


def test_lookback_days_are_not_sent_to_every_task(build):
    from mrrflow.operators import attribution as attr

    plan = _plan(attr.purchase_touch_candidates(build.first_purchases, build.hits, 30))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_refresh_merge_reads_only_the_window_days(spark, build, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from mrrflow.sources.tables import merge_on_keys, write_partitioned

    write_partitioned(build.customer_days, str(tmp_path / "state"), "date")
    prior = spark.read.parquet(str(tmp_path / "state"))
    window = build.customer_days.filter(F.col("date") >= dt.date(2026, 5, 1))
    merged = merge_on_keys(prior, window, ["customer_id", "date"], "date")
    merged.write.format("noop").mode("overwrite").save()
    plan = _plan(merged).lower()
    assert "dynamicpruningexpression" in plan


def test_status_spells_need_no_days(build):
    from mrrflow.plans import subscriptions

    assert "sequence(from" not in _plan(subscriptions.customer_status_spells(build.spark, build.feeds.location))
