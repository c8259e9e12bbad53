"""Staging and state ignore row order, repeated rows and status case; spans win as days do (generated made-up versions)."""

import datetime as dt
import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mrrflow.operators import staging, state
from mrrflow.sources.feeds import FEED_SCHEMAS

STATUSES = ["active", "Active", "ACTIVE", "trialing", "cancelled", "Non_Renewing", "paused", None]

version = st.tuples(
    st.sampled_from(["s1", "s2", "s3", None]),
    st.sampled_from(["A", "B", None]),
    st.sampled_from(["basic", "pro", None]),
    st.sampled_from(STATUSES),
    st.integers(0, 20),
    st.one_of(st.none(), st.integers(-3, 20)),
    st.sampled_from([None, -10, 0, 49, 99]),
    st.integers(0, 30),
)


def _rows(draws):
    base = dt.datetime(2024, 1, 1)
    out = []
    for sub, cust, plan, status, start, length, mrr, written in draws:
        begin = base + dt.timedelta(days=start)
        end = None if length is None else begin + dt.timedelta(days=length)
        out.append(
            (sub, cust, plan, status, begin, end, None if mrr is None else Decimal(mrr), base + dt.timedelta(hours=written))
        )
    return out


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(version, min_size=1, max_size=12), st.randoms(use_true_random=False))
def test_state_ignores_order_repeats_and_case(spark, draws, rnd):
    rows = _rows(draws)
    variant = [
        r[:3] + ((r[3].upper() if r[3] and rnd.random() < 0.5 else r[3]),) + r[4:] for r in rows
    ] + rows[: len(rows) // 2]
    rnd.shuffle(variant)
    schema = FEED_SCHEMAS["raw_subscriptions"]
    a = staging.stage_subscriptions(spark.createDataFrame(rows, schema))
    b = staging.stage_subscriptions(spark.createDataFrame(variant, schema).repartition(3))
    assert _same(a, b)
    as_of = dt.date(2024, 1, 25)
    assert _same(state.customer_days(a, as_of), state.customer_days(b, as_of))
    assert _same(state.customer_days(a, as_of), _day_by_day(a, as_of))
    late = dt.date(2024, 1, 12)
    assert _same(state.customer_days(a, as_of, late), _day_by_day(a, as_of, late))


def _day_by_day(staged, as_of, start=None):
    """The same state with every version expanded to days before the winner is chosen."""
    return state.resolve_customer_days(state.expand_terms(state.clip_terms(staged, start, as_of)))


def test_a_customer_with_most_versions_is_reduced_before_its_months_are_swept(spark):
    rnd = random.Random(4)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(20_000):
        begin = base + dt.timedelta(days=rnd.randrange(200))
        end = begin + dt.timedelta(days=rnd.choice([0, 3, 14, 30, 90]))
        rows.append((f"s{i}", None if i % 3 else f"c{i % 100}", "pro", rnd.choice(STATUSES), begin, end, Decimal(rnd.randrange(99)), end))
    staged = staging.stage_subscriptions(spark.createDataFrame(rows, FEED_SCHEMAS["raw_subscriptions"]))
    as_of = dt.date(2024, 8, 1)
    stretches = state.best_by_stretch(state.clip_terms(staged, None, as_of)).groupBy("customer_id", "month").count()
    assert stretches.agg({"count": "max"}).first()[0] <= 31 * 32 // 2
    assert _same(state.customer_days(staged, as_of), _day_by_day(staged, as_of))
