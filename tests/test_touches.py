"""Best touches found by the as-of merge, against pairing every purchase with its hits.  Users and hits are made up."""

import datetime as dt
import random

import pytest

from mrrflow.functions import keep_best
from mrrflow.operators import attribution as attr

PAYLOAD = ["event_timestamp", "event_date", "utm_source", "utm_medium", "utm_campaign", "is_paid"]


@pytest.fixture(scope="module")
def feeds(spark):
    rnd = random.Random(6)
    start = dt.datetime(2024, 1, 1)

    def moment():  # few different instants, so hits often tie with each other and with purchases
        return start + dt.timedelta(days=rnd.randrange(50), hours=rnd.choice([0, 5, 6, 23]))

    users = ["A", "A", "A", "B", "C", "D", None]
    hits = []
    for _ in range(900):
        at = moment()
        tags = [rnd.choice(values) for values in (["x", "y", None], ["cpc", None], ["spring", "fall", None])]
        hits.append((rnd.choice(users), at, at.date(), "page_view", *tags, rnd.random() < 0.2))
    purchases = [(str(i), rnd.choice([*users, "E"]), moment()) for i in range(300)] + [("none", "A", None)]
    columns = "user_id string, event_timestamp timestamp, event_date date, event_name string, utm_source string, utm_medium string, utm_campaign string, is_paid boolean"
    return (
        spark.createDataFrame(purchases, "transaction_id string, customer_id string, transaction_timestamp timestamp"),
        spark.createDataFrame(hits + hits[:50], columns),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("lookback", [1, 30])
def test_same_touches_as_comparing_every_pair(feeds, lookback, zone):
    purchases, hits = feeds
    pairs = attr.touches_before(purchases, hits, "transaction_timestamp", lookback, ["transaction_id", "customer_id"], zone)
    expected = keep_best(pairs, ["transaction_id"], attr.purchase_touch_order(), PAYLOAD)
    got = attr.touches_as_of(purchases, hits, lookback, tz=zone).select(expected.columns)
    assert expected.count() > 100
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
