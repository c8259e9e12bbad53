"""Source credit from whole paths, against walks over a chain without each source."""

import random
from collections import Counter, defaultdict

import pytest

from fixtures import ts
from mrrflow.operators import paths
from mrrflow.plans import marketing
from mrrflow.plans.build import Build

HITS = "user_id string, event_timestamp timestamp, utm_source string"
PURCHASES = "customer_id string, purchase_ts timestamp"


def chance_to_buy(walks, without=()):
    """Walk all chances forward until hardly any walk is still under way."""
    steps = defaultdict(Counter)
    for walk in walks:
        for a, b in zip(["start", *walk], walk):
            steps[a][b] += 1
    under_way, bought = {"start": 1.0}, 0.0
    while sum(under_way.values()) > 1e-13:
        after = Counter()
        for a, chance in under_way.items():
            for b, n in steps[a].items():
                if b not in without:
                    after[b] += chance * n / steps[a].total()
        bought += after.pop("buy", 0.0)
        after.pop("leave", None)
        under_way = after
    return bought


@pytest.mark.parametrize("hubs", [paths.HUBS, 1])
def test_effects_match_walks_without_each_source(spark, hubs):
    # Made-up users; the last hit of A comes after the purchase, G only has such hits.
    hits = [("A", ts(1, d), s) for d, s in ((1, "ads"), (1, None), (3, "mail"), (9, "late"))]
    hits += [("B", ts(1, 1, h), s) for h, s in enumerate(("mail", "mail", "ads"))]
    hits += [("C", ts(1, 2), None), ("D", ts(1, 2), "ads"), ("E", ts(1, 5), "mail"), ("E", ts(1, 7), None)]
    hits += [("G", ts(1, 8), "late"), (None, ts(1, 1), "nobody")]
    purchases = [("A", ts(1, 3)), ("D", ts(1, 2)), ("E", ts(2, 1)), ("G", ts(1, 1)), (None, ts(1, 1))]
    walks = [
        ["ads", None, "mail", "buy"],
        ["mail", "mail", "ads", "leave"],
        [None, "leave"],
        ["ads", "buy"],
        ["mail", None, "buy"],
    ]
    path = paths.path_hits(spark.createDataFrame(hits, HITS), spark.createDataFrame(purchases, PURCHASES))
    got = {r["utm_source"]: r for r in paths.source_removal(path, hubs).collect()}
    assert {s: r["users"] for s, r in got.items()} == {"ads": 3, "mail": 3, None: 3}
    chance = chance_to_buy(walks)
    assert chance == pytest.approx(3 / 5)
    for source, row in got.items():
        assert row["removal_effect"] == pytest.approx(1 - chance_to_buy(walks, (source,)) / chance)
    assert sum(r["attributed_buyers"] for r in got.values()) == pytest.approx(3)


def test_without_buyers_only_users_are_known(spark):
    hits = spark.createDataFrame([("A", ts(1, 1), "ads")], HITS)
    path = paths.path_hits(hits, spark.createDataFrame([], PURCHASES))
    assert [tuple(r) for r in paths.source_removal(path).collect()] == [("ads", 1, None, None, None)]
    assert paths.source_removal(path.limit(0)).collect() == []


@pytest.mark.parametrize("hubs", [2, 12])
def test_any_number_of_sources_gives_the_figures_of_one_matrix(spark, hubs):
    rnd = random.Random(2)
    hits = []  # made-up users who mostly use a few sources, next to many free-text tags
    for user in range(150):
        for minute in range(rnd.choice([1, 2, 5, 12])):
            source = rnd.choice(["ads", "mail", None, "ads", f"tag {rnd.randrange(60)}", f"tag {user % 9}"])
            hits.append((f"u{user}", ts(1, 1 + minute // 4, minute % 4), source))
    purchases = spark.createDataFrame([(f"u{user}", ts(2, 1)) for user in range(0, 150, 3)], PURCHASES)
    path = paths.path_hits(spark.createDataFrame(hits, HITS), purchases)
    whole, split = ({r["utm_source"]: r for r in paths.source_removal(path, n).collect()} for n in (1000, hubs))
    assert whole.keys() == split.keys() and len(whole) > 50
    for source, row in whole.items():
        assert tuple(split[source])[1:] == pytest.approx(tuple(row)[1:], rel=1e-9)


def test_all_buyers_are_shared_out(spark, odd_feeds):
    build = Build(spark, odd_feeds)
    hits, bought = build.stg_web_events, build.first_purchases
    buyers = hits.join(bought, hits["user_id"] == bought["customer_id"]).filter("event_timestamp <= purchase_ts")
    rows = marketing.channel_removal_attribution(spark, odd_feeds).collect()
    assert sum(r["attributed_buyers"] for r in rows) == pytest.approx(buyers.select("user_id").distinct().count())
