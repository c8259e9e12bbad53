"""Credit for traffic sources from whole paths: how much conversion would fall without each.

The steps between neighbouring hits are counted one (user, day) at a time and then between a user's
days, so a very active user is spread over their days.  The counts form a chain of sources.

Free-text tags can make any number of sources, most of them rare.  The ``HUBS`` most visited ones are solved as one
small matrix.  Walks among the others are short and touch few sources, so they are summed up as sparse tables, by
joins and sums over walks of 1, 2, 4, 8 ... steps; what leads from hub to hub through rare sources is added to the
hubs' chances.  The result is that of one matrix over all sources.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table

HUBS = 1_000  # rows and columns of the matrix that is solved at once and sent to the tasks (8 MB)
FINISHED = 1e-14  # chance that a walk among rare sources is still under way when the summing ends


def _node(kind: str, source=None):
    return F.struct(F.lit(kind).alias("kind"), (F.lit(None) if source is None else source).cast("string").alias("source"))


def path_hits(hits: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Every hit on a user's path with its neighbours of the same day.

    A buyer's path ends with the first purchase.  Hits are ordered by time, then source
    (NULL last); ``before`` and ``after`` are NULL at the ends of a day.
    """
    buyers = first_purchases.filter(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("user_id"), "purchase_ts")
    day = Window.partitionBy("user_id", "day").orderBy("event_timestamp", F.col("utm_source").isNull(), "utm_source")
    node = _node("source", F.col("utm_source"))
    return (
        hits.filter(F.col("user_id").isNotNull())
        .select("user_id", "event_timestamp", "utm_source", F.floor(F.unix_seconds("event_timestamp") / 86400).alias("day"))
        .join(buyers, "user_id", "left")
        .filter(F.col("purchase_ts").isNull() | (F.col("event_timestamp") <= F.col("purchase_ts")))
        .select(
            "user_id",
            "day",
            node.alias("node"),
            F.col("purchase_ts").isNotNull().alias("buys"),
            F.lag(node).over(day).alias("before"),
            F.lead(node).over(day).alias("after"),
        )
    )


def count_steps(path: DataFrame) -> DataFrame:
    """How often each step was taken: from ``start`` or a source, to a source, ``buy`` or ``leave``."""
    within = path.filter(F.col("after").isNotNull()).select(F.col("node").alias("origin"), F.col("after").alias("target"))
    days = (
        path.filter(F.col("before").isNull() | F.col("after").isNull())
        .groupBy("user_id", "day")
        .agg(
            F.max(F.when(F.col("before").isNull(), F.col("node"))).alias("head"),
            F.max(F.when(F.col("after").isNull(), F.col("node"))).alias("tail"),
            F.max("buys").alias("buys"),
        )
    )
    by_user = Window.partitionBy("user_id").orderBy("day")
    end = F.when(F.col("buys"), _node("buy")).otherwise(_node("leave"))
    between = days.select(
        F.coalesce(F.lag("tail").over(by_user), _node("start")).alias("before"),
        "head",
        "tail",
        F.when(F.lead("head").over(by_user).isNull(), end).alias("end"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.col("before").alias("origin"), F.col("head").alias("target")),
                F.struct(F.col("tail").alias("origin"), F.col("end").alias("target")),
            )
        ).alias("step")
    )
    steps = within.unionByName(between.select("step.*").filter(F.col("target").isNotNull()))
    return steps.groupBy("origin", "target").agg(F.count(F.lit(1)).alias("n"))


def _key(source: Column) -> Column:
    """A source as a text that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _times(left: DataFrame, right: DataFrame) -> DataFrame:
    """The product of two sparse matrices with columns ``i``, ``j`` and ``chance``."""
    right = right.select(F.col("i").alias("_i"), F.col("j").alias("_j"), F.col("chance").alias("_chance"))
    joined = left.join(right, left["j"] == right["_i"])
    return joined.groupBy("i", F.col("_j").alias("j")).agg(F.sum(F.col("chance") * F.col("_chance")).alias("chance"))


def _plus(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right).groupBy("i", "j").agg(F.sum("chance").alias("chance"))


def walks_within(moves: DataFrame, sources: DataFrame) -> DataFrame:
    """Expected visits to ``j`` from ``i`` (its own start included) on walks by ``moves`` alone."""
    spark = moves.sparkSession
    visits = sources.select(F.col("key").alias("i"), F.col("key").alias("j"), F.lit(1.0).alias("chance"))
    while True:
        under_way = moves.groupBy("i").agg(F.sum("chance").alias("all")).agg(F.max("all")).first()[0] or 0.0
        if under_way < FINISHED:
            return visits
        visits = publish_table(_plus(visits, _times(moves, visits)), new_workspace(spark, "source-visits"))
        moves = publish_table(_times(moves, moves), new_workspace(spark, "source-moves"))


def source_removal(path: DataFrame, hubs: int = HUBS) -> DataFrame:
    """Per source of ``path_hits``: users, removal effect, its share of all effects, and buyers by that share.

    The last three are NULL when nobody buys.  ``hubs`` decides how the work is split, not what comes out.
    """
    spark = path.sparkSession
    kind, key = F.col("target.kind"), _key(F.col("target.source"))
    steps = count_steps(path).select(
        F.when(F.col("origin.kind") == "source", _key(F.col("origin.source"))).alias("i"),
        F.when(kind == "source", key).alias("j"),
        (kind == "buy").alias("buys"),
        "n",
    )
    steps = publish_table(steps, new_workspace(spark, "source-steps"))
    sources = path.groupBy(F.col("node.source").alias("utm_source")).agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("user_id").alias("users"))
    sources = publish_table(sources.withColumn("key", _key(F.col("utm_source"))), new_workspace(spark, "sources"))
    walks, buyers = steps.agg(F.sum(F.when(F.col("i").isNull(), F.col("n"))), F.sum(F.when(F.col("buys"), F.col("n")))).first()
    if not buyers:
        nothing = [F.lit(None).cast("double").alias(c) for c in ("removal_effect", "share", "attributed_buyers")]
        return sources.select("utm_source", "users", *nothing)

    # Every visit to a source is followed by one step.
    chances = steps.join(sources.select(F.col("key").alias("i"), "visits"), "i").select("i", "j", "buys", (F.col("n") / F.col("visits")).alias("chance"))
    top = [r["key"] for r in sources.orderBy(F.desc("visits"), "key").limit(hubs).select("key").collect()]
    at = {hub: number for number, hub in enumerate(top)}
    hub = F.broadcast(spark.createDataFrame(list(at.items()), "key string, number int"))
    known = (
        chances.join(hub.withColumnsRenamed({"key": "i", "number": "from_hub"}), "i", "left")
        .join(hub.withColumnsRenamed({"key": "j", "number": "to_hub"}), "j", "left")
        .select("i", "j", "buys", "chance", "from_hub", "to_hub")
    )
    known = publish_table(known, new_workspace(spark, "source-chances"))
    moves, purchases = known.where("j IS NOT NULL"), known.where("buys").withColumn("j", F.lit("buy"))
    between_hubs = moves.where("from_hub IS NOT NULL AND to_hub IS NOT NULL")
    hub_buys = purchases.where("from_hub IS NOT NULL")
    rare = sources.join(hub, "key", "left_anti")
    has_rare = not rare.isEmpty()
    if has_rare:
        entry = ["i", "j", "chance"]
        visits = walks_within(moves.where("from_hub IS NULL AND to_hub IS NULL").select(entry), rare)
        to_hubs, rare_buys = moves.where("from_hub IS NULL AND to_hub IS NOT NULL").select(entry), purchases.where("from_hub IS NULL").select(entry)
        # From a hub to rare sources before the next hub, and from a rare source to the first hub or purchase.
        from_hubs = publish_table(
            _times(moves.where("from_hub IS NOT NULL AND to_hub IS NULL").select(entry), visits), new_workspace(spark, "hubs-to-sources")
        )
        leaving = publish_table(_times(visits, to_hubs.unionByName(rare_buys)), new_workspace(spark, "sources-to-hubs"))
        detours = _times(from_hubs, to_hubs.unionByName(rare_buys))
        between_hubs = between_hubs.select(entry).unionByName(detours.where("j != 'buy'"))
        hub_buys = hub_buys.select(entry).unionByName(detours.where("j = 'buy'"))

    matrix, bought = np.zeros((len(at), len(at))), np.zeros(len(at))
    for r in between_hubs.groupBy("i", "j").agg(F.sum("chance").alias("chance")).toLocalIterator():  # at most ``hubs`` squared
        matrix[at[r["i"]], at[r["j"]]] = r["chance"]
    for r in hub_buys.groupBy("i").agg(F.sum("chance").alias("chance")).collect():
        bought[at[r["i"]]] = r["chance"]
    hub_visits = np.linalg.inv(np.eye(len(at)) - matrix)
    buys_from = hub_visits @ bought
    solved = spark.createDataFrame(
        [(k, float(hub_visits[i, i]), float(buys_from[i])) for k, i in at.items()], "key string, returns double, buys_from double"
    )
    if has_rare:
        solved = solved.unionByName(_solve_rare(visits, leaving, from_hubs, at, hub_visits, buys_from))

    # Without a source, all walks that ever reach it are lost: the chance to reach it times the chance to buy from there.
    reached = F.col("visits") / F.lit(walks) / F.col("returns")
    effects = publish_table(
        sources.join(solved, "key").select("utm_source", "users", (reached * F.col("buys_from") / F.lit(buyers / walks)).alias("removal_effect")),
        new_workspace(spark, "source-effects"),
    )
    share = F.col("removal_effect") / F.lit(effects.agg(F.sum("removal_effect")).first()[0])
    return effects.withColumn("share", share).withColumn("attributed_buyers", F.col("share") * F.lit(float(buyers)))


def _solve_rare(visits, leaving, from_hubs, at: dict[str, int], hub_visits: np.ndarray, buys_from: np.ndarray) -> DataFrame:
    """Expected visits to every rare source on walks from itself, and the chance to buy from there."""
    out = leaving.groupBy(F.col("i").alias("key")).agg(F.collect_list(F.struct("j", "chance")).alias("leads_to"))  # at most a row per hub
    back = from_hubs.groupBy(F.col("j").alias("key")).agg(F.collect_list(F.struct("i", "chance")).alias("comes_from"))
    own = visits.where("i = j").select(F.col("i").alias("key"), F.col("chance").alias("own"))
    shared = visits.sparkSession.sparkContext.broadcast((at, hub_visits, buys_from))

    def solve(batches):
        at, hub_visits, buys_from = shared.value
        for rows in batches:
            returns, chances = [], []
            for own, leads_to, comes_from in zip(rows["own"], rows["leads_to"], rows["comes_from"]):
                first = {r["j"]: r["chance"] for r in (leads_to if leads_to is not None else [])}
                chance = first.pop("buy", 0.0)
                hubs, chance_of = [at[k] for k in first], np.array(list(first.values()))
                chances.append(chance + float(chance_of @ buys_from[hubs]) if hubs else chance)
                if hubs and comes_from is not None:
                    last = [at[r["i"]] for r in comes_from]
                    own += float(chance_of @ hub_visits[np.ix_(hubs, last)] @ np.array([r["chance"] for r in comes_from]))
                returns.append(own)
            yield rows[["key"]].assign(returns=returns, buys_from=chances)

    return own.join(out, "key", "left").join(back, "key", "left").mapInPandas(solve, "key string, returns double, buys_from double")
