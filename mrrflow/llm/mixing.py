"""Mixing overlapping sources to target sizes.

A document can belong to several sources.  Documents are summed up by the set of
sources they belong to; a min-cost flow sends the words of these sets to the
sources' targets, where each further repetition of the same words costs more than
the one before.  The flow says how many words each set gives; documents are then
taken whole, in an order fixed by a hash of id and seed.

What is taken follows from a small recipe per set of sources (whole repetitions, a
hash limit and a few single documents that fill the rest), so applying it to a
corpus needs neither a sort nor a shuffle, and reruns agree.

Defined results: a NULL text has size 0; a NULL source is a source of its own, last
in order; rows repeated with the same id are taken or left together; an empty table
gives an empty result.  The number of different sets of sources must fit the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrflow.llm.text import words
from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table

# The mix made by ``take_mix``: weights repeat over the sources in order, the mix has half as many words again as the
# corpus, and no text is taken more than twice.
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
REPEATS = 2
SEED = 7

Sources = tuple[str | None, ...]


def in_order(sources) -> list[str | None]:
    """Sources by code point, NULL last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def capped_targets(sizes: dict, weights: Sequence[float], total_share: float, most: float) -> dict:
    """Words per source: ``total_share`` of all words by weight (repeating in source order), at most ``most`` times a
    source's own size; what a source can't take goes to the others by weight."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(in_order(sizes))}
    targets: dict = {}
    left, open_ = total_share * sum(sizes.values()), list(weight)
    while open_:
        per_weight = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if per_weight * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: per_weight * weight[s] for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            open_.remove(s)
    return targets


def route(capacity: dict[Sources, int], targets: dict, repeats: int) -> dict[Sources, float]:
    """Words each set of sources gives so that targets are met at the least cost.

    The k-th use of the same words costs k.  Costs arise only where words enter, so using up one level of repetition
    along all augmenting paths before the next is a cheapest flow.
    """
    sent = {p: {s: 0.0 for s in p} for p in capacity}
    missing = dict(targets)

    def path(start, level: int):
        """Alternating steps from a source to a set with words left at this level, as (set, receiving source)."""
        reached, queue = {start: None}, [start]
        for source in queue:
            for p in members.get(source, ()):
                if sum(sent[p].values()) < level * capacity[p] - 1e-6:
                    steps = [(p, source)]
                    while reached[source] is not None:
                        p, source = reached[source]
                        steps.append((p, source))
                    return steps
                for other, amount in sent[p].items():
                    if amount > 1e-6 and other not in reached:
                        reached[other] = (p, source)
                        queue.append(other)
        return None

    members: dict = {}
    for p in capacity:
        for s in p:
            members.setdefault(s, []).append(p)
    for level in range(1, repeats + 1):
        for source in in_order(missing):
            while missing[source] > 1e-6 and (steps := path(source, level)):
                first = steps[0][0]
                amount = min(missing[source], level * capacity[first] - sum(sent[first].values()))
                for (_, giver), (p, _) in zip(steps, steps[1:]):
                    amount = min(amount, sent[p][giver])
                for i, (p, receiver) in enumerate(steps):
                    sent[p][receiver] += amount
                    if i:
                        sent[p][steps[i - 1][1]] -= amount
                missing[source] -= amount
    return {p: sum(by_source.values()) for p, by_source in sent.items()}


@dataclass
class Share:
    """What is taken of one set of sources: every document ``whole`` times, and once more if its hash is up to ``limit``
    or among ``singles``."""

    whole: int = 0
    limit: int | None = None
    singles: list[int] = field(default_factory=list)


def order_hash(doc_id: str, seed: int) -> Column:
    return F.xxhash64(F.col(doc_id), F.lit(seed))


def plan(sized: DataFrame, targets: dict, repeats: int) -> dict[Sources, Share]:
    """The recipe for ``sized``, which has ``sources`` (sorted array), ``size`` and ``place`` (the order hash)."""
    held = {tuple(r["sources"]): r["n"] for r in sized.groupBy("sources").agg(F.sum("size").alias("n")).collect()}
    shares, rest = {}, []
    for p, words in route(held, targets, repeats).items():
        whole = int((words + 1e-3) // held[p]) if held[p] else 0
        shares[p] = Share(whole)
        if held[p] and words - whole * held[p] >= 1:
            rest.append((list(p), float(words - whole * held[p])))
    if not rest:
        return shares

    spark = sized.sparkSession
    wanted = F.broadcast(spark.createDataFrame(rest, "sources array<string>, wanted double"))  # a row per set of sources
    rows = sized.where("size > 0").join(wanted, "sources").withColumn("bucket", F.shiftright("place", 52))
    so_far = Window.partitionBy("sources").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("sources", "bucket").agg(F.sum("size").alias("n"), F.first("wanted").alias("wanted"))
    buckets = buckets.withColumn("before", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
    border = buckets.where("before <= wanted AND before + n > wanted").select("sources", "bucket", "before")
    inside = Window.partitionBy("sources").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    reached = (
        rows.join(F.broadcast(border), ["sources", "bucket"])
        .withColumn("taken", F.col("before") + F.sum("size").over(inside))
        .groupBy("sources")
        .agg(
            F.max(F.when(F.col("taken") <= F.col("wanted"), F.struct("taken", "place"))).alias("last"),
            F.first("before").alias("before"),
            F.first("bucket").alias("bucket"),
        )
        .collect()
    )
    limits = []
    by_set = {tuple(p): words for p, words in rest}
    for r in reached:
        p = tuple(r["sources"])
        taken, shares[p].limit = (r["last"]["taken"], r["last"]["place"]) if r["last"] else (r["before"], (r["bucket"] << 52) - 1)
        limits.append((list(p), shares[p].limit, float(by_set[p] - taken)))
    # Of the documents beyond the limit, one per power of two in size fills what the others left open, as far as each
    # brings the words taken nearer to those wanted.
    open_ = F.broadcast(spark.createDataFrame(limits, "sources array<string>, limit long, gap double"))
    spare = (
        rows.join(open_, "sources")
        .where("place > limit AND size < 2 * gap")
        .groupBy("sources", F.floor(F.log2("size")).alias("scale"))
        .agg(F.max(F.struct("size", "place")).alias("best"))
        .collect()
    )
    gaps = {tuple(p): gap for p, _, gap in limits}
    for r in sorted(spare, key=lambda r: -r["best"]["size"]):
        p = tuple(r["sources"])
        if r["best"]["size"] < 2 * gaps[p] and (r["best"]["size"] <= gaps[p] or not shares[p].singles):
            gaps[p] -= r["best"]["size"]
            shares[p].singles.append(r["best"]["place"])
    return shares


def with_copies(docs: DataFrame, shares: dict[Sources, Share], sources: Column, place: Column, into: str = "copies") -> DataFrame:
    """``docs`` with the number of times the mix takes each."""
    rows = [(list(p), s.whole, s.limit, s.singles) for p, s in shares.items()]
    recipe = docs.sparkSession.createDataFrame(rows, "_sources array<string>, _whole int, _limit long, _singles array<long>")
    once_more = F.coalesce(place <= F.col("_limit"), F.lit(False)) | F.array_contains("_singles", place)
    joined = docs.withColumn("_of", sources).join(F.broadcast(recipe), F.col("_of") == F.col("_sources"), "left")
    return joined.withColumn(
        into, F.coalesce(F.col("_whole"), F.lit(0)) + F.when(once_more, 1).otherwise(0)
    ).drop("_of", "_sources", "_whole", "_limit", "_singles")


def plan_by_source(docs: DataFrame) -> tuple[DataFrame, dict, dict, dict[Sources, Share]]:
    """The stored sizes of ``docs`` (``doc_id``, ``sources``, ``size``, ``place``), words and target per source, and the recipe.

    ``docs`` has ``doc_id``, ``text`` and ``source``; each document belongs to its one source.
    """
    sized = publish_table(
        docs.select(
            "doc_id",
            F.array("source").alias("sources"),
            F.size(words(F.col("text"))).cast("long").alias("size"),
            order_hash("doc_id", SEED).alias("place"),
        ),
        new_workspace(docs.sparkSession, "document-sizes"),
    )
    by_source = sized.groupBy("sources").agg(F.sum("size").alias("n")).collect()
    sizes = {r["sources"][0]: r["n"] for r in by_source}
    targets = capped_targets(sizes, WEIGHTS, TOTAL_SHARE, REPEATS)
    return sized, sizes, targets, plan(sized, targets, REPEATS)


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, as often as it takes them, with their columns unchanged."""
    _, _, _, shares = plan_by_source(docs)
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.array("source").alias("of"), order_hash("doc_id", SEED).alias("place"))
    taken = with_copies(packed, shares, F.col("of"), F.col("place")).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
