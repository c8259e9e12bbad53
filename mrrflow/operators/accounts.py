"""Accounts seen together: rings linked by devices and payment instruments, and what trial accounts share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrflow.functions import ratio
from mrrflow.operators.graph import connected_components


def account_groups(devices: DataFrame, instruments: DataFrame) -> DataFrame:
    """``customer_id`` and ``group_id`` of every account that a device or instrument names.

    Accounts are linked to the things they use, not to each other, so a device that
    many accounts share adds one link for each of them.  ``group_id`` is the smallest
    customer of the group: its nodes sort before those of devices and instruments.
    """

    def uses(table: DataFrame, thing: str, kind: str) -> DataFrame:
        return table.filter(F.col("customer_id").isNotNull()).select(
            F.concat(F.lit("a"), "customer_id").alias("account"), F.concat(F.lit(kind), F.col(thing).cast("string")).alias("thing")
        )

    links = uses(devices, "device_id", "d").union(uses(instruments, "instrument_id", "i"))
    found = connected_components(links, "account", "thing").filter(F.col("node").startswith("a"))
    return found.select(
        F.expr("substring(node, 2)").alias("customer_id"), F.expr("substring(component, 2)").alias("group_id")
    )


def linked_account_groups(groups: DataFrame, staged_subscriptions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every account's group with the group's accounts, trials and buyers."""
    trials = (
        staged_subscriptions.filter((F.col("status") == F.lit("trialing")) & F.col("current_term_start").isNotNull())
        .select("customer_id", "subscription_id", "current_term_start")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("trials"))
    )
    buyers = transactions.select("customer_id").distinct().withColumn("buyers", F.lit(1))
    totals = (
        groups.join(trials, "customer_id", "left")
        .join(buyers, "customer_id", "left")
        .groupBy("group_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.coalesce(F.sum("trials"), F.lit(0)).cast("long").alias("trials"),
            F.count("buyers").alias("buyers"),
        )
    )
    return groups.join(totals, "group_id").select("customer_id", "group_id", "accounts", "trials", "buyers")


def accounts_sharing(uses: DataFrame, thing: str, name: str) -> DataFrame:
    """Per customer, ``name``: the most accounts that any one ``thing`` of theirs serves, themselves included.

    Repeated uses are merged first, so a busy address costs one row per account.
    """
    pairs = uses.filter(F.col("customer_id").isNotNull() & F.col(thing).isNotNull()).select("customer_id", thing).distinct()
    served = pairs.groupBy(thing).agg(F.count(F.lit(1)).alias("accounts"))
    return pairs.join(served, thing).groupBy("customer_id").agg(F.max("accounts").alias(name))


def accounts_started_before(uses: DataFrame, thing: str, name: str, days: int) -> DataFrame:
    """Like ``accounts_sharing``, but counting only accounts that ``started`` in the ``days`` times 24 hours up to the
    account's own start, both ends included.

    The count is that of starts up to the account's own less that of starts before the period.
    Both are running counts within a day on top of the earlier days' total, so a thing that very many accounts
    share is split by day.
    """
    day = 86_400_000_000
    known = uses.filter(F.col("customer_id").isNotNull() & F.col(thing).isNotNull())
    pairs = known.groupBy(thing, "customer_id").agg(F.unix_micros(F.min("started")).alias("at"))
    # At one instant, the end of the period before (kind 0) comes before the starts (kind 1).
    marks = F.array(
        F.struct((F.col("at") - days * day).alias("at"), F.lit(0).alias("kind")), F.struct(F.col("at"), F.lit(1).alias("kind"))
    )
    line = pairs.select(thing, "customer_id", F.explode(marks).alias("m")).select(
        thing, "customer_id", "m.*", F.floor(F.col("m.at") / day).alias("day")
    )
    within = Window.partitionBy(thing, "day").orderBy("at", "kind")  # equal starts are counted together
    before = Window.partitionBy(thing).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = line.groupBy(thing, "day").agg(F.sum("kind").alias("n"))
    totals = totals.select(thing, "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    running = line.withColumn("so_far", F.sum("kind").over(within)).join(totals, [thing, "day"])
    signed = (F.col("so_far") + F.col("earlier")) * F.when(F.col("kind") == 1, 1).otherwise(-1)
    return running.groupBy(thing, "customer_id").agg(F.sum(signed).alias("n")).groupBy("customer_id").agg(F.max("n").alias(name))


def flagged_by_limit(trials: DataFrame, buyers: DataFrame, sizes: dict[str, DataFrame], limits: Sequence[int]) -> DataFrame:
    """Per signal and limit: trial accounts of at least that size, the buyers among them, and their share of all buyers.

    ``trials`` and ``buyers`` have distinct ``customer_id``; ``sizes`` maps a signal to a table of ``customer_id`` and
    a column of the signal's name.
    """
    judged = trials.select("customer_id").join(buyers.select("customer_id", F.lit(True).alias("buys")), "customer_id", "left")
    for signal, table in sizes.items():
        judged = judged.join(table, "customer_id", "left")
    counts = [F.count("buys").alias("buyers")]
    rows = []
    for signal in sizes:
        for limit in limits:
            flagged, bought = f"{signal}_{limit}", f"{signal}_{limit}_buyers"
            over = F.col(signal) >= limit
            counts += [F.count_if(over).alias(flagged), F.count_if(over & F.col("buys")).alias(bought)]
            rows.append(
                F.struct(
                    F.lit(signal).alias("signal"), F.lit(limit).alias("min_accounts"), F.col(flagged).alias("flagged"),
                    F.col(bought).alias("flagged_buyers"), ratio(F.col(bought), F.col("buyers")).alias("false_positive_rate"),
                )
            )
    return judged.agg(*counts).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
