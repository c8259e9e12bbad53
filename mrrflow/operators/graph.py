"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links``.

    Alternating star contraction: every node first hands its larger neighbours to
    the smallest node it knows, then its smaller ones.  Long chains shorten by a
    factor each round, so the rounds grow with the logarithm of the longest chain.
    Only links are shuffled and each round is stored, so neither a large component
    nor a lost executor makes a task hold a whole component.  Links with a NULL end
    are ignored; a node linked to itself is a component of its own.
    """
    spark = links.sparkSession
    root = new_workspace(spark, "components")
    known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    known = publish_table(known.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), f"{root}/links")
    nodes = known.select(F.col("high").alias("node")).union(known.select("low")).distinct()

    edges = known.where("high != low")
    before = None
    step = 0
    while (state := _state(edges)) != before:
        before, step = state, step + 1
        edges = publish_table(_hand_down(_hand_up(edges)), f"{root}/{step}")
    return nodes.join(edges, nodes["node"] == edges["high"], "left").select("node", F.coalesce("low", "node").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """A count and an order-free checksum: equal states mean equal sets of links."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low").cast("long"))).first())


def _hand_up(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    # A node without smaller neighbours is its own smallest: its links stay as they are.
    moved = edges.join(smallest, edges["low"] == smallest["node"], "left")
    return moved.select("high", F.coalesce("least", "low").alias("low")).union(smallest.select("node", "least")).distinct()


def _hand_down(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"), F.count(F.lit(1)).alias("n"))
    several = smallest.where("n > 1")
    others = edges.join(several, edges["high"] == several["node"]).where("low != least")
    return smallest.select(F.col("node").alias("high"), F.col("least").alias("low")).union(others.select("low", "least")).distinct()
