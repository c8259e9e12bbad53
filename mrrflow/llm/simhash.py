"""Near-duplicate documents by SimHash, searched exactly with vantage-point trees.

A document's fingerprint has a bit set when over half of its shingles' hashes have
it.  Documents whose fingerprints differ in few bits are linked.

All pairs of close fingerprints are found without comparing everything: a node of a
vantage-point tree splits fingerprints by their distance to one of them.  By the
triangle inequality two close fingerprints on either side both lie near the border,
so handing the inner side's border region to the outer side as well loses no pair.
A small tree, built from a bounded sample, deals the fingerprints to shards; each
shard goes on splitting its own until few enough are left to compare directly.
The sample decides only how even the shards are, never what is found.

Defined results: NULL and empty texts have fingerprint zero and are linked like any
other; a text with fewer words than a shingle is one shingle; repeated rows share a
fingerprint; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrflow.operators.graph import connected_components
from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table

SHINGLE = 3
MAX_BITS = 2
SEED = 42
SHARD_ROWS = 8_192
SAMPLE_ROWS = 100_000
DIRECT = 192


def fingerprint_of(text: str | None, shingle: int = SHINGLE) -> int:
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-size])).tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), 65_536):
        part = [digest(joined[i:j], SEED) for i, j in zip(starts[at : at + 65_536], stops[at : at + 65_536])]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(starts)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The 64-bit fingerprint of a text as a signed long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


def split(prints: np.ndarray, vantage: np.uint64, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the inner side, and rows of the outer side with the inner border region."""
    distance = np.bitwise_count(prints ^ vantage).astype(np.int64)
    return np.flatnonzero(distance <= radius), np.flatnonzero(distance > radius - max_bits)


def choose(prints: np.ndarray) -> tuple[np.uint64, int]:
    vantage = prints[len(prints) // 2]
    return vantage, int(np.median(np.bitwise_count(prints ^ vantage)))


def build(sample: np.ndarray, levels: int, max_bits: int) -> tuple | None:
    """A tree of (vantage, radius, inner, outer); None is a leaf."""
    if levels <= 0 or len(sample) < 8:
        return None
    vantage, radius = choose(sample)
    inner, outer = split(sample, vantage, radius, max_bits)
    if max(len(inner), len(outer)) == len(sample):
        return None
    return vantage, radius, build(sample[inner], levels - 1, max_bits), build(sample[outer], levels - 1, max_bits)


def deal(tree: tuple | None, prints: np.ndarray, max_bits: int, leaf: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf's number and the fingerprints that belong there."""
    if tree is None:
        yield leaf, prints
        return
    vantage, radius, inner_tree, outer_tree = tree
    inner, outer = split(prints, vantage, radius, max_bits)
    yield from deal(inner_tree, prints[inner], max_bits, 2 * leaf)
    yield from deal(outer_tree, prints[outer], max_bits, 2 * leaf + 1)


def close_links(prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links (as rows of two) that connect all fingerprints at most ``max_bits`` apart, without listing every pair."""
    if len(prints) > DIRECT:
        vantage, radius = choose(prints)
        inner, outer = split(prints, vantage, radius, max_bits)
        if max(len(inner), len(outer)) < 0.95 * len(prints):
            yield from close_links(prints[inner], max_bits)
            yield from close_links(prints[outer], max_bits)
            return
    for at in range(0, len(prints), 1024):  # a dense cluster that no vantage point splits is compared block by block
        rows = prints[at : at + 1024]
        for other in range(at, len(prints), 1024):
            near = np.bitwise_count(rows[:, None] ^ prints[None, other : other + 1024]) <= max_bits
            if other == at:
                np.fill_diagonal(near, False)
            i, j = np.nonzero(near)
            if len(i):
                yield _spanning(rows, prints[other : other + 1024], i, j)


def _spanning(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """One link per linked fingerprint, to the smallest one it is connected with inside the block."""
    values, code = np.unique(np.concatenate([left[i], right[j]]), return_inverse=True)
    a, b = code[: len(i)], code[len(i) :]
    label = np.arange(len(values))
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        np.minimum.at(lower, b, label[a])
        lower = lower[lower]
        if (lower == label).all():
            return np.stack([values, values[label]], 1)[label != np.arange(len(values))]
        label = lower


def link_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``print`` and ``component`` for the fingerprints of ``prints`` that have a close neighbour; rows are distinct."""
    spark = prints.sparkSession
    n = prints.count()
    levels = max(0, math.ceil(math.log2(max(1, n) / SHARD_ROWS)))
    tree = None
    if levels:
        picked = prints.where(F.pmod(F.xxhash64("print"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_ROWS / n)))
        tree = build(picked.orderBy("print").toPandas()["print"].to_numpy("int64").view("uint64"), levels, max_bits)

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for leaf, held in deal(tree, batch["print"].to_numpy("int64").view("uint64"), max_bits):
                yield pd.DataFrame({"leaf": leaf, "print": held.view("int64")})

    def within_shard(shard: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 2), np.uint64), *close_links(shard["print"].to_numpy("int64").view("uint64"), max_bits)]
        links = np.unique(np.concatenate(found), axis=0).view("int64")
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    links = prints.select("print").mapInPandas(to_shards, "leaf long, print long").groupBy("leaf").applyInPandas(within_shard, "a long, b long")
    found = connected_components(publish_table(links, new_workspace(spark, "close-fingerprints")), "a", "b")
    return found.withColumnRenamed("node", "print")


def find_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """Every document's id, ``print`` and ``component_id``, the smallest id among the documents it is linked with."""
    spark = docs.sparkSession
    hashed = publish_table(
        docs.select(F.col(doc_id).alias("id"), fingerprint(F.col(text), shingle).alias("print")), new_workspace(spark, "fingerprints")
    )
    prints = publish_table(hashed.groupBy("print").agg(F.min("id").alias("first_id")), new_workspace(spark, "distinct-fingerprints"))
    linked = publish_table(link_prints(prints, max_bits), new_workspace(spark, "fingerprint-components"))
    joined = prints.join(linked, "print")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = joined.join(smallest, "component").select("print", "component_id")
    classes = prints.join(moved, "print", "left").select("print", F.coalesce("component_id", "first_id").alias("component_id"))
    return hashed.join(classes, "print").select(F.col("id").alias(doc_id), "print", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` per group of near-duplicates, that with the smallest id, with its columns unchanged.

    Rows that share an id are one document, of which any one row stays.  Rows without an id all stay.
    """
    found = find_near_duplicates(docs, doc_id, text)
    dropped = found.where(F.col(doc_id) != F.col("component_id")).select(F.col(doc_id).alias("_copy")).distinct()
    kept = docs.join(dropped, docs[doc_id] == F.col("_copy"), "left_anti")
    repeated = found.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("_copy")).count().where("count > 1").drop("count")
    if repeated.isEmpty():
        return kept
    again = kept[doc_id] == F.col("_copy")
    return kept.join(repeated, again, "left_anti").unionByName(kept.join(repeated, again, "left_semi").dropDuplicates([doc_id]))
