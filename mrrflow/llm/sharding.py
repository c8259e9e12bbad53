"""Placing documents on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own; shards
take turns claiming their next free slot until the table is full.  All shards hold
nearly equally many slots, and when a shard is added or removed few slots change
hands.  A document's slot is a hash of its id, so placing it is one lookup in a
broadcast table.

Defined results: documents with equal ids go to the same shard; a document with a
NULL id is placed by a hash of its text; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # prime, and over a hundred times the number of shards
SHARDS = tuple(f"shard-{i:04d}" for i in range(64))


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number of every slot."""

    def number(name: str, salt: bytes) -> int:
        return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8, salt=salt).digest(), "big")

    at = [number(s, b"start") % slots for s in shards]
    step = [number(s, b"step") % (slots - 1) + 1 for s in shards]
    owner = [-1] * slots
    claimed = 0
    while claimed < slots:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            claimed += 1
            if claimed == slots:
                break
    return owner


def place(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``."""
    names = [(slot, shards[i]) for slot, i in enumerate(fill_table(shards, slots))]
    table = docs.sparkSession.createDataFrame(names, "slot int, shard string")
    key = F.coalesce(F.xxhash64(doc_id), F.lit(0)) if text not in docs.columns else F.when(
        F.col(doc_id).isNull(), F.xxhash64(text)
    ).otherwise(F.xxhash64(doc_id))
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    kept = [c for c in placed.columns if c != "slot"]
    return placed.join(F.broadcast(table), "slot").select(*kept, "slot", "shard")  # ``slots`` small rows


def write_shards(placed: DataFrame, path: str) -> None:
    """One folder per shard; adaptive execution splits large shards over several tasks."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
