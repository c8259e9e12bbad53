"""Top-1 per group and safe ratios.

``keep_best`` picks one row per key with ``groupBy().agg(max(struct))``: the
aggregate is combined map-side before the shuffle, so a key that holds a large
share of all rows (a monitoring account, the NULL customer) is reduced in every
input task instead of being sent whole to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Each order column is compared in turn, greatest first, with NULL lowest
    (so "descending, NULLs last").  Negate a column to rank it ascending.
    ``payload`` columns are carried from the winning row; ties on the whole
    order tuple fall to the greatest payload.
    """
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def sequence_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, name: str = "seq"
) -> DataFrame:
    """1-based position of each row within ``keys`` by ``order``, without sorting a whole group in one task.

    ``bucket`` must never decrease along ``order`` (a day number of the
    ordering timestamp, say).  Rows are numbered within (keys, bucket), and each
    bucket adds the row count of the earlier buckets of its key, so a key that
    holds a large share of all rows is split over its buckets.
    """
    from pyspark.sql import Window

    keyed = df.withColumn("_bucket", bucket)
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    )
    counts = keyed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    cond = [local[k].eqNullSafe(offsets[k]) for k in keys] + [local["_bucket"] == offsets["_bucket"]]
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *[local[c] for c in df.columns], (local["_local"] + offsets["_offset"]).cast("long").alias(name)
    )
