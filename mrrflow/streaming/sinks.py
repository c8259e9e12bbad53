"""Merges of micro-batches into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrflow.sources.tables import table_exists


def new_rows(batch: DataFrame, target: str, keys: Sequence[str], partition_col: str | None = None) -> DataFrame:
    """Rows of ``batch`` (distinct on ``keys``) not yet stored at ``target``, NULL equal to NULL.

    When the target is partitioned, only the partitions the batch touches are
    read, so the check costs the batch's days, not the whole table.
    """
    spark = batch.sparkSession
    distinct = batch.dropDuplicates(list(keys))
    if not table_exists(spark, target):
        return distinct
    stored = spark.read.parquet(target)
    if partition_col is not None:
        stored = stored.join(F.broadcast(distinct.select(partition_col).distinct()), partition_col, "left_semi")
    cond = [distinct[k].eqNullSafe(stored[k]) for k in keys]
    return distinct.join(stored.select(*keys), cond, "left_anti")


def append_partitioned(df: DataFrame, target: str, partition_col: str) -> None:
    df.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(target)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so later writes may replace what it read."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
