"""Storing and reading tables: full replacement, daily partitions, upserts.

Parquet has no row-level updates, so an upsert is computed beside the target
and then swapped in with dynamic partition overwrite, which replaces exactly the
date partitions present in the new data and leaves every other partition alone.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation to SQL by name without storing it."""
    df.createOrReplaceTempView(name)
    return df


@contextmanager
def compact_writer(df: DataFrame) -> Iterator[DataFrameWriter]:
    """A writer that stores ids and times in little room, as these fill most of a table of subscriptions.

    Parquet's newer encodings store only how a value differs from the one before, and Zstandard packs what they leave.
    Times take 64 bits instead of Spark's default of 96.  That is a setting of the session, so write within the context.
    """
    spark, times = df.sparkSession, "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(times)
    spark.conf.set(times, "TIMESTAMP_MICROS")
    try:
        yield df.write.option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
    finally:
        spark.conf.set(times, before)


def publish_table(
    df: DataFrame, path: str, watch: Callable[[DataFrame], DataFrame] | None = None, compact: bool = False
) -> DataFrame:
    """Replace the table at ``path`` in full and return it read back.

    ``watch`` may observe the rows as they are written.  ``compact`` tables take less room (``compact_writer``).
    """
    out = watch(df) if watch else df
    if compact:
        with compact_writer(out) as writer:
            writer.mode("overwrite").parquet(path)
    else:
        out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: str = "date",
    cluster_by: Sequence[str] = (),
    watch: Callable[[DataFrame], DataFrame] | None = None,
    is_dealt: bool = False,
) -> DataFrame:
    """Replace ``path`` with one folder per ``partition_by`` value.

    Rows are rebalanced by the partition column so each day is written by few
    tasks (adaptive execution splits a day that is too large for one task and
    merges small ones), and sorted within files by ``cluster_by`` so readers of
    one customer skip most row groups.  ``watch`` may observe the rows as they are written.
    Rows that are dealt to tasks by day already (``is_dealt``) are not moved again.
    """
    out = (df if is_dealt else df.hint("rebalance", partition_by)).sortWithinPartitions(partition_by, *cluster_by)
    out = watch(out) if watch else out
    with compact_writer(out) as writer:
        # Whatever the session's overwrite mode, days that are not in ``df`` go.
        writer.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(hpath) and len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(path + "/*=*"))) > 0
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file atomically (write then rename)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".inprogress")
    fs = final.getFileSystem(conf)
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(final):
        fs.delete(final, False)
    fs.rename(tmp, final)


def read_text(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def write_json(spark: SparkSession, path: str, value) -> None:
    write_text(spark, path, json.dumps(value, default=str))


def read_json(spark: SparkSession, path: str):
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str] | None:
    """Values of a partition column read from folder names (``column=value``), without scanning files.

    Returns None when the path does not exist or is not partitioned by ``column``.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(name[len(prefix):])
    return values or None


def complete_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of ``column`` whose folder was written by a job of its own that finished."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    pattern = hadoop_path(f"{path.rstrip('/')}/{column}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return {status.getPath().getParent().getName().split("=", 1)[1] for status in found or []}


def sync_columns(target: DataFrame, schema: T.StructType) -> DataFrame:
    """Align ``target`` to ``schema``: new columns as NULL, removed ones dropped, types adopted."""
    present = {f.name: f for f in target.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return target.select(*cols)


def replace_partitions(
    df: DataFrame, path: str, partition_by: str = "date", cluster_by: Sequence[str] = (), is_dealt: bool = False
) -> None:
    """Overwrite only the ``partition_by`` folders present in ``df``; others stay as they are.

    ``df`` must not read from ``path`` itself: materialize it first.  ``is_dealt`` is as in ``write_partitioned``.
    """
    out = (df if is_dealt else df.hint("rebalance", partition_by)).sortWithinPartitions(partition_by, *cluster_by)
    with compact_writer(out) as writer:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)


def merge_on_keys(target_rows: DataFrame, updates: DataFrame, keys: Sequence[str], partition_by: str) -> DataFrame:
    """The new content of the partitions ``updates`` touches: every update, plus each target row
    of those partitions whose key no update carries (NULL keys equal)."""
    touched = updates.select(partition_by).distinct()
    # One row per touched partition value: a table as small as the partition list.
    prior = target_rows.join(F.broadcast(touched), partition_by, "left_semi")
    kept = prior.join(
        updates.select(*keys), [prior[k].eqNullSafe(updates[k]) for k in keys], "left_anti"
    )
    return updates.unionByName(kept.select(*updates.columns))


def upsert(
    updates: DataFrame,
    target: str,
    keys: Sequence[str],
    partition_by: str,
    work_path: str,
    cluster_by: Sequence[str] = (),
) -> None:
    """Replace target rows whose key matches an update, insert the other updates, delete nothing.

    The merged content of the touched partitions is written to ``work_path``
    first (the target cannot be overwritten while it is read) and then swapped
    in with a dynamic partition overwrite.
    """
    spark = updates.sparkSession
    if table_exists(spark, target):
        merged = merge_on_keys(spark.read.parquet(target), updates, keys, partition_by)
        merged.write.mode("overwrite").parquet(work_path)
        replace_partitions(spark.read.parquet(work_path), target, partition_by, cluster_by)
    else:
        write_partitioned(updates, target, partition_by, cluster_by)
