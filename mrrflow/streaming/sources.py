"""Feeds read as streams of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrflow.sources.feeds import FEED_SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_feed_stream(
    spark: SparkSession, name: str, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of one feed with its declared schema.

    ``{location}/{name}.parquet`` may be a folder that files land in, or a
    single delivered file (read through its folder with a file-name filter).
    """
    path = f"{location.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress stays in ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
