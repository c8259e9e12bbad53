"""Where jobs keep the tables they store.

Stored tables go under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh private folder, so tests and laptops work without configuration; a
cluster session without it is refused rather than writing to machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="mrrflow-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for the tables of one job run."""
    return f"{storage_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
