"""Where jobs keep their intermediate and output tables.

Work folders live under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory), never in
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from keyshelf import fs


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for this session's checkpoints."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return str(root)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    path = fs.join(shared_root(spark), "keyshelf-work", f"{name}-{uuid.uuid4().hex[:12]}")
    fs.mkdirs(spark, path)
    return path
