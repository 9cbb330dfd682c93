"""Session helpers: a shared work folder for stage tables and checkpoints."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Return the shared folder that stage tables and checkpoints go to.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh temporary folder; a cluster
    session without it is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="cohortlab-")
        root = _LOCAL_ROOTS[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def tune(spark: SparkSession) -> None:
    """Settings the jobs rely on: adaptive execution, skew splitting, UTC."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Cells shrink to a few bytes each in a shuffle, and take ten times that in a task's memory.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Matrix values are float32 widened to double; their zero low bits make the
    # generated first-level aggregation map collide on (feature, value, label)
    # keys, several times slower than the regular hash map.
    spark.conf.set("spark.sql.codegen.aggregate.map.twolevel.enabled", "false")
