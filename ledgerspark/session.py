"""Session settings the jobs rely on."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder the cluster names (``SparkContext.getCheckpointDir`` or
    ``spark.checkpoint.dir``). Where neither is set, a local session gets one
    under its warehouse folder, and a cluster an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = os.path.join(warehouse, "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
