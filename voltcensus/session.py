"""Where jobs put intermediate and default output locations.

Jobs never use a machine-local temporary folder on a cluster: anything they
write without an explicit location, and every ``checkpoint()``, goes under the
shared folder the cluster names in ``spark.checkpoint.dir`` (or the directory
set with ``SparkContext.setCheckpointDir``), which every executor can reach.
Only a local-mode session without that setting gets a fresh scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, making sure checkpoints use it."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared folder configured: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a location every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder, named after ``name``."""
    return f"{shared_root(spark)}/voltcensus-{name}-{uuid.uuid4().hex}"
